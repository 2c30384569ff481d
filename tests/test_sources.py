"""Reading sources: schema validation, the JSON directory and JDBC."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from branchlens.plans.snapshot import source_snapshot
from branchlens.sources.schemas import ALL_SOURCES
from branchlens.sources.tables import (SchemaMismatchError, load_sources, read_directory_json,
                                       read_jdbc_table)


def test_snapshot_counts_every_row(spark, sf001):
    got = dict(source_snapshot(spark, sf001).collect())
    src = load_sources(spark, sf001)
    assert got == {t: src[t].count() for t in ALL_SOURCES}


def test_mismatched_source_fails_and_writes_nothing(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="mismatch-")
    src = load_sources(spark, sf001)
    for t in ALL_SOURCES:
        df = src[t]
        if t == "tracks":
            df = df.withColumn("track_type", F.col("track_type").cast("string"))
        df.write.parquet(os.path.join(scratch, f"{t}.parquet"))
    out = os.path.join(scratch, "snapshot")
    with pytest.raises(SchemaMismatchError) as err:
        source_snapshot(spark, scratch, output_dir=out)
    assert err.value.table == "tracks" and err.value.column == "track_type"
    assert not os.path.exists(out)


def test_missing_column_is_named(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="missing-")
    load_sources(spark, sf001, ("branch",))["branch"].drop("active").write.parquet(
        os.path.join(scratch, "branch.parquet"))
    with pytest.raises(SchemaMismatchError, match="active"):
        load_sources(spark, scratch, ("branch",))


def test_directory_json_round_trip(spark):
    scratch = tempfile.mkdtemp(prefix="directory-")
    path = os.path.join(scratch, "directory.json")
    # made-up directory entries as the web service sends them
    entries = [{"id": 7, "branch_name": "Harbor", "branch_email": "h@example.org", "branch_type": 2},
               {"id": " 12a", "branch_name": "Typo", "branch_email": None, "branch_type": "x"},
               {"id": "002", "branch_name": "Padded", "branch_email": "p@example.org"}]
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(entries, fh)
    rows = sorted(read_directory_json(spark, path).collect(), key=lambda r: r.branch_name)
    assert [tuple(r) for r in rows] == [("7", "Harbor", "h@example.org", 2),
                                       ("002", "Padded", "p@example.org", None),
                                       (" 12a", "Typo", None, None)]


@pytest.mark.parametrize("document", ['{"id": 1}', '[{"id": 1}, {"id"', '[{"id": 1}', "", "null", "<html>", '[{"id": 1}] x',
                                      '[{"id": 1}][{"id": 2}]', '[{"id": 1}], [{"id": 2}]', '[{"id": 1}]][[{"id": 2}]', '[{"id": 1}], "x": 2',
                                      '[{"id": 1}]} {"directory": []', '[{"id": 1}]]', '[{"id": 1}]}'])
def test_broken_directory_documents_fail(spark, document):
    path = os.path.join(tempfile.mkdtemp(prefix="directory-broken-"), "directory.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(document)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_directory_json(spark, path).collect()


def test_several_directory_documents_fail(spark):
    folder = tempfile.mkdtemp(prefix="directory-several-")
    for name in ("a.json", "b.json"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write('[{"id": 1}]')
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_directory_json(spark, folder).collect()


def test_empty_directory_array_has_no_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="directory-empty-"), "directory.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(" \n[ ]")
    assert read_directory_json(spark, path).collect() == []


def test_partitioned_jdbc_read(spark, sf001):
    url = "jdbc:derby:memory:branchlens_tests;create=true"
    branch = load_sources(spark, sf001, ("branch",))["branch"]
    (branch.write.format("jdbc").option("url", url).option("dbtable", "BRANCH")
     .option("driver", "org.apache.derby.jdbc.EmbeddedDriver").mode("overwrite").save())
    got = read_jdbc_table(spark, url, "branch", dbtable="BRANCH", partition_column="ID",
                          lower_bound=0, upper_bound=300, num_partitions=4,
                          properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert got.rdd.getNumPartitions() == 4
    assert sorted(got.collect()) == sorted(branch.collect())
