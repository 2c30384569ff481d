"""The corpus pipeline on documents built here, with odd rows and columns.

All texts, insults and passwords are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, score int, low string, toxicity string, n_chars int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(4)
    words = ["".join(rng.choice("bdfgklmnprstvwz") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(800)]
    docs, labels = [], []
    for i in range(400):
        text = [rng.choice(words) for _ in range(rng.randint(30, 150))]
        toxic, poor = i % 4 == 0, i % 5 == 1
        if toxic:
            for _ in range(3):
                text[rng.randrange(len(text))] = "grobian"
        docs.append((i, " ".join(w.upper() + "!!" if poor else w for w in text) + "."))
        labels.append((i, int(not poor), int(toxic)))
    clean = docs[3][1]
    docs += [(1000, clean), (1000, clean), (1001, clean + " password=hunter2hunter2"), (1002, None), (1003, ""), (None, clean), (1004, (clean + " ") * 300)]
    to = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, 1, "x", "y", None if t is None else len(t)) for i, t in docs], SCHEMA).write.parquet(f"{to}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{to}/labels.parquet")
    return to


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.schema.names == docs.schema.names
        kept[name] = {r["doc_id"]: r for r in found.collect()}
        assert all((r["low"], r["toxicity"], r["score"]) == ("x", "y", 1) for r in kept[name].values())
    toxic, poor = set(range(0, 400, 4)), set(range(1, 400, 5))
    assert len(toxic & kept["toxicity"].keys()) <= 2 and len(set(range(400)) - toxic - kept["toxicity"].keys()) <= 2
    assert len(poor & kept["quality classifier"].keys()) <= 4 and len(set(range(400)) - poor - kept["quality classifier"].keys()) <= 4
    assert 3 in kept["near-duplicates"] and not {1000, 1003} & kept["near-duplicates"].keys()
    assert kept["secrets"][1001]["text"].endswith("password=[assign]")


def test_packed_corpus_holds_every_kept_document_once(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
    assert not packed.duplicated(["doc_id", "piece"]).any()
    assert 3 in set(packed["doc_id"]) and 1000 not in set(packed["doc_id"])


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
