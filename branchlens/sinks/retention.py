"""A limit on how many run dates the archive keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchlens.session import path_join
from branchlens.sinks.archive import PARTITIONS, read_archive
from branchlens.sinks.landing import materialize


def retain_runs(spark: SparkSession, archive: str, to: str, schema: StructType, keep: int) -> DataFrame:
    """Writes the ``keep`` newest run dates of the archive, for all branches, to
    ``archive`` in the new folder ``to``, and the list of what stays to ``list``.

    The list, which is returned, has one row per run date and branch: run_date,
    branch_id, archived_rows and kept.  The archive read is never changed: the
    new one takes its place, and whoever keeps it deletes the old folder.  A run
    that was stopped is started again with another new folder, and a run on
    its result leaves nothing out."""
    if keep < 1:
        raise ValueError("at least one run date must be kept")
    stored = read_archive(spark, archive, schema)
    partition = PARTITIONS.fieldNames()
    counts = stored.groupBy(*partition).agg(F.count("*").alias("archived_rows"))
    newest = [r["run_date"] for r in counts.select("run_date").distinct().orderBy(F.desc("run_date")).limit(keep).collect()]
    (stored.where(F.col("run_date").isin(newest)).hint("rebalance", *partition)
     .write.mode("error").partitionBy(*partition).parquet(path_join(to, "archive")))
    return materialize(counts.withColumn("kept", F.col("run_date").isin(newest)), path_join(to, "list"))
