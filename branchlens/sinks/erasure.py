"""Removing learners who ask to be forgotten from stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchlens.session import cut_lineage
from branchlens.sinks.archive import PARTITIONS, read_archive


def erase_learners(requests: DataFrame, archive: str, to: str, schema: StructType) -> DataFrame:
    """Writes the archive without the learners of ``requests`` (userid_connect)
    to the new folder ``to``.  ``schema`` is that of the archived frames, which
    have ``user_id``.

    Returns one row per learner asked for, known or not: user_id, rows_removed
    and run_dates, on how many run dates they stood.  Other rows keep all their
    values.  The archive read is never changed: once ``to`` is complete, it takes
    the old folder's place, which whoever keeps the archive then deletes.  A run
    that was stopped is started again with another new folder, and a run on
    its result removes nothing."""
    learners = cut_lineage(requests.select(F.col("userid_connect").alias("user_id")).where("user_id is not null").distinct())
    stored = read_archive(requests.sparkSession, archive, schema)
    partition = PARTITIONS.fieldNames()
    (stored.join(learners, "user_id", "left_anti").select(stored.columns).hint("rebalance", *partition)
     .write.mode("error").partitionBy(*partition).parquet(to))
    removed = (stored.join(learners, "user_id", "left_semi").groupBy("user_id", "run_date").agg(F.count("*").alias("rows"))
               .groupBy("user_id").agg(F.sum("rows").alias("rows_removed"), F.count("*").alias("run_dates")))
    return learners.join(removed, "user_id", "left").select(
        "user_id", F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"), F.coalesce("run_dates", F.lit(0)).alias("run_dates"))
