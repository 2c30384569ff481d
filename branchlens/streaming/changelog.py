"""A changelog sink for streaming results in update mode.

Each micro-batch writes its changed rows to ``<path>/batch_id=<n>``,
replacing that folder if the batch is replayed after a failure, so a replay
never doubles a row.  The current table is the latest row per key, or whatever
a merge makes of the rows of all batches.

From time to time the batches so far are folded into a base table beside the
log, ``<path>_base/<n>`` for the batches up to n, so that later reads begin
there.  A base counts once it is listed in ``<path>_bases``, which happens when
it is complete; older bases and batches stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from branchlens.session import path_join


Step = Callable[[DataFrame], DataFrame]


def changelog_writer(path: str, reduce: Step | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows to the log, or what
    ``reduce`` makes of them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = reduce(batch) if reduce else batch
        rows.write.mode("overwrite").parquet(path_join(path, f"batch_id={batch_id}"))
    return write


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows stored at a path, none if there is nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _folded(spark: SparkSession, path: str) -> int:
    """The last batch that a complete base holds, -1 without one."""
    last = _read(spark, f"{path}_bases", StructType([StructField("upto", LongType())])).agg(F.max("upto")).first()[0]
    return -1 if last is None else last


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows of the log dealt out by some of their keys, in as many parts as
    shuffles have.  Few narrow columns take many times their shuffled size in
    memory, so parts are not joined by that size."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_rows(keys: list[str]) -> Step:
    """A merge that keeps the latest row of every key."""
    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, "batch_id")]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    return merge


def current_table(spark: SparkSession, path: str, merge: list[str] | Step, schema: StructType) -> DataFrame:
    """The table that the log amounts to (``schema`` describes its rows without
    ``batch_id``; it types the empty result before any batch).

    ``merge`` names the key columns whose latest row counts, or is a function
    that merges the rows of all batches, each with its ``batch_id``.  It is given
    its own result again once batches are folded."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType(), False)])
    upto = _folded(spark, path)
    log = _read(spark, path, full).where(F.col("batch_id") > upto)
    if upto >= 0:
        log = log.unionByName(_read(spark, path_join(f"{path}_base", str(upto)), schema).withColumn("batch_id", F.lit(upto).cast("long")))
    merged = merge(log) if callable(merge) else latest_rows(merge)(log)
    return merged.select(*schema.fieldNames())


def fold(spark: SparkSession, path: str, merge: list[str] | Step, schema: StructType, after: int = 50) -> None:
    """Folds the log into a new base if at least ``after`` batches came since
    the last one.  To be called between runs of the stream; a fold that was
    stopped midway is simply done again."""
    batches = _read(spark, path, StructType([StructField("batch_id", LongType())]))
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is not None and last - _folded(spark, path) >= after:
        current_table(spark, path, merge, schema).write.mode("overwrite").parquet(path_join(f"{path}_base", str(last)))
        spark.range(1).select(F.lit(last).cast("long").alias("upto")).write.mode("append").parquet(f"{path}_bases")
