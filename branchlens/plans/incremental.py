"""Keeping stored report data current as visits arrive late.

``upsert_activity`` folds a batch of newly arrived visits into a stored
activity table.  A day's row is the best visit of that day; the best of all
visits is the better of the stored row and the batch's best, so only the
days the batch touches are compared, and merging the same batch again
changes nothing.

``restatements`` compares two summaries of the same range, such as one
reported from an earlier load and one from a later, complete load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchlens.operators.activity import ACTIVITY_COLUMNS, build_activity
from branchlens.params import ReportParams
from branchlens.session import cut_lineage
from branchlens.sources.tables import SourceTables

DAY_KEY = ["user_id", "lesson_date"]
SUMMARY_KEY = ["branch_id", "is_total", "series", "week_start"]


def merge_activity(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The better row per learner and day of two activity tables: the highest
    lesson, then the track name (named before unnamed).  Equal on both, the
    two rows are the same row."""
    rest = [c for c in ACTIVITY_COLUMNS if c not in DAY_KEY]
    # at most two contenders per day
    best = (stored.select(*ACTIVITY_COLUMNS).unionByName(batch).groupBy(*DAY_KEY)
            .agg(F.min(F.struct((-F.col("lesson_no").cast("long")).alias("_neg"),
                                F.col("track").isNull().alias("_no_track"),
                                F.col("track"), F.struct(*rest).alias("_row"))).alias("_b")))
    return best.select(*DAY_KEY, *[F.col(f"_b._row.{c}").alias(c) for c in rest]).select(*ACTIVITY_COLUMNS)


def write_activity_by_day(activity: DataFrame, path: str) -> None:
    """Writes an activity table partitioned by day, replacing the days it has.
    Rebalancing gives small days one file, and splits large ones over tasks."""
    (activity.hint("rebalance", "lesson_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("lesson_date").parquet(path))


def read_activity_by_day(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*ACTIVITY_COLUMNS)


def upsert_activity(spark: SparkSession, path: str, batch_visits: DataFrame, src: SourceTables,
                    params: ReportParams) -> DataFrame:
    """Merges a batch of visits into the table that ``write_activity_by_day``
    keeps at ``path``, and returns the table.

    Only the days that the batch touches are read and written anew; the range
    of a report bounds their number.  Each day is replaced whole at commit, so
    a failed merge can simply be rerun, and a repeated one changes nothing."""
    batch = cut_lineage(build_activity(src, params, visits=batch_visits))
    days = [r["lesson_date"] for r in batch.select("lesson_date").distinct().collect()]
    stored = read_activity_by_day(spark, path, batch.schema)
    if days:
        # written first, as the days are read from the folder that they replace
        write_activity_by_day(cut_lineage(merge_activity(stored.where(F.col("lesson_date").isin(days)), batch)), path)
        spark.catalog.refreshByPath(path)
    return read_activity_by_day(spark, path, batch.schema)


def restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Summary rows whose count differs between ``old`` and ``new``, or that
    exist in only one of them (NULL on the other side)."""
    o = old.select(*SUMMARY_KEY, F.col("active_users").alias("old_users"))
    n = new.select(*SUMMARY_KEY, F.col("active_users").alias("new_users"))
    both = o.join(n, SUMMARY_KEY, "full_outer")
    return (both.where(~F.col("old_users").eqNullSafe(F.col("new_users")))
            .select(*SUMMARY_KEY, "old_users", "new_users"))
