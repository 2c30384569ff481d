"""Streaming versions of the activity reports.

Visits are read as a file stream (``readStream`` over the folder of visit
files, rows in stored order).  Each batch is first reduced to one row per
learner and day or week, and only then joined to the users, so that an account
with a large share of all visits doesn't land in one task.  There is no date
range and no watermark: a late visit counts like any other.

The reduced batches go through ``foreachBatch`` into a changelog
(``branchlens.streaming.changelog``), whose rows are merged when the table is
read, so no state is held in memory; restarting from the same checkpoint
resumes after the last committed batch without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField,
                               StructType)

from branchlens.functions.dates import week_start_of
from branchlens.operators.activity import eligible_users, top_visit_per_day, visit_days
from branchlens.params import ReportParams
from branchlens.session import path_join, run_dir
from branchlens.sources.schemas import SOURCE_SCHEMAS
from branchlens.sources.tables import SourceTables, load_sources, validate_schema
from branchlens.streaming.changelog import Step, changelog_writer, current_table, dealt_by, fold

STATIC_TABLES = ("users_new", "lessons_mapping", "branch", "branch_types", "tracks", "track_name")

WEEKLY_SCHEMA = StructType([
    StructField("branch_id", LongType()), StructField("week_start", DateType()),
    StructField("user_id", LongType())])
DAILY_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("lesson_date", DateType()),
    StructField("track", StringType()), StructField("track_id", LongType()),
    StructField("lesson_no", IntegerType()), StructField("branch_id", LongType())])


def visit_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits as a stream with the declared schema from a folder or glob of
    Parquet files; stored files, if any, are validated against it first."""
    declared = SOURCE_SCHEMAS["lessons_followup"]
    try:
        validate_schema("lessons_followup", spark.read.parquet(path).schema, declared)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def weekly_learners(visits: DataFrame, src: SourceTables, params: ReportParams) -> DataFrame:
    """The learners active in a batch of visits: branch_id, week_start, user_id."""
    weeks = (visit_days(src, params, date_range=False, visits=visits)
             .select("user_id", week_start_of("lesson_date").alias("week_start")).distinct())
    return (weeks.join(eligible_users(src, params).select("user_id", "branch_id"), "user_id", "inner")
            .select("branch_id", "week_start", "user_id"))


def daily_best_visits(visits: DataFrame, src: SourceTables, params: ReportParams) -> DataFrame:
    """The best visit per learner and day in a batch of visits.

    It holds the lesson, the track's name and its id themselves, so that days
    already counted keep their track when tracks are added later."""
    best = top_visit_per_day(src, params, visit_days(src, params, date_range=False, visits=visits))
    return (best.join(eligible_users(src, params).select("user_id", "branch_id"), "user_id", "inner")
            .select(*DAILY_SCHEMA.fieldNames()))


def best_of_batches(rows: DataFrame) -> DataFrame:
    """The best of each learner-day's logged visits, under the branch of the
    latest batch.  The least of (-lesson, unnamed, name, id) is the highest
    lesson with the same tie-break as in the activity table."""
    best = dealt_by(rows, "user_id", "lesson_date").groupBy("user_id", "lesson_date").agg(
        F.min(F.struct((-F.col("lesson_no").cast("long")).alias("below"), F.col("track").isNull().alias("unnamed"),
                       "track", "track_id")).alias("best"),
        F.max(F.struct("batch_id", "branch_id")).alias("latest"))
    return best.select("user_id", "lesson_date", "best.track", "best.track_id",
                       (-F.col("best.below")).cast("int").alias("lesson_no"), "latest.branch_id")


def start(result: DataFrame, log_path: str, checkpoint: str, *, reduce: Step | None = None,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Starts a stream in update mode into the changelog, each batch as
    ``reduce`` makes it: once over everything present (``available_now``) or
    continuously."""
    writer = (result.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(log_path, reduce))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def run_to_table(result: DataFrame, out: str, merge: list[str] | Step, schema: StructType, reduce: Step | None = None) -> DataFrame:
    """Runs a stream over everything present that the checkpoint in ``out``
    hasn't seen, and returns the current table."""
    spark, log = result.sparkSession, path_join(out, "log")
    start(result, log, path_join(out, "checkpoint"), reduce=reduce).awaitTermination()
    fold(spark, log, merge, schema)
    return current_table(spark, log, merge, schema)


def run_weekly_active(spark: SparkSession, visits_path: str, src: SourceTables, params: ReportParams,
                      out: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes every visit file present under ``visits_path`` not yet
    processed by the checkpoint in ``out`` and returns the current table."""
    learners = run_to_table(visit_stream(spark, visits_path, max_files_per_trigger), out,
                            lambda rows: rows.select(*WEEKLY_SCHEMA.fieldNames()).distinct(), WEEKLY_SCHEMA,
                            reduce=lambda visits: weekly_learners(visits, src, params))
    return learners.groupBy("branch_id", "week_start").agg(F.count("*").alias("active_users"))


def run_daily_activity(spark: SparkSession, visits_path: str, src: SourceTables, params: ReportParams,
                       out: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Like ``run_weekly_active`` for the learner-day activity rows."""
    days = run_to_table(visit_stream(spark, visits_path, max_files_per_trigger), out, best_of_batches, DAILY_SCHEMA,
                        reduce=lambda visits: daily_best_visits(visits, src, params))
    return days.drop("track_id")


def stored_visits_glob(source_dir: str) -> str:
    """The stored visits as a stream path: the file stream source reads
    folders or globs, and this glob matches both a single file and a
    folder of part files."""
    return path_join(source_dir, "lessons_followup.parquet*")


def streaming_weekly_active(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Distinct active learners per branch and week, kept by a streaming
    query over the stored visits."""
    p = params or ReportParams()
    src = load_sources(spark, source_dir, STATIC_TABLES)
    out = output_dir or run_dir(spark, "streaming_weekly_active")
    return run_weekly_active(spark, stored_visits_glob(source_dir), src, p, out)


def streaming_daily_activity(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                             output_dir: str | None = None) -> DataFrame:
    """The learner-day activity rows, kept by a streaming query over the
    stored visits."""
    p = params or ReportParams()
    src = load_sources(spark, source_dir, STATIC_TABLES)
    out = output_dir or run_dir(spark, "streaming_daily_activity")
    return run_daily_activity(spark, stored_visits_glob(source_dir), src, p, out)
