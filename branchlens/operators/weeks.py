"""The reporting calendar and the week of each activity day.

The calendar is derived from the run parameters alone (at most
``n_weeks + 1`` Sundays), so it is built as a literal array and never
gathered from the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, StringType, StructField,
                               StructType)

from branchlens.functions.dates import sundays_between, week_label, week_start_of
from branchlens.params import ReportParams

CALENDAR_SCHEMA = StructType([
    StructField("week_index", IntegerType(), False),
    StructField("week_start", DateType(), False),
    StructField("week_end", DateType(), False),
    StructField("week_label", StringType(), False),
])


def report_weeks(params: ReportParams) -> list[dt.date]:
    """Sundays of the reporting range, oldest first: 15 weeks, or 16 when the
    run date is a Sunday."""
    return sundays_between(params.range_start, params.as_of)


def shown_weeks(params: ReportParams) -> list[dt.date]:
    """Weeks shown in the progress grid: on a Sunday run the last
    ``sunday_trim`` weeks are hidden."""
    weeks = report_weeks(params)
    if params.is_sunday_run and params.sunday_trim:
        weeks = weeks[: max(len(weeks) - params.sunday_trim, 0)]
    return weeks


def weeks_array(weeks: list[dt.date]) -> Column:
    """The weeks as an ``array<date>`` literal (typed even when empty)."""
    if not weeks:
        return F.array().cast("array<date>")
    return F.array(*[F.lit(w) for w in weeks])


def week_calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per Sunday from ``start`` through ``end`` (dates, datetimes,
    years or lists, see ``normalize_bound``): index from 0, Sunday, Saturday
    and the ``dd/MM/yyyy-dd/MM/yyyy`` label.  Empty when no Sunday falls in
    the range."""
    weeks = sundays_between(start, end)
    if not weeks:
        return spark.createDataFrame([], CALENDAR_SCHEMA)
    return (spark.range(1)
            .select(F.posexplode(weeks_array(weeks)).alias("week_index", "week_start"))
            .select(F.col("week_index").cast("int").alias("week_index"), "week_start",
                    F.date_add("week_start", 6).alias("week_end"),
                    week_label("week_start").alias("week_label")))


def week_of(day: Column | str, params: ReportParams) -> Column:
    """The reporting week holding ``day``, or NULL for the lead-in days
    before the first Sunday of the range."""
    weeks = report_weeks(params)
    d = F.col(day) if isinstance(day, str) else day
    if not weeks:
        return F.lit(None).cast("date")
    return F.when(d >= F.lit(weeks[0]), week_start_of(d))


def with_weeks(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Adds ``week_start`` (NULL on lead-in days) to activity rows."""
    return activity.withColumn("week_start", week_of("lesson_date", params))


def assign_week(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Each learner-day tagged with its reporting week and label."""
    return (with_weeks(activity, params)
            .select("user_id", "lesson_date", "week_start",
                    week_label("week_start").alias("week_label")))


def explode_weeks(df: DataFrame, params: ReportParams, weeks: list[dt.date] | None = None) -> DataFrame:
    """Repeats each row once per reporting week (column ``week_start``).

    The week list is a literal built from the parameters, so this is a
    generator over a bounded array, not a join."""
    wk = report_weeks(params) if weeks is None else weeks
    return df.withColumn("week_start", F.explode(weeks_array(wk)))
