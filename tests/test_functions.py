"""Scalar functions: title case, id parsing, days in a zone, weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from branchlens.functions.dates import epoch_to_date, sundays_between, week_label
from branchlens.operators.weeks import report_weeks, shown_weeks, week_calendar
from branchlens.params import ReportParams


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_epoch_to_date_in_zone(spark):
    assert one(spark, lambda c: epoch_to_date(c, "UTC"), 1713650400, "bigint") == dt.date(2024, 4, 20)
    assert one(spark, lambda c: epoch_to_date(c, "Asia/Jerusalem"), 1713650400, "bigint") == dt.date(2024, 4, 21)
    assert one(spark, lambda c: epoch_to_date(c, "UTC"), 0, "bigint") == dt.date(1970, 1, 1)


def test_epoch_to_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert one(spark, lambda c: epoch_to_date(c, "Asia/Jerusalem"), 1713650400, "bigint") == dt.date(2024, 4, 21)
        assert one(spark, lambda c: epoch_to_date(c, "UTC"), 1713650400, "bigint") == dt.date(2024, 4, 20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_week_label(spark):
    assert one(spark, week_label, dt.date(2024, 1, 14), "date") == "14/01/2024-20/01/2024"


def test_calendar_without_a_sunday_is_empty(spark):
    assert week_calendar(spark, dt.date(2024, 1, 15), dt.date(2024, 1, 17)).count() == 0


def test_calendar_of_a_year(spark):
    rows = week_calendar(spark, 2024, 2024).collect()
    assert len(rows) == 52
    assert rows[0].week_start == dt.date(2024, 1, 7) and rows[-1].week_start == dt.date(2024, 12, 29)
    assert rows[-1].week_index == 51 and rows[0].week_end == dt.date(2024, 1, 13)


def test_calendar_bounds_forms():
    assert sundays_between([dt.date(2024, 1, 1)], dt.datetime(2024, 1, 14, 18)) == [
        dt.date(2024, 1, 7), dt.date(2024, 1, 14)]


def test_sunday_run_weeks():
    sunday = ReportParams(as_of=dt.date(2024, 4, 21))
    assert len(report_weeks(sunday)) == 16 and report_weeks(sunday)[0] == dt.date(2024, 1, 7)
    assert len(shown_weeks(sunday)) == 14
    assert len(shown_weeks(sunday.with_(sunday_trim=1))) == 15
    wednesday = ReportParams(as_of=dt.date(2024, 4, 24))
    assert len(report_weeks(wednesday)) == 15 and len(shown_weeks(wednesday)) == 15
    assert wednesday.range_start == dt.date(2024, 1, 10)
