"""Laws that hold between the reports, on the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from branchlens.operators.activity import build_activity
from branchlens.operators.summary import branch_summary
from branchlens.params import ReportParams
from branchlens.plans import jobs
from branchlens.sources.schemas import RELATIONAL_SOURCES
from branchlens.sources.tables import SourceTables, load_sources

PARAMS = ReportParams()


@pytest.fixture(scope="module")
def summary(spark, sf01):
    return jobs.branch_summary(spark, sf01, PARAMS).cache()


@pytest.fixture(scope="module")
def totals(summary):
    return {(r.branch_id, r.week_start): r.active_users for r in summary.where("is_total").collect()}


def test_activity_is_unique_per_learner_day(spark, sf01):
    act = jobs.activity_table(spark, sf01, PARAMS)
    assert act.count() == act.select("user_id", "lesson_date").distinct().count()


def test_every_series_has_every_week(summary):
    per_series = summary.groupBy("branch_id", "is_total", "series").agg(F.count("*").alias("n"))
    assert {r.n for r in per_series.collect()} == {15}


def test_tracks_never_exceed_the_total(summary, totals):
    for r in summary.where(~F.col("is_total")).collect():
        assert r.active_users <= totals[(r.branch_id, r.week_start)]


def test_staff_and_participants_add_up(spark, sf01, totals):
    for r in jobs.staff_weekly_split(spark, sf01, PARAMS).collect():
        assert r.staff_users + r.participant_users == totals[(r.branch_id, r.week_start)]


def test_active_days_rows_match_the_total(spark, sf01, totals):
    rows = jobs.weekly_active_days(spark, sf01, PARAMS).groupBy("branch_id", "week_start").count().collect()
    assert {(r.branch_id, r.week_start): r["count"] for r in rows} == {k: v for k, v in totals.items() if v}
    assert all(1 <= r.active_days <= 7 for r in jobs.weekly_active_days(spark, sf01, PARAMS).collect())


def test_daily_counts_stay_below_the_week(spark, sf01, totals):
    for r in jobs.daily_active_users(spark, sf01, PARAMS).collect():
        week = r.lesson_date - dt.timedelta(days=(r.lesson_date.isoweekday() % 7))
        if (r.branch_id, week) in totals:
            assert r.active_users <= totals[(r.branch_id, week)]


def test_rollup_levels_nest(spark, sf01):
    rows = jobs.weekly_active_rollup(spark, sf01, PARAMS).collect()
    network = {r.week_start: r.active_users for r in rows if r.level == "network"}
    for r in rows:
        assert r.active_users <= network[r.week_start]


def test_streaks_are_ordered(spark, sf01):
    for r in jobs.learner_streaks(spark, sf01, PARAMS).collect():
        assert 0 <= r.current_streak <= r.longest_streak <= r.weeks_active


def test_cohorts_sum_to_the_network(spark, sf01):
    rollup = {r.week_start: r.active_users for r in jobs.weekly_active_rollup(spark, sf01, PARAMS).collect()
              if r.level == "network"}
    sums = {}
    for r in jobs.join_cohort_weekly(spark, sf01, PARAMS).collect():
        sums[r.week_start] = sums.get(r.week_start, 0) + r.active_users
    assert sums == rollup


def test_audit_accounts_for_every_visit(spark, sf01):
    audit = jobs.visit_quality_audit(spark, sf01, PARAMS).collect()
    assert len(audit) == 8
    assert sum(r.visits for r in audit) == load_sources(spark, sf01, ("lessons_followup",))["lessons_followup"].count()


def test_one_branch_equals_its_slice(spark, sf01):
    src = load_sources(spark, sf01, RELATIONAL_SOURCES)
    full = build_activity(src, PARAMS).where(F.col("branch_id") == 2)
    one = build_activity(src, PARAMS, branch_id=2)
    assert one.count() > 0 and full.exceptAll(one).count() == 0 and one.exceptAll(full).count() == 0


def test_row_order_partitioning_and_session_zone_change_nothing(spark, sf01, summary):
    src = load_sources(spark, sf01, RELATIONAL_SOURCES)
    shuffled = SourceTables({name: df.repartition(7) if name == "lessons_followup" else df
                             for name, df in src.frames.items()})
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = branch_summary(build_activity(shuffled, PARAMS, with_roles=False), PARAMS)
        assert other.exceptAll(summary).count() == 0 and summary.exceptAll(other).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
