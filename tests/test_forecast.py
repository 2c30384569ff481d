"""Forecasts and shifts of weekly activity: back-tests on stored tables, and plain versions on small series."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from branchlens.operators.forecast import LEVEL, SLOPE, branch_forecast, smoothed
from branchlens.operators.shifts import activity_shifts, level_starts
from branchlens.params import ReportParams
from branchlens.plans import jobs
from builders import BRANCH, BRANCH_TYPES, LESSONS, TRACK_NAMES, TRACKS, lesson, make_sources, noon

PARAMS = ReportParams(as_of=dt.date(2026, 6, 24))
SATURDAY = dt.date(2026, 6, 20)


def school(spark, weekly):
    """weekly: active learners by weeks before the last whole one."""
    visits = [(u, 1, lesson(3), noon(str(SATURDAY - dt.timedelta(weeks=back, days=1)))) for back, n in weekly.items() for u in range(n)]
    return make_sources(spark, lessons_followup=visits, users_new=[(u, "A", "B", "c", 0, 10) for u in range(60)], lessons_mapping=LESSONS,
                        branch=BRANCH, branch_types=BRANCH_TYPES, tracks=TRACKS, track_name=TRACK_NAMES)


def test_back_tests_on_stored_tables(spark, sf01):
    found = jobs.branch_forecast(spark, sf01).toPandas()
    assert not found.duplicated(["made_on", "branch_id", "week_start"]).any()
    assert ((0 <= found["low"]) & (found["low"] <= found["forecast"]) & (found["forecast"] <= found["high"])).all()
    latest = found["made_on"] == SATURDAY
    assert found["active_users"][latest].isna().all() and found["active_users"][~latest].notna().all()
    back = found[~latest]
    assert len(back) >= 200 and 0.6 <= back["active_users"].between(back["low"], back["high"]).mean() <= 0.97
    counts = jobs.branch_summary(spark, sf01, PARAMS.with_(n_weeks=30)).where("is_total").toPandas().set_index(["branch_id", "week_start"])["active_users"]
    last = [counts.get((b, m - dt.timedelta(days=6)), 0) for b, m in zip(back["branch_id"], back["made_on"])]
    assert [counts.get((b, w), 0) for b, w in zip(back["branch_id"], back["week_start"])] == back["active_users"].tolist()
    assert (back["forecast"] - back["active_users"]).abs().sum() <= 1.1 * (back["active_users"] - last).abs().sum()


def test_later_weeks_do_not_change_a_forecast(spark):
    weekly = {back: 10 + back % 3 for back in range(12, 60)}
    rows = lambda src: {(r.made_on, r.week_start): (r.forecast, r.low, r.high) for r in branch_forecast(src, PARAMS).collect()}
    before, after = rows(school(spark, weekly)), rows(school(spark, weekly | {5: 50, 0: 3, -1: 40}))
    early = SATURDAY - dt.timedelta(weeks=12)
    assert len(before) == 20 and {k: v for k, v in before.items() if k[0] <= early} == {k: v for k, v in after.items() if k[0] <= early}
    assert before != after


def test_few_or_no_weeks(spark):
    assert branch_forecast(school(spark, {}), PARAMS).count() == 0
    found = branch_forecast(school(spark, {0: 5}), PARAMS).collect()
    assert [(r.made_on, r.forecast) for r in found] == [(SATURDAY, 5.0)] * 4 and all(r.low < 5 < r.high for r in found)


def test_smoothing(spark):
    series = [0.0, 0.0, 4.0, 6.0, 5.0, 9.0]
    level, slope = 4.0, 0.0
    for active in series[3:]:
        expected = level + slope
        new = expected + LEVEL * (active - expected)
        level, slope = new, slope + SLOPE * (new - level - slope)
    row = spark.createDataFrame([(series,)], "s array<double>").select(smoothed(F.col("s")).alias("state")).first()["state"]
    assert (row["level"], row["slope"], row["started"]) == (pytest.approx(level), pytest.approx(slope), True)


def test_levels_equal_an_exhaustive_search(spark):
    rng = random.Random(4)
    series = [[rng.choice([1.0, 1.5, 2.0]) + 6 * (i > cut) for i in range(9)] for cut in (2, 5, 9)] + [[float(rng.randint(0, 9)) for _ in range(9)] for _ in range(12)] + [[3.0]]

    def cost(values, starts):
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
        return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) + 5 for p in parts)

    found = spark.createDataFrame([(s,) for s in series], "s array<double>").select("s", level_starts(F.col("s"), 5.0).alias("starts")).collect()
    for values, starts in found:
        others = [[0, *rest] for n in range(len(values)) for rest in itertools.combinations(range(1, len(values)), n)]
        assert cost(values, starts) == pytest.approx(min(cost(values, o) for o in others))


def test_a_branch_that_grew(spark):
    weekly = {back: (40 if back < 10 else 12) + back % 2 for back in range(70)}
    found = activity_shifts(school(spark, weekly), PARAMS).collect()
    assert [(r.branch_id, r.week_start) for r in found] == [(10, SATURDAY - dt.timedelta(weeks=9, days=6))]
    assert (found[0].before, found[0].after) == (12.5, 40.5)
    assert activity_shifts(school(spark, {back: 12 for back in range(70)}), PARAMS).count() == 0
