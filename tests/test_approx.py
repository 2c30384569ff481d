"""Approximate reports stay within their error bounds of the exact values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from branchlens.plans import jobs
from branchlens.plans.reference import reference_sql
from tables import data_root, duck_views


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_weekly_estimates_within_five_percent(spark, scale):
    folder = os.path.join(data_root(), scale)
    exact = jobs.branch_summary(spark, folder).where("is_total").select("branch_id", "week_start", "active_users")
    est = jobs.approx_weekly_active_users(spark, folder)
    both = exact.join(est, ["branch_id", "week_start"], "full_outer").collect()
    assert both and all(r.active_users is not None and r.active_users_estimate is not None for r in both)
    for r in both:
        if r.active_users == 0:
            assert r.active_users_estimate == 0
        else:
            assert abs(r.active_users_estimate - r.active_users) <= 0.05 * r.active_users


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_monthly_estimates_within_five_percent(spark, scale):
    folder = os.path.join(data_root(), scale)
    exact = {(b, m): n for b, m, n in duck_views(folder).sql(reference_sql("approx_distinct_learners_exact")).fetchall()}
    est = {(r.branch_id, r.month): r.learners_estimate for r in jobs.approx_distinct_learners(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf01):
    act = jobs.activity_table(spark, sf01).where(F.col("track").isNotNull())
    values = {}
    for r in act.select("track", "lesson_no").collect():
        values.setdefault(r.track, []).append(r.lesson_no)
    got = jobs.approx_lesson_quantiles(spark, sf01).collect()
    assert {r.track for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.track])
        n = len(xs)
        assert r.rows == n
        for q, v in ((0.5, r.median_lesson), (0.9, r.p90_lesson)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (r.track, q, v)
            assert min(ranks) - 0.01 * n <= q * n <= max(ranks) + 0.01 * n, (r.track, q, v)


@pytest.mark.parametrize("name", ["approx_weekly_active_users", "approx_distinct_learners",
                                  "approx_lesson_quantiles"])
def test_estimates_have_their_columns(spark, sf01, name):
    cols = {"approx_weekly_active_users": ["branch_id", "week_start", "active_users_estimate"],
            "approx_distinct_learners": ["branch_id", "month", "learners_estimate"],
            "approx_lesson_quantiles": ["track", "rows", "median_lesson", "p90_lesson"]}[name]
    assert getattr(jobs, name)(spark, sf01).columns == cols
