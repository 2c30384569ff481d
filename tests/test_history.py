"""Reports over several run dates."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from branchlens.params import ReportParams
from branchlens.plans import history, jobs
from tables import data_root


def test_backfill_equals_standalone_runs(spark, sf01):
    last = ReportParams().as_of
    first = last - dt.timedelta(days=21)
    back = history.summary_backfill(spark, sf01, first_run=first, last_run=last).cache()
    assert {r.run_date for r in back.select("run_date").distinct().collect()} == set(history.run_dates(first, last))
    for run in (first, last):
        one = jobs.branch_summary(spark, sf01, ReportParams(as_of=run))
        part = back.where(F.col("run_date") == F.lit(run)).drop("run_date").select(*one.columns)
        assert part.exceptAll(one).count() == 0 and one.exceptAll(part).count() == 0


def test_sunday_run_in_backfill(spark, sf01):
    sunday = dt.date(2026, 6, 21)
    back = history.summary_backfill(spark, sf01, first_run=sunday, last_run=sunday)
    assert back.select("week_start").distinct().count() == 16


def test_archive_keeps_the_latest_run_of_each_partition(spark, sf01):
    as_of = ReportParams().as_of
    before = as_of - dt.timedelta(days=7)
    runs = [(before, None), (as_of, 1), (as_of, None), (as_of, 1)]
    archive = history.archive_runs(spark, sf01, runs=runs)
    got = {r.run_date for r in archive.select("run_date").distinct().collect()}
    assert got == {before, as_of}
    for day in (before, as_of):
        one = jobs.branch_summary(spark, sf01, ReportParams(as_of=day)).drop("week_label")
        part = archive.where(F.col("run_date") == F.lit(day)).drop("run_date").select(*one.columns)
        assert part.exceptAll(one).count() == 0 and one.exceptAll(part).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_irregular_run_dates_equal_standalone_runs(spark, scale):
    from branchlens.operators import activity as act_ops
    from branchlens.sources.tables import load_sources
    folder = os.path.join(data_root(), scale)
    # a Saturday, then a Sunday, Wednesday and Friday of one week, and an
    # earlier Saturday: runs sharing a week and runs on week ends
    runs = [dt.date(2026, 5, 2), dt.date(2026, 6, 20), dt.date(2026, 6, 21), dt.date(2026, 6, 24),
            dt.date(2026, 6, 26)]
    p = ReportParams()
    span = p.with_(as_of=max(runs), n_weeks=p.n_weeks + ((max(runs) - min(runs)).days + 6) // 7)
    src = load_sources(spark, folder, history.VISIT_TABLES)
    back = history.summary_history(act_ops.build_activity(src, span, with_roles=False), runs, p.n_weeks).cache()
    for run in runs:
        one = jobs.branch_summary(spark, folder, ReportParams(as_of=run))
        part = back.where(F.col("run_date") == F.lit(run)).drop("run_date").select(*one.columns)
        assert part.exceptAll(one).count() == 0 and one.exceptAll(part).count() == 0, run
