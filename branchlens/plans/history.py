"""Reports over several run dates: the summary backfill and the dated archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.functions.dates import week_label, week_start_of
from branchlens.operators import activity as act_ops
from branchlens.operators import summary as sum_ops
from branchlens.params import TOTAL_SERIES, ReportParams
from branchlens.session import path_join, run_dir
from branchlens.sinks.archive import read_archive, write_archive
from branchlens.sources.tables import load_sources

VISIT_TABLES = ("lessons_followup", "users_new", "lessons_mapping", "branch", "branch_types",
                "tracks", "track_name")


def run_dates(first_run: dt.date, last_run: dt.date) -> list[dt.date]:
    """first_run, first_run + 7 days, ... while not after last_run."""
    out, d = [], first_run
    while d <= last_run:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def _run_weeks(run_date: Column, n_weeks: int) -> Column:
    """The Sundays of the range of ``run_date``, as an array."""
    start = F.date_sub(run_date, 7 * n_weeks)
    first = F.next_day(F.date_sub(start, 1), "Sun")
    return F.sequence(first, run_date, F.expr("INTERVAL 7 DAYS"))


def summary_history(activity: DataFrame, runs: list[dt.date], n_weeks: int) -> DataFrame:
    """The branch summary of every run date from one activity table that
    covers all their ranges.

    A day's chosen visit does not depend on the run date, so the activity is
    built once.  A run counts each of its reporting weeks up to the end of
    the week or up to the run date, whichever comes first, so the count of a
    whole week is shared by every run after it.  Each learner-day is
    therefore repeated once per distinct last day ("cut") its week is
    counted to: the week's end, if some later run reports the week, plus
    each run date inside the week from the day on.  Distinct learners are
    counted per (branch, series, week, cut) and only that small table is
    spread over the runs.  Lead-in days, which only make a series appear in
    a run, are reduced to one row per (run, branch, track)."""
    if not runs:
        raise ValueError("no run dates")
    runs_col = F.array(*[F.lit(r) for r in sorted(set(runs))])
    span = 7 * n_weeks
    act = activity.select("branch_id", "user_id", "track", "lesson_date",
                          week_start_of("lesson_date").alias("week"))
    d, w = F.col("lesson_date"), F.col("week")
    week_end = F.date_add(w, 6)

    def reports(r: Column) -> Column:
        # run r reports week w when w is one of the Sundays of its range
        return (w <= r) & (F.date_sub(r, span) <= w)

    whole = F.when(F.exists(runs_col, lambda r: (r >= week_end) & reports(r)), F.array(week_end))
    inside = F.filter(runs_col, lambda r: (r >= d) & (r < week_end) & reports(r))
    cuts = F.concat(F.coalesce(whole, F.array().cast("array<date>")), inside)
    cells = act.select("branch_id", "user_id", "track", "week", F.explode(cuts).alias("cut"))
    agg = (cells.groupingSets([["branch_id", "week", "cut", "track"], ["branch_id", "week", "cut"]],
                              "branch_id", "week", "cut", "track")
           .agg(F.count_distinct("user_id").alias("active_users"), F.grouping("track").alias("g")))
    is_total = F.col("g") == 1
    series = F.when(is_total, F.lit(TOTAL_SERIES)).otherwise(F.col("track"))
    # the runs that read each cell: every reporting run after a whole week,
    # or the one run whose date is the cut
    later = F.filter(runs_col, lambda r: (r >= F.col("cut")) & (F.date_sub(r, span) <= F.col("week")))
    readers = F.when(F.col("cut") == F.date_add("week", 6), later).otherwise(F.array(F.col("cut")))
    counts = agg.select(F.explode(readers).alias("run_date"), "branch_id", is_total.alias("is_total"),
                        series.alias("series"), F.col("week").alias("week_start"), "active_users")

    # lead-in days of run r: in its range, but before its first Sunday
    lead = F.filter(runs_col, lambda r: (d >= F.date_sub(r, span)) & (w < F.date_sub(r, span)))
    lead_in = act.select(F.explode(lead).alias("run_date"), "branch_id", "track").distinct()
    seen = lead_in.select("run_date", "branch_id", F.explode(F.array(
        F.struct(F.lit(True).alias("is_total"), F.lit(TOTAL_SERIES).alias("series")),
        F.struct(F.lit(False).alias("is_total"), F.col("track").alias("series")))).alias("_s"))
    seen = seen.select("run_date", "branch_id", "_s.is_total", "_s.series",
                       F.lit(None).cast("date").alias("week_start"), F.lit(None).cast("long").alias("active_users"))

    keys = ["run_date", "branch_id", "is_total", "series"]
    by_week = (counts.unionByName(seen).where(F.col("series").isNotNull())
               .groupBy(*keys)
               .agg(F.map_from_entries(F.collect_list(F.when(
                   F.col("week_start").isNotNull(),
                   F.struct("week_start", "active_users")))).alias("_m")))
    grid = F.transform(_run_weeks(F.col("run_date"), n_weeks),
                       lambda wk: F.struct(wk.alias("week_start"),
                                           F.coalesce(F.try_element_at(F.col("_m"), wk),
                                                      F.lit(0).cast("bigint")).alias("n")))
    out = by_week.select(*keys, F.explode(grid).alias("_c"))
    return out.select("run_date", "branch_id", "is_total", "series",
                      F.col("_c.week_start").alias("week_start"),
                      week_label(F.col("_c.week_start")).alias("week_label"),
                      F.col("_c.n").cast("bigint").alias("active_users"))


def summary_backfill(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                     first_run: dt.date | None = None, last_run: dt.date | None = None) -> DataFrame:
    """The weekly branch summary of every run date from ``first_run`` to
    ``last_run`` (default: the eight weekly runs ending at ``params.as_of``)."""
    p = params or ReportParams()
    last = last_run or p.as_of
    first = first_run or (last - dt.timedelta(days=7 * 7))
    runs = run_dates(first, last)
    if not runs:
        raise ValueError("first_run is after last_run")
    span = p.with_(as_of=runs[-1], n_weeks=p.n_weeks + (runs[-1] - runs[0]).days // 7)
    src = load_sources(spark, source_dir, VISIT_TABLES)
    # one activity table over the union of the ranges; both ends fall on run dates
    activity = act_ops.build_activity(src, span, with_roles=False)
    return summary_history(activity, runs, p.n_weeks)


# Default runs of the archive job: two weekly runs, a same-day rerun of the
# second and a one-branch rerun of the first.
def default_archive_runs(as_of: dt.date) -> list[tuple[dt.date, int | None]]:
    week_before = as_of - dt.timedelta(days=7)
    return [(week_before, None), (as_of, None), (as_of, None), (week_before, 1)]


def archive_runs(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                 runs: list[tuple[dt.date, int | None]] | None = None,
                 archive_dir: str | None = None) -> DataFrame:
    """Applies the runs in order to the summary archive (each an as_of and
    optionally one branch) and returns the archive read back."""
    p = params or ReportParams()
    archive = archive_dir or path_join(run_dir(spark, "archive_runs"), "summary")
    src = load_sources(spark, source_dir, VISIT_TABLES)
    for as_of, branch_id in runs or default_archive_runs(p.as_of):
        rp = p.with_(as_of=as_of)
        activity = act_ops.build_activity(src, rp, with_roles=False, branch_id=branch_id)
        summary = sum_ops.branch_summary(activity, rp).drop("week_label")
        write_archive(summary, archive, as_of, branch_id=branch_id)
    return read_archive(spark, archive, summary.schema).select("run_date", "branch_id", "is_total", "series",
                                               "week_start", "active_users")
