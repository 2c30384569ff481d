"""Weekly distinct active learners per branch, in total and per track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.functions.dates import week_label
from branchlens.operators.weeks import report_weeks, weeks_array, with_weeks
from branchlens.params import TOTAL_SERIES, ReportParams

SUMMARY_KEYS = ("branch_id", "is_total", "series", "week_start")


def fill_weeks(counts: DataFrame, keys: list[str], values: dict[str, object],
               params: ReportParams) -> DataFrame:
    """Every group of ``counts`` in every reporting week.

    ``counts`` holds one row per group and ``week_start``, the lead-in
    bucket (``week_start`` NULL) included, so that a group seen only in the
    lead-in days still gets its weeks.  Each group's weeks are gathered into
    a map (at most one entry per reporting week) and spread over the literal
    week list; missing weeks take the defaults in ``values``.  No join and no
    second pass over ``counts`` is needed.
    """
    entry = F.struct(*[F.col(c).alias(c) for c in values])
    by_week = (counts.groupBy(*keys)
               .agg(F.map_from_entries(F.collect_list(
                   F.when(F.col("week_start").isNotNull(),
                          F.struct(F.col("week_start"), entry)))).alias("_m")))
    cells = F.transform(weeks_array(report_weeks(params)),
                        lambda w: F.struct(w.alias("week_start"),
                                           F.try_element_at(F.col("_m"), w).alias("_v")))
    out = by_week.select(*keys, F.explode(cells).alias("_c"))
    return out.select(*keys, F.col("_c.week_start").alias("week_start"),
                      *[F.coalesce(F.col(f"_c._v.{c}"), F.lit(v)).alias(c) for c, v in values.items()])


def summary_counts(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Distinct users per (branch, week bucket) in total and per named track.

    One pass with two grouping sets; ``grouping("track")`` tells the total
    row from a NULL track.  The distinct count is shuffled on the user too,
    so a large branch-week is spread over many tasks."""
    act = with_weeks(activity.select("branch_id", "user_id", "track", "lesson_date"), params)
    agg = (act.groupingSets([["branch_id", "week_start", "track"], ["branch_id", "week_start"]],
                            "branch_id", "week_start", "track")
           .agg(F.count_distinct("user_id").alias("active_users"),
                F.grouping("track").alias("g")))
    is_total = F.col("g") == 1
    return (agg.select("branch_id", is_total.alias("is_total"),
                       F.when(is_total, F.lit(TOTAL_SERIES)).otherwise(F.col("track")).alias("series"),
                       "week_start", "active_users")
            .where(F.col("series").isNotNull()))


def branch_summary(activity: DataFrame, params: ReportParams) -> DataFrame:
    """One row per branch in activity, per series (the total and each named
    track the branch has, lead-in days included) and per reporting week; 0
    for idle weeks."""
    dense = fill_weeks(summary_counts(activity, params), ["branch_id", "is_total", "series"],
                       {"active_users": 0}, params)
    return dense.select("branch_id", "is_total", "series", "week_start",
                        week_label("week_start").alias("week_label"),
                        F.col("active_users").cast("bigint").alias("active_users"))


def summary_wide(summary: DataFrame, labels: list[str]) -> DataFrame:
    """The summary laid out for export: one row per branch and series, the
    total first and then tracks by name, one column per week label."""
    wide = (summary.groupBy("branch_id", "is_total", "series")
            .pivot("week_label", labels).agg(F.first("active_users")))
    return wide.select("branch_id", "is_total", "series", *[F.col(f"`{lab}`") for lab in labels])
