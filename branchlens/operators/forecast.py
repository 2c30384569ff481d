"""Active learners of the coming weeks, forecast per branch with a range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.functions.dates import week_start_of
from branchlens.operators.activity import eligible_users, learner_days
from branchlens.params import ReportParams
from branchlens.session import cut_lineage
from branchlens.sources.tables import SourceTables

LEVEL, SLOPE = 0.5, 0.05  # how much of a new week's surprise goes into the level, and of the level's into its slope


def weekly_series(src: SourceTables, params: ReportParams, weeks: list[dt.date]) -> DataFrame:
    """One row per branch: ``first_week`` with activity, ever, and ``series``, its
    distinct active learners in each of ``weeks``."""
    days = learner_days(src, params).select("user_id", week_start_of("lesson_date").alias("week")).distinct()
    counts = (days.join(eligible_users(src, params).select("user_id", "branch_id"), "user_id")
              .groupBy("branch_id", "week").agg(F.count("*").alias("active")))
    by_week = counts.groupBy("branch_id").agg(
        F.min("week").alias("first_week"),
        F.map_from_entries(F.collect_list(F.when(F.col("week") >= F.lit(weeks[0]), F.struct("week", "active")))).alias("found"))
    return by_week.select("branch_id", "first_week", F.transform(
        F.array(*[F.lit(w) for w in weeks]), lambda w: F.coalesce(F.try_element_at("found", w), F.lit(0)).cast("double")).alias("series"))


def smoothed(series: Column) -> Column:
    """Level and slope at the end of a series by double exponential smoothing
    (Holt, 1957), from its first week with activity on."""
    def add(state: Column, active: Column) -> Column:
        expected = state["level"] + state["slope"]
        level = F.when(state["started"], expected + LEVEL * (active - expected)).otherwise(active)
        slope = F.when(state["started"], state["slope"] + SLOPE * (level - state["level"] - state["slope"])).otherwise(F.lit(0.0))
        return F.struct(level.alias("level"), slope.alias("slope"), (state["started"] | (active > 0)).alias("started"))

    return F.aggregate(series, F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("slope"), F.lit(False).alias("started")), add)


def branch_forecast(src: SourceTables, params: ReportParams, h: int = 4, tests: int = 4, learn_weeks: int = 26, history: int = 52) -> DataFrame:
    """One row per ``made_on``, branch with activity by then, and each of the
    next ``h`` weeks: forecast, its 80% range from ``low`` to ``high``, and what
    came (``active_users``; NULL for the latest).

    ``made_on`` is the last Saturday up to ``as_of`` and, as back-tests, those h,
    2h, ... weeks earlier.  The range follows from how far forecasts of all
    branches were off in the ``learn_weeks`` weeks before, against the square
    root of their size.  Nothing after ``made_on`` enters a forecast."""
    saturday = params.as_of - dt.timedelta(days=(params.as_of.weekday() - 5) % 7)
    size = history + learn_weeks + h * tests
    weeks = [saturday - dt.timedelta(days=6 + 7 * back) for back in range(size - 1, -1, -1)]
    made = {size - h * back: saturday - dt.timedelta(weeks=h * back) for back in range(tests + 1)}  # by weeks known

    series = cut_lineage(weekly_series(src, params, weeks))
    known = F.explode(F.sequence(F.lit(min(made) - learn_weeks), F.lit(size))).alias("known")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(h))).alias("ahead")
    states = series.select("branch_id", "first_week", "series", known).withColumn("state", smoothed(F.slice("series", 1, F.col("known"))))
    outlook = cut_lineage(states.select("*", ahead).select(
        "branch_id", "first_week", "known", "ahead", "state.started", F.greatest(F.lit(0.0), F.col("state.level") + F.col("state.slope") * F.col("ahead")).alias("forecast"),
        F.try_element_at("series", F.col("known") + F.col("ahead")).cast("long").alias("active_users")))

    spread = F.sqrt(F.col("forecast") + 1)
    at = F.explode(F.filter(F.array(*[F.lit(m) for m in made]), lambda m: (F.col("known") + F.col("ahead") <= m) & (F.col("known") > m - learn_weeks)))
    errors = outlook.where("started").select("ahead", at.alias("known"), ((F.col("active_users") - F.col("forecast")) / spread).alias("error"))
    ranges = errors.groupBy("known", "ahead").agg(F.percentile_approx("error", [0.1, 0.9], 10_000).alias("range"))  # at most h rows per made_on

    date = F.element_at(F.create_map(*[F.lit(x) for pair in made.items() for x in pair]), F.col("known"))
    usual = 1.28  # of a normal distribution, where no forecast is old enough to tell
    return (outlook.where(F.col("known").isin(list(made))).join(F.broadcast(ranges), ["known", "ahead"], "left").withColumn("made_on", date)
            .where(F.col("first_week") <= F.col("made_on"))
            .select("made_on", "branch_id", F.date_add("made_on", 7 * F.col("ahead") - 6).alias("week_start"), "forecast",
                    F.greatest(F.lit(0.0), F.col("forecast") + F.least(F.lit(0.0), F.coalesce(F.col("range")[0], F.lit(-usual))) * spread).alias("low"),
                    (F.col("forecast") + F.greatest(F.lit(0.0), F.coalesce(F.col("range")[1], F.lit(usual))) * spread).alias("high"), "active_users"))
