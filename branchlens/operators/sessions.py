"""Study sessions: a learner's visits with no long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.dates import epoch_to_date
from branchlens.operators.activity import eligible_users, visit_days
from branchlens.operators.summary import fill_weeks
from branchlens.operators.weeks import with_weeks
from branchlens.params import ReportParams
from branchlens.sources.tables import SourceTables

SESSION_GAP = 1800  # seconds without a visit that end a session


def joined_parts(parts: DataFrame, within: list[str], gap: int) -> DataFrame:
    """Parts (started_at, ended_at) merged where each begins at most ``gap``
    seconds after the one before."""
    order = Window.partitionBy(*within).orderBy("started_at")
    pause: Column = F.col("started_at") - F.lag("ended_at").over(order)
    return (parts.withColumn("_new", F.when(pause <= gap, 0).otherwise(1))
            .withColumn("_number", F.sum("_new").over(order))
            .groupBy(*within, "_number").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
            .drop("_number"))


def study_sessions(src: SourceTables, params: ReportParams, gap: int = SESSION_GAP) -> DataFrame:
    """One row per session of qualifying visits: user_id, branch_id,
    started_at, ended_at (epoch seconds).

    Visits are joined within each hour first.  An hour holds at most two
    sessions' worth of parts, so the second pass, over the whole learner, is
    short even for an account with a large share of all visits."""
    visits = visit_days(src, params).select(
        "user_id", F.floor(F.col("visited_at") / 3600).alias("hour"),
        F.col("visited_at").alias("started_at"), F.col("visited_at").alias("ended_at")).distinct()
    by_hour = joined_parts(visits, ["user_id", "hour"], gap).drop("hour")
    return (joined_parts(by_hour, ["user_id"], gap)
            .join(eligible_users(src, params).select("user_id", "branch_id"), "user_id")
            .select("user_id", "branch_id", "started_at", "ended_at"))


def weekly_study_time(sessions: DataFrame, params: ReportParams) -> DataFrame:
    """Sessions, learners and seconds studied per branch and reporting week;
    a session belongs to the week of its first visit's day."""
    placed = with_weeks(sessions.withColumn("lesson_date", epoch_to_date("started_at", params.tz)), params)
    per_learner = placed.groupBy("branch_id", "week_start", "user_id").agg(
        F.count("*").alias("sessions"), F.sum(F.col("ended_at") - F.col("started_at")).alias("study_seconds"))
    counts = per_learner.groupBy("branch_id", "week_start").agg(
        F.sum("sessions").alias("sessions"), F.count("*").alias("learners"), F.sum("study_seconds").alias("study_seconds"))
    zero = F.lit(0).cast("long")
    return (fill_weeks(counts, ["branch_id"], {"sessions": 0, "learners": 0, "study_seconds": 0}, params)
            .select("branch_id", "week_start", *[(F.col(c) + zero).alias(c) for c in ("sessions", "learners", "study_seconds")]))


def peak_concurrency(sessions: DataFrame, params: ReportParams) -> DataFrame:
    """The most learners who studied at once, per branch and reporting week, and
    when there first were as many (``reached_at``, epoch seconds).  Weeks in
    which no session began have no row.

    Only a session's start can raise the number, which is a running sum of starts
    less ends.  It is summed within each hour, on top of the sum of all hours
    before, so that a branch with many sessions is spread over many tasks."""
    change = F.explode(F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("began"), F.lit(0).alias("over")),
                               F.struct((F.col("ended_at") + 1).alias("at"), F.lit(0).alias("began"), F.lit(1).alias("over"))))
    moments = (sessions.select("branch_id", change.alias("change")).select("branch_id", "change.*")
               .groupBy("branch_id", "at").agg(F.sum("began").alias("began"), F.sum(F.col("began") - F.col("over")).alias("more"))
               .withColumn("hour", F.floor(F.col("at") / 3600)))
    hours = moments.groupBy("branch_id", "hour").agg(F.sum("more").alias("more"))
    before = Window.partitionBy("branch_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("branch_id", "hour", F.coalesce(F.sum("more").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("branch_id", "hour").orderBy("at")
    levels = (moments.join(carried, ["branch_id", "hour"]).withColumn("learners", F.col("carried") + F.sum("more").over(within))
              .where("began > 0").withColumn("lesson_date", epoch_to_date("at", params.tz)))
    peak = F.max(F.struct("learners", (-F.col("at")).alias("before")))
    return (with_weeks(levels, params).where("week_start is not null").groupBy("branch_id", "week_start").agg(peak.alias("peak"))
            .select("branch_id", "week_start", "peak.learners", (-F.col("peak.before")).alias("reached_at")))
