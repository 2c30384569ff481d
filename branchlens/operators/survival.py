"""How long learners stay with a track, those still active counted for as
long as they are known to have stayed (Kaplan and Meier, 1958)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.operators.activity import eligible_users, learner_days
from branchlens.params import ReportParams
from branchlens.sources.tables import SourceTables


def track_times(src: SourceTables, params: ReportParams, k: int) -> DataFrame:
    """(track, weeks, stopped) for every learner of a named track: the whole
    weeks between their first and last day with it, and whether the last one is
    more than ``k`` weeks ago."""
    times = (learner_days(src, params).where("track is not null").groupBy("user_id", "track")
             .agg(F.min("lesson_date").alias("first"), F.max("lesson_date").alias("last")))
    return times.join(eligible_users(src, params).select("user_id"), "user_id", "left_semi").select(
        "track", F.floor(F.date_diff("last", "first") / 7).cast("int").alias("weeks"),
        (F.date_diff(F.lit(params.as_of), "last") > 7 * k).alias("stopped"))


def survival(times: DataFrame, group: str) -> DataFrame:
    """One row per group and number of weeks that occurs in it: ``at_risk``, who
    stayed at least as long; ``stopped``, who stopped then; and ``staying``, the
    estimated share who stay longer.  Only counts per week are put in order."""
    counts = times.groupBy(group, "weeks").agg(F.count("*").alias("left"), F.count_if("stopped").alias("stopped"))
    later = Window.partitionBy(group).orderBy(F.col("weeks").desc())
    earlier = Window.partitionBy(group).orderBy("weeks")
    return (counts.withColumn("at_risk", F.sum("left").over(later))
            .withColumn("staying", F.product(1 - F.col("stopped") / F.col("at_risk")).over(earlier))
            .select(group, "weeks", "at_risk", "stopped", "staying"))
