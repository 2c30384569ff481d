"""The risk that an active learner stops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.dates import epoch_bounds
from branchlens.operators.activity import eligible_users, visit_days
from branchlens.params import ReportParams
from branchlens.session import cut_lineage
from branchlens.sources.tables import SourceTables


def active_periods(src: SourceTables, params: ReportParams, weeks: int) -> DataFrame:
    """One row per learner and period of ``weeks`` weeks with activity, where
    period 0 ends on ``as_of``: ``recency`` (days from the last active day to
    the period's end), ``days`` (active days), and ``stopped``, whether the
    learner wasn't active in the following period (NULL for period 0)."""
    visits = src["lessons_followup"].where(F.col("timestamp") < epoch_bounds(params.as_of, params.as_of, params.tz)[1])
    age = F.date_diff(F.lit(params.as_of), "lesson_date")
    period = F.floor(F.col("age") / (7 * weeks)).cast("int")
    days = (visit_days(src, params, date_range=False, visits=visits).select("user_id", age.alias("age")).where("age >= 0").distinct()
            .join(eligible_users(src, params).select("user_id", "branch_id"), "user_id"))
    found = (days.groupBy("user_id", "branch_id", period.alias("period"))
             .agg(F.min("age").alias("last"), F.count("*").alias("days")))
    following = F.lag("period").over(Window.partitionBy("user_id").orderBy("period"))
    return found.select("user_id", "branch_id", "period", (F.col("last") - F.col("period") * 7 * weeks).alias("recency"), "days",
                        F.when(F.col("period") > 0, F.coalesce(following != F.col("period") - 1, F.lit(True))).alias("stopped"))


def stop_rates(periods: DataFrame, learn_periods: int, prior: int) -> DataFrame:
    """The share of learners who stopped, by how recently and how often they
    were active, as known at the end of periods 1 and 0 (``period``).

    Each is learned from the ``learn_periods`` periods before it.  A rare
    combination leans on the share of its recency, and that on the share of
    all, as if ``prior`` more learners had followed it."""
    counts = periods.groupBy("period", "recent", "often").agg(F.count("*").alias("n"), F.count_if("stopped").alias("stops"))
    back = F.col("period") - F.col("at")
    known = (counts.withColumn("at", F.explode(F.array(F.lit(0), F.lit(1)))).where(back.between(0, learn_periods))
             .groupBy("at", "recent", "often")  # a few cells, those without a past included
             .agg(F.sum(F.when(back > 0, F.col("n")).otherwise(0)).alias("n"), F.sum(F.when(back > 0, F.col("stops")).otherwise(0)).alias("stops")))

    def share(keys: list[str], otherwise: Column) -> Column:
        among = Window.partitionBy(*keys)
        return (F.sum("stops").over(among) + prior * otherwise) / (F.sum("n").over(among) + prior)

    return (known.withColumn("risk", share(["at"], F.lit(0.5)))
            .withColumn("risk", share(["at", "recent"], F.col("risk")))
            .withColumn("risk", share(["at", "recent", "often"], F.col("risk")))
            .select(F.col("at").alias("period"), "recent", "often", "risk"))


def dropout_risk(src: SourceTables, params: ReportParams, weeks: int = 4, learn_periods: int = 13, prior: int = 5) -> DataFrame:
    """The probability that a learner active in the last ``weeks`` weeks isn't
    active in the next ones, on ``as_of`` and, as a back-test with the outcome
    (``stopped``), so many weeks earlier.

    It follows from what happened to learners who had been active as recently
    and as often, both in steps of doubling, in the ``learn_periods`` periods
    before; later visits don't change it."""
    def step(number: Column) -> Column:
        return F.floor(F.log2(number)).cast("int")

    periods = cut_lineage(active_periods(src, params, weeks).where(F.col("period") <= learn_periods + 1)
                          .withColumn("recent", step(F.col("recency") + 1)).withColumn("often", step(F.col("days"))))
    rates = stop_rates(periods, learn_periods, prior)  # recency and days of a period bound its rows
    ends = F.when(F.col("period") == 0, F.lit(params.as_of)).otherwise(F.lit(params.as_of - dt.timedelta(weeks=weeks)))
    return (periods.where("period <= 1").join(F.broadcast(rates), ["period", "recent", "often"])
            .select(ends.alias("scored_on"), "user_id", "branch_id", "risk", "stopped"))
