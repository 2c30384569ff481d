"""Weeks in which the level of a branch's activity shifted."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.operators.forecast import weekly_series
from branchlens.params import ReportParams
from branchlens.sources.tables import SourceTables


def level_starts(series: Column, penalty: float) -> Column:
    """Where the levels of a series begin (from 0), chosen so that the squared
    distances from each level's mean plus ``penalty`` per level sum to the least.

    The best division of the first n values extends the best one of fewer by
    one level; all are built up in turn (Jackson and others, 2005)."""
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0.0)), lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)))

    prefixes = F.struct(sums(series).alias("sum"), sums(F.transform(series, lambda v: v * v)).alias("squares"))
    start = F.struct(F.lit(0.0).alias("cost"), F.array().cast("array<int>").alias("starts"))

    def best(prefix: Column) -> Column:
        def extend(done: Column, end: Column) -> Column:
            def level(begin: Column) -> Column:
                total = prefix["sum"][end] - prefix["sum"][begin]
                apart = prefix["squares"][end] - prefix["squares"][begin] - total * total / (end - begin)
                return F.struct((done[begin]["cost"] + apart + penalty).alias("cost"), F.concat(done[begin]["starts"], F.array(begin)).alias("starts"))
            return F.concat(done, F.array(F.array_min(F.transform(F.sequence(F.lit(0), end - 1), level))))
        return F.aggregate(F.sequence(F.lit(1), F.size(series)), F.array(start), extend)

    # a one-element array gives the prefix sums a name, so that they are built once
    return F.element_at(F.transform(F.array(prefixes), best)[0], -1)["starts"]


def activity_shifts(src: SourceTables, params: ReportParams, n_weeks: int = 52, strictness: float = 3.0) -> DataFrame:
    """One row per branch and week in which its weekly active learners moved to
    another level: branch_id, week_start, and the mean of the weeks of the level
    ``before`` and ``after``.

    Covers the ``n_weeks`` whole weeks up to ``as_of``.  Counts are compared by
    their square roots (Anscombe, 1948), so that chance moves large and small
    branches alike.  A higher ``strictness`` finds fewer shifts."""
    saturday = params.as_of - dt.timedelta(days=(params.as_of.weekday() - 5) % 7)
    weeks = [saturday - dt.timedelta(days=6 + 7 * back) for back in range(n_weeks - 1, -1, -1)]
    even = F.transform("series", lambda v: 2 * F.sqrt(v + 0.375))
    levels = (weekly_series(src, params, weeks).withColumn("even", even)
              .withColumn("starts", level_starts(F.col("even"), strictness * math.log(n_weeks))))

    def mean(begin: Column, end: Column) -> Column:
        part = F.slice("series", begin + 1, end - begin)
        return F.aggregate(part, F.lit(0.0), lambda a, b: a + b) / (end - begin)

    number, begin = F.col("number"), F.col("begin")
    following = F.coalesce(F.try_element_at("starts", number + 2), F.size("series"))
    return (levels.select("branch_id", "series", "starts", F.posexplode("starts").alias("number", "begin")).where("number > 0")
            .select("branch_id", F.element_at(F.array(*[F.lit(w) for w in weeks]), begin + 1).alias("week_start"),
                    mean(F.element_at("starts", number), begin).alias("before"), mean(begin, following).alias("after")))
