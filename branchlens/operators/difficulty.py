"""Lessons that take long, told apart from learners who take long."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.functions.dates import epoch_bounds
from branchlens.operators.activity import eligible_users, visit_days
from branchlens.params import ReportParams
from branchlens.session import cut_lineage
from branchlens.sources.tables import SourceTables


def lesson_steps(src: SourceTables, params: ReportParams) -> DataFrame:
    """user_id, track_id, lesson_id and ``seconds``: from a learner's first visit
    to a lesson in a track to their next one there, at a later second, to any
    lesson with a higher number.  Lessons without a next one are left out.

    A learner has at most one first visit per lesson, so the join compares each
    visit with a bounded number of them, and what it finds is reduced in place."""
    recent = src["lessons_followup"].where(F.col("timestamp") < epoch_bounds(params.as_of, params.as_of, params.tz)[1])
    visits = (visit_days(src, params, date_range=False, visits=recent).where(F.col("lesson_date") <= F.lit(params.as_of))
              .select("user_id", "track_id", "lesson_id", "lesson_no", "visited_at").distinct()
              .join(eligible_users(src, params).select("user_id"), "user_id", "left_semi"))
    first = (visits.groupBy("user_id", "track_id", "lesson_id", F.col("lesson_no").alias("no")).agg(F.min("visited_at").alias("first_at")))
    following = visits.select("user_id", "track_id", "lesson_no", "visited_at")
    return (first.join(following, ["user_id", "track_id"]).where("lesson_no > no and visited_at > first_at")
            .groupBy("user_id", "track_id", "lesson_id").agg(F.min(F.col("visited_at") - F.col("first_at")).alias("seconds")))


def _without_learners(learners: DataFrame, lessons: np.ndarray, values: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sums over all steps and per lesson of ``values`` (lesson numbers, logs),
    less what each learner's own value takes up: their sum over steps + 1."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(lessons) + 1)
        for batch in batches:
            sizes = np.diff(batch.column(0).offsets.to_numpy())
            learner = np.repeat(np.arange(len(sizes)), sizes)
            numbers = np.searchsorted(lessons, batch.column(0).flatten().to_numpy())
            each = values(numbers, batch.column(1).flatten().to_numpy())
            each = each - (np.bincount(learner, each, len(sizes)) / (sizes + 1))[learner]
            totals += np.r_[each.sum(), np.bincount(numbers, each, len(lessons))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["number", "total"])

    summed = learners.select("lessons", "logs").mapInArrow(reduce, "number long, total double").groupBy("number").agg(F.sum("total").alias("total"))
    return np.array([row["total"] for row in sorted(summed.collect())])  # one row per lesson


def lesson_values(learners: DataFrame, lessons: np.ndarray, counts: np.ndarray, error: float = 1e-10) -> np.ndarray:
    """The lessons' values in ``log of a step = base + learner + lesson`` for
    which all squared errors and squared values sum to the least.

    A learner's best value follows from the lessons' in the learner's own task.
    What is left is a linear system for base and lessons, solved by conjugate
    gradients: each step is one pass over the learners."""
    free = np.r_[0.0, np.ones(len(lessons))]  # the base may take any value at no cost
    scale = np.r_[counts.sum(), counts + 1.0]
    found = np.zeros(len(lessons) + 1)
    left = _without_learners(learners, lessons, lambda numbers, logs: logs)
    direction, size = left / scale, left @ (left / scale)
    while np.abs(left / scale).max() > error:
        now = direction
        image = _without_learners(learners, lessons, lambda numbers, logs: now[0] + now[1:][numbers]) + free * now
        found = found + size / (now @ image) * now
        left = left - size / (now @ image) * image
        size, before = left @ (left / scale), size
        direction = left / scale + size / before * now
    return found[1:]


def lesson_difficulty(src: SourceTables, params: ReportParams) -> DataFrame:
    """One row per lesson that learners went on from: lesson_id, learners (how
    many did) and slowness: 2 means that it takes its learners twice as long as
    lessons usually take them.  All slowness values multiply to 1."""
    steps = cut_lineage(lesson_steps(src, params).select("user_id", "lesson_id", F.log("seconds").alias("log")))
    counted = steps.groupBy("lesson_id").agg(F.count("*").alias("steps"), F.count_distinct("user_id").alias("learners")).orderBy("lesson_id").collect()
    if not counted:
        return steps.sparkSession.createDataFrame([], "lesson_id long, learners long, slowness double")
    # a learner has at most one step per track and lesson
    learners = cut_lineage(steps.groupBy("user_id").agg(F.collect_list(F.struct("lesson_id", "log")).alias("steps"))
                           .select(F.col("steps.lesson_id").alias("lessons"), F.col("steps.log").alias("logs")))
    values = lesson_values(learners, np.array([r["lesson_id"] for r in counted]), np.array([r["steps"] for r in counted]))
    return steps.sparkSession.createDataFrame(
        [(r["lesson_id"], r["learners"], float(np.exp(v))) for r, v in zip(counted, values)], "lesson_id long, learners long, slowness double")
