"""Activity under the branch that a learner belonged to on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.dates import epoch_to_date
from branchlens.operators.activity import top_visit_per_day, valid_branches, visit_days
from branchlens.params import ReportParams
from branchlens.sources.tables import SourceTables


def past_branches(moves: DataFrame, params: ReportParams) -> DataFrame:
    """The branches that learners have left: user_id, ``past_branch`` and the
    days it held, ``from_day`` (NULL for the first) up to before ``until_day``.

    Of several moves on one day only the first counts, since no day lies
    between them.  Moves without a user or time are ignored."""
    left = (moves.select(F.col("userid_connect").alias("user_id"), epoch_to_date("moved_at", params.tz).alias("until_day"),
                         F.struct("moved_at", "move_id", "from_branch_id").alias("move"))
            .where("user_id is not null and until_day is not null")
            .groupBy("user_id", "until_day").agg(F.min("move").alias("move")))
    before = F.lag("until_day").over(Window.partitionBy("user_id").orderBy("until_day"))
    return left.select("user_id", F.col("move.from_branch_id").alias("past_branch"), before.alias("from_day"), "until_day")


def historical_activity(src: SourceTables, params: ReportParams) -> DataFrame:
    """One row per learner and active day with the branch of that day:
    user_id, lesson_date, track, lesson_no, branch_id.

    Days whose branch doesn't count are left out.  The visits are reduced to
    days before they meet users and moves, of which at most one matches."""
    days = top_visit_per_day(src, params, visit_days(src, params))
    users = src["users_new"].select(F.col("userid_connect").alias("user_id"), F.col("branch_id").alias("current_branch"))
    past = past_branches(src["branch_moves"], params).withColumnRenamed("user_id", "moved_user")
    held = ((F.col("user_id") == F.col("moved_user")) & (F.col("lesson_date") < F.col("until_day"))
            & (F.col("from_day").isNull() | (F.col("lesson_date") >= F.col("from_day"))))
    placed = days.join(users, "user_id").join(past, held, "left").select(
        "user_id", "lesson_date", "track", "lesson_no",
        F.when(F.col("moved_user").isNull(), F.col("current_branch")).otherwise(F.col("past_branch")).alias("branch_id"))
    branches = valid_branches(src, params).select("branch_id")
    return placed.join(F.broadcast(branches) if src.is_small("branch") else branches, "branch_id", "left_semi").select(
        "user_id", "lesson_date", "track", "lesson_no", "branch_id")
