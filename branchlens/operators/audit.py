"""Where the visits go: every source visit counted under the first extract
rule it fails, or as qualifying.

Visit-level outcomes (time, range, lesson, track) are decided against the
broadcast dimensions; the visits are then reduced to one count per
(user, outcome) before the per-user outcome (unknown user, branch or
branch type) is joined, so the user join sees counts, not visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.functions.dates import epoch_to_date
from branchlens.params import ReportParams
from branchlens.sources.tables import SourceTables

AUDIT_REASONS = ("no_time", "out_of_range", "unknown_user", "unknown_branch",
                 "excluded_branch_type", "unknown_lesson", "excluded_track", "qualifies")


def _in_time(params: ReportParams) -> F.Column:
    """NULL without a time, else whether the day lies in the range."""
    return epoch_to_date("timestamp", params.tz).between(F.lit(params.range_start), F.lit(params.as_of))


def _visit_outcome(src: SourceTables, params: ReportParams, visits: DataFrame) -> DataFrame:
    lessons = (src.dim("lessons_mapping")
               .select("lesson_id_connect", F.col("serial_number").isNotNull().alias("_lesson_ok")))
    tracks = src.dim("tracks").select(
        F.col("track_id_connect").alias("_track_id"),
        (~F.col("track_category").isin(list(params.excluded_track_categories))
         & ~F.col("track_type").isin(list(params.excluded_track_types))
         & ~F.col("track_id_connect").isin(list(params.excluded_track_ids))).alias("_track_ok"))
    v = visits.join(lessons, "lesson_id_connect", "left")
    v = v.join(tracks, v["track_id_connect"] == tracks["_track_id"], "left")
    outcome = (F.when(~F.coalesce(F.col("_lesson_ok"), F.lit(False)), "unknown_lesson")
               .when(~F.coalesce(F.col("_track_ok"), F.lit(False)), "excluded_track")
               .otherwise("qualifies"))
    return v.select(F.col("userid_connect").alias("user_id"), outcome.alias("visit_outcome"))


def _user_outcome(src: SourceTables, params: ReportParams) -> DataFrame:
    branch = src.dim("branch").select(F.col("id").alias("branch_id"), "branch_type", "active")
    types = src.dim("branch_types").select(F.col("id").alias("branch_type"), F.lit(True).alias("_typed"))
    b = branch.join(types, "branch_type", "left")
    if src.is_small("branch"):
        b = F.broadcast(b)
    u = src["users_new"].join(b, "branch_id", "left")
    outcome = (F.when(F.col("branch_id").isNull() | F.col("active").isNull(), "unknown_branch")
               .when(F.col("_typed").isNull()
                     | F.col("branch_type").isin(list(params.excluded_branch_types)),
                     "excluded_branch_type")
               .otherwise("ok"))
    return u.select(F.col("userid_connect").alias("user_id"), outcome.alias("user_outcome"))


def visit_quality_audit(src: SourceTables, params: ReportParams) -> DataFrame:
    """One row per reason, all eight present; visits sum to the number of
    rows of ``lessons_followup``."""
    visits, in_time = src["lessons_followup"], _in_time(params)
    early = F.when(F.col("timestamp").isNull(), "no_time").when(~in_time, "out_of_range")
    decided = (visits.select(early.alias("reason")).where(F.col("reason").isNotNull())
               .groupBy("reason").agg(F.count("*").alias("visits")))
    per_user = (_visit_outcome(src, params, visits.where(early.isNull())).groupBy("user_id", "visit_outcome")
                .agg(F.count("*").alias("visits")))
    users = _user_outcome(src, params)
    joined = per_user.join(users, "user_id", "left")
    reason = (F.when(F.col("user_outcome").isNull(), "unknown_user")
              .when(F.col("user_outcome") != "ok", F.col("user_outcome"))
              .otherwise(F.col("visit_outcome")))
    later = joined.groupBy(reason.alias("reason")).agg(F.sum("visits").alias("visits"))
    counted = decided.unionByName(later).groupBy("reason").agg(F.sum("visits").alias("visits"))
    reasons = src.spark.createDataFrame([(r,) for r in AUDIT_REASONS], "reason string")
    return (reasons.join(counted, "reason", "left")
            .select("reason", F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits")))
