"""Reports that compare visits with the track each lesson belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.functions.dates import epoch_bounds, week_start_of
from branchlens.operators.activity import eligible_users, top_visit_per_day, visit_days
from branchlens.params import ReportParams
from branchlens.sources.tables import SourceTables


def track_completion(src: SourceTables, params: ReportParams) -> DataFrame:
    """Per track, learners in the range, those who first reached its last
    lesson in the range, and the median of the weeks it took them.

    A learner may have started a track long before the range, so the days of
    all visits through ``as_of`` count.  Everything per learner and track is
    one aggregation over learner-days; the last lessons are a small table."""
    _, end = epoch_bounds(params.range_start, params.as_of, params.tz)
    visits = src["lessons_followup"].where(F.col("timestamp") < end)
    days = (top_visit_per_day(src, params, visit_days(src, params, date_range=False, visits=visits))
            .where(F.col("track").isNotNull() & (F.col("lesson_date") <= F.lit(params.as_of)))
            .join(eligible_users(src, params).select("user_id"), "user_id", "left_semi"))
    names = src.dim("track_name").select(F.col("id").alias("track_name"), F.col("track_name").alias("track"))
    last = (src.dim("lesson_tracks").join(src.dim("lessons_mapping"), "lesson_id_connect").join(names, "track_name")
            .groupBy("track").agg(F.max("serial_number").alias("last_lesson")))
    in_range = F.col("lesson_date") >= F.lit(params.range_start)
    per_learner = (days.join(last, "track", "left").groupBy("track", "last_lesson", "user_id")
                   .agg(F.bool_or(in_range).alias("active"), F.min("lesson_date").alias("first_day"),
                        F.min(F.when(F.col("lesson_no") >= F.col("last_lesson"), F.col("lesson_date"))).alias("finish_day")))
    finished = F.coalesce(F.col("finish_day") >= F.lit(params.range_start), F.lit(False))
    weeks = F.date_diff(week_start_of("finish_day"), week_start_of("first_day")) / 7
    return (per_learner.where("active").groupBy("track", "last_lesson")
            .agg(F.count("*").alias("learners"), F.count_if(finished).alias("finished"),
                 F.median(F.when(finished, weeks)).cast("double").alias("median_weeks"))
            .select("track", "last_lesson", "learners", "finished", "median_weeks"))


def lesson_track_conflicts(src: SourceTables) -> DataFrame:
    """Visits opened under another track than the lesson's own, per lesson and
    track of the visits.

    Visits are first counted per learner, so that a very active account is
    reduced before the learners are counted."""
    offered = src.dim("tracks").select("track_id_connect", F.col("track_name").alias("visit_track_id"))
    own = src.dim("lesson_tracks").select("lesson_id_connect", F.col("track_name").alias("lesson_track_id"))
    return (src["lessons_followup"].join(own, "lesson_id_connect").join(offered, "track_id_connect")
            .where(F.col("visit_track_id") != F.col("lesson_track_id"))
            .groupBy(F.col("lesson_id_connect").alias("lesson_id"), "lesson_track_id", "visit_track_id", "userid_connect")
            .agg(F.count("*").alias("visits"))
            .groupBy("lesson_id", "lesson_track_id", "visit_track_id")
            .agg(F.sum("visits").alias("visits"), F.count("userid_connect").alias("learners")))
