"""The activity table: one row per learner per active day.

Plan, from the fact table up:

1. scan ``lessons_followup`` with the date range pushed to Parquet as a
   filter on the raw epoch column, then the exact day test in ``tz``;
2. join the small, size-checked lesson and track dimensions (broadcast) and
   apply the lesson and track rules;
3. reduce to the top visit per (user, day) with a ``max`` over one number
   per visit, whose partial (map-side) step collapses a very active account
   before any shuffle;
4. join the user-days to eligible users (users of a valid branch) and to the
   user's highest role, both keyed by ``user_id``.

User and branch rules depend only on the user, so applying them after step 3
gives the same rows as applying them to every visit, while joining far fewer
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.dates import epoch_bounds, epoch_to_date
from branchlens.operators.ranking import index_within
from branchlens.operators.roles import highest_role
from branchlens.params import ReportParams
from branchlens.sources.tables import SourceTables

ACTIVITY_COLUMNS = ("user_id", "lesson_date", "first_name", "last_name", "email", "date_joined",
                    "track", "lesson_no", "branch_id", "branch_name", "role_id", "role_name")


def valid_branches(src: SourceTables, params: ReportParams) -> DataFrame:
    """Branches whose visits count: a known type that is not excluded, and an
    ``active`` flag that is present (0 passes)."""
    types = src.dim("branch_types").select(F.col("id").alias("branch_type"))
    excluded = list(params.excluded_branch_types)
    return (src["branch"]
            .where(F.col("active").isNotNull() & ~F.col("branch_type").isin(excluded))
            .join(types, "branch_type", "inner")
            .select(F.col("id").alias("branch_id"), F.col("short_name").alias("branch_name"),
                    "branch_type"))


def eligible_users(src: SourceTables, params: ReportParams, branch_id: int | None = None) -> DataFrame:
    """Users of a valid branch with their display fields; only those of
    ``branch_id`` when given."""
    branches = valid_branches(src, params)
    if branch_id is not None:
        branches = branches.where(F.col("branch_id") == F.lit(branch_id))
    if src.is_small("branch"):
        # at most one row per branch, so the branch table's bound holds
        branches = F.broadcast(branches)
    return (src["users_new"]
            .join(branches, "branch_id", "inner")
            .select(F.col("userid_connect").alias("user_id"),
                    F.col("firstname_eng").alias("first_name"),
                    F.col("lastname_eng").alias("last_name"),
                    "email",
                    epoch_to_date("date_joined_lms", params.tz).alias("date_joined"),
                    "branch_id", "branch_name"))


def ranked_tracks(src: SourceTables, params: ReportParams) -> DataFrame:
    """Tracks whose visits count, with their name and ``track_order``: the
    tie-break position among tracks (named before unnamed, name by code
    point, then id).  Ranked once on the small dimension, it lets the daily
    top visit be found by ``max`` over one number per visit."""
    tracks = (src.dim("tracks")
              .where(~F.col("track_category").isin(list(params.excluded_track_categories))
                     & ~F.col("track_type").isin(list(params.excluded_track_types))
                     & ~F.col("track_id_connect").isin(list(params.excluded_track_ids)))
              .select(F.col("track_id_connect").alias("track_id"),
                      F.col("track_name").alias("track_name_id")))
    names = src.dim("track_name").select(F.col("id").alias("track_name_id"),
                                         F.col("track_name").alias("track"))
    ranked = tracks.join(names, "track_name_id", "left")
    if src.is_small("tracks"):
        # one task over the size-checked dimension
        order = Window.orderBy(F.col("track").asc_nulls_last(), F.col("track_id").asc())
        return F.broadcast(ranked.select("track_id", "track",
                                         (F.row_number().over(order) - 1).cast("long").alias("track_order")))
    # beyond the bound: range-partitioned positions, named tracks first
    numbered = index_within(ranked.select("track_id", "track", F.col("track").isNull().alias("_unnamed")),
                            [], ["_unnamed", "track", "track_id"], "track_order")
    return numbered.select("track_id", "track", F.col("track_order").cast("long"))


# A visit's rank: lesson number in the high 32 bits, the reversed track
# order in the low 32 bits, so a larger number is a better visit.
_LOW_BITS = 1 << 32


def visit_days(src: SourceTables, params: ReportParams, *, date_range: bool = True,
               visits: DataFrame | None = None) -> DataFrame:
    """Visits that pass the visit-level rules (day, lesson, track), with
    their day in ``tz``: user_id, lesson_date, track_id, lesson_id, lesson_no,
    ``visit_rank`` (see ``top_visit_per_day``) and ``visited_at`` (epoch
    seconds).

    User and branch rules are applied later, per user."""
    v = src["lessons_followup"] if visits is None else visits
    v = v.where(F.col("userid_connect").isNotNull())
    if date_range:
        lo, hi = epoch_bounds(params.range_start, params.as_of, params.tz)
        v = v.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    v = v.withColumn("lesson_date", epoch_to_date("timestamp", params.tz))
    if date_range:
        v = v.where(F.col("lesson_date").between(F.lit(params.range_start), F.lit(params.as_of)))
    else:
        v = v.where(F.col("lesson_date").isNotNull())

    lessons = (src.dim("lessons_mapping").where(F.col("serial_number").isNotNull())
               .select("lesson_id_connect", F.col("serial_number").alias("lesson_no")))
    tracks = ranked_tracks(src, params).select("track_id", "track_order")
    rank = (F.col("lesson_no").cast("long") * F.lit(_LOW_BITS)
            + (F.lit(_LOW_BITS - 1) - F.col("track_order")))
    return (v.join(lessons, "lesson_id_connect", "inner")
            .join(tracks, v["track_id_connect"] == tracks["track_id"], "inner")
            .select(F.col("userid_connect").alias("user_id"), "lesson_date", "track_id",
                    F.col("lesson_id_connect").alias("lesson_id"), "lesson_no", rank.alias("visit_rank"), F.col("timestamp").alias("visited_at")))


def top_visit_per_day(src: SourceTables, params: ReportParams, visits: DataFrame,
                      keys: tuple[str, ...] = ("user_id", "lesson_date")) -> DataFrame:
    """One row per key holding the best visit: highest lesson, ties to the
    track name ascending by code point (NULL names last), then the smaller
    track id.  Exact repeats of a visit change nothing.

    The best visit is ``max(visit_rank)``, a hash aggregate on one number
    that Spark combines map-side, so a very active account is collapsed
    before the shuffle.  Lesson and track are decoded from the rank."""
    best = visits.groupBy(*keys).agg(F.max("visit_rank").alias("visit_rank"))
    lesson_no = F.shiftright("visit_rank", 32)
    order = F.lit(_LOW_BITS - 1) - F.col("visit_rank").bitwiseAND(F.lit(_LOW_BITS - 1))
    decoded = best.select(*keys, lesson_no.cast("int").alias("lesson_no"), order.alias("track_order"))
    tracks = ranked_tracks(src, params)
    return decoded.join(tracks, "track_order", "inner").select(*keys, "track_id", "track", "lesson_no")


def learner_days(src: SourceTables, params: ReportParams) -> DataFrame:
    """user_id, lesson_date, track_id, track, lesson_no: the best visit of every
    learner and day up to ``as_of``, however old.  Users of branches that don't
    count are still in it, so that it can be reduced before it meets the users."""
    visits = src["lessons_followup"].where(F.col("timestamp") < epoch_bounds(params.as_of, params.as_of, params.tz)[1])
    return top_visit_per_day(src, params, visit_days(src, params, date_range=False, visits=visits)).where(F.col("lesson_date") <= F.lit(params.as_of))


def daily_top_lesson(src: SourceTables, params: ReportParams) -> DataFrame:
    """Qualifying visits reduced to the top lesson per learner and day."""
    days = top_visit_per_day(src, params, visit_days(src, params))
    users = eligible_users(src, params).select("user_id")
    return days.join(users, "user_id", "left_semi")


def build_activity(src: SourceTables, params: ReportParams, *, with_roles: bool = True,
                   visits: DataFrame | None = None, branch_id: int | None = None) -> DataFrame:
    """The activity table (see ``ACTIVITY_COLUMNS``); without roles the two
    role columns are left out.

    With ``branch_id`` only that branch's rows are built: a user belongs to
    one branch, so the visits are first reduced to that branch's users."""
    users = eligible_users(src, params, branch_id)
    v = visit_days(src, params, visits=visits)
    if branch_id is not None:
        v = v.join(users.select("user_id"), "user_id", "left_semi")
    days = top_visit_per_day(src, params, v)
    act = days.join(users, "user_id", "inner")
    if with_roles:
        roles = highest_role(src, params).select("user_id", "role_id", "role_name")
        act = act.join(roles, "user_id", "left")
        return act.select(*ACTIVITY_COLUMNS)
    return act.select(*[c for c in ACTIVITY_COLUMNS if c not in ("role_id", "role_name")])


def branch_type_names(src: SourceTables, params: ReportParams) -> DataFrame:
    """``branch_id`` -> ``branch_type_name`` for valid branches (one row per
    branch, so as small as the branch table)."""
    names = src.dim("branch_types").select(F.col("id").alias("branch_type"),
                                           F.col("branch_type").alias("branch_type_name"))
    out = valid_branches(src, params).join(names, "branch_type", "inner").select(
        "branch_id", "branch_type_name")
    return F.broadcast(out) if src.is_small("branch") else out


def estimated_users(lg_k: int = 14) -> Column:
    """Estimated distinct users by a HyperLogLog sketch of 2 ** lg_k buckets,
    which is near exact for groups far smaller than that."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_k))).cast("double")


def approx_monthly_learners(src: SourceTables, params: ReportParams) -> DataFrame:
    """Estimated distinct learners per branch and calendar month over the
    whole visit history (every extract rule except the date range).

    Visits are first reduced to distinct (user, month) pairs, combined
    map-side, so only those pairs meet the user join."""
    v = visit_days(src, params, date_range=False)
    pairs = (v.select("user_id", F.trunc("lesson_date", "month").alias("month"))
             .groupBy("user_id", "month").agg(F.lit(1).alias("_one")).drop("_one"))
    users = eligible_users(src, params).select("user_id", "branch_id")
    return (pairs.join(users, "user_id", "inner")
            .groupBy("branch_id", "month")
            .agg(estimated_users().alias("learners_estimate")))
