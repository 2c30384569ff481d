"""Engagement reports derived from the activity table.

The activity table holds one row per learner and day, so a count of rows
per (group, day) already is a count of distinct learners; distinct counts
are only needed when several days fall into one group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.operators.activity import estimated_users
from branchlens.operators.roles import staff_flag
from branchlens.operators.summary import fill_weeks
from branchlens.operators.weeks import report_weeks, weeks_array, week_of, with_weeks
from branchlens.params import ReportParams


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Distinct learners per branch and day, lead-in days included.  A
    learner has at most one row per day, so rows are counted."""
    return (activity.groupBy("branch_id", "lesson_date")
            .agg(F.count("*").cast("bigint").alias("active_users")))


def branch_peak_days(activity: DataFrame) -> DataFrame:
    """Per branch, the days of the range (lead-in days included) with the
    most active learners, ties all kept, with that count; to plan staff for
    the busiest days.  The per-branch window holds one row per day of the
    range."""
    daily = daily_active_users(activity)
    peak = F.max("active_users").over(Window.partitionBy("branch_id"))
    return (daily.withColumn("_peak", peak).where(F.col("active_users") == F.col("_peak"))
            .select("branch_id", "lesson_date", "active_users"))


def weekly_active_days(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Days each learner studied in each reporting week (lead-in days out)."""
    act = with_weeks(activity.select("branch_id", "user_id", "lesson_date"), params)
    return (act.where(F.col("week_start").isNotNull())
            .groupBy("branch_id", "user_id", "week_start")
            .agg(F.count("*").cast("int").alias("active_days")))


def weekly_new_learners(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Learners whose first active day in the range falls in each week, per
    branch, every week present.  First days on lead-in days count nowhere."""
    first = (activity.groupBy("branch_id", "user_id").agg(F.min("lesson_date").alias("first_day"))
             .withColumn("week_start", week_of("first_day", params)))
    counts = first.groupBy("branch_id", "week_start").agg(F.count("*").alias("new_learners"))
    out = fill_weeks(counts, ["branch_id"], {"new_learners": 0}, params)
    return out.select("branch_id", "week_start", F.col("new_learners").cast("bigint"))


def _active_week_indexes(activity: DataFrame, params: ReportParams) -> DataFrame:
    act = with_weeks(activity.select("branch_id", "user_id", "lesson_date"), params)
    idx = (F.array_position(weeks_array(report_weeks(params)), F.col("week_start")) - 1).cast("int")
    return (act.where(F.col("week_start").isNotNull())
            .groupBy("branch_id", "user_id")
            # at most one entry per reporting week: a bounded set
            .agg(F.array_sort(F.collect_set(idx)).alias("weeks"),
                 F.max("week_start").alias("last_active_week")))


def learner_streaks(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Per learner: weeks active, the longest run of consecutive active
    weeks and the run still going in the last reporting week."""
    last_index = len(report_weeks(params)) - 1
    w = _active_week_indexes(activity, params)
    start = F.struct(F.lit(-2).alias("prev"), F.lit(0).alias("cur"), F.lit(0).alias("best"))

    def step(acc, x):
        cur = F.when(x == acc["prev"] + 1, acc["cur"] + 1).otherwise(F.lit(1))
        return F.struct(x.alias("prev"), cur.alias("cur"), F.greatest(acc["best"], cur).alias("best"))

    runs = F.aggregate(F.col("weeks"), start, step)
    current = F.when(F.element_at(F.col("weeks"), -1) == last_index, runs["cur"]).otherwise(0)
    return w.select("branch_id", "user_id", F.size("weeks").cast("int").alias("weeks_active"),
                    runs["best"].cast("int").alias("longest_streak"),
                    current.cast("int").alias("current_streak"))


def inactive_learners(activity: DataFrame, params: ReportParams, k: int = 3) -> DataFrame:
    """Learners active in some reporting week but in none of the last ``k``
    weeks, with their last active week and number of active weeks."""
    if k < 1:
        raise ValueError("k must be at least 1")
    weeks = report_weeks(params)
    w = _active_week_indexes(activity, params)
    out = w.select("branch_id", "user_id", "last_active_week",
                   F.size("weeks").cast("int").alias("weeks_active"))
    if k < len(weeks):
        out = out.where(F.col("last_active_week") < F.lit(weeks[len(weeks) - k]))
    return out


def lesson_dropoff_points(activity: DataFrame, params: ReportParams, k: int = 3) -> DataFrame:
    """Per track and lesson number: learners whose highest lesson of the
    track in the reporting weeks is that number, how many of them were not
    active (in any track) in the last ``k`` weeks, and the share; the
    lessons after which learners stop.

    The learner's last active week and the highest lesson per track are both
    reduced per learner before they meet, so the join is one row per learner
    and track on each side."""
    if k < 1:
        raise ValueError("k must be at least 1")
    weeks = report_weeks(params)
    act = with_weeks(activity.select("user_id", "track", "lesson_date", "lesson_no"), params)
    act = act.where(F.col("week_start").isNotNull())
    last = act.groupBy("user_id").agg(F.max("week_start").alias("last_week"))
    top = (act.where(F.col("track").isNotNull())
           .groupBy("user_id", "track").agg(F.max("lesson_no").alias("lesson")))
    if k < len(weeks):
        stopped = F.col("last_week") < F.lit(weeks[len(weeks) - k])
    else:
        stopped = F.lit(True)
    counts = (top.join(last, "user_id", "inner")
              .groupBy("track", "lesson")
              .agg(F.count("*").alias("learners"), F.sum(stopped.cast("long")).alias("stopped_learners")))
    return counts.select("track", F.col("lesson").cast("int"), F.col("learners").cast("bigint"),
                         F.col("stopped_learners").cast("bigint"),
                         (F.col("stopped_learners") / F.col("learners")).cast("double").alias("stop_rate"))


def staff_weekly_split(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Active staff and participants per branch and week, every week
    present.  Staff is decided by the user's highest role."""
    act = with_weeks(activity.select(
        "branch_id", "user_id", "lesson_date",
        (staff_flag("role_name", params.staff_roles) == "Yes").alias("is_staff")), params)
    kinds = (act.groupBy("branch_id", "week_start", "is_staff")
             .agg(F.count_distinct("user_id").alias("n")))
    counts = kinds.groupBy("branch_id", "week_start").agg(
        F.sum(F.when(F.col("is_staff"), F.col("n")).otherwise(0)).alias("staff_users"),
        F.sum(F.when(~F.col("is_staff"), F.col("n")).otherwise(0)).alias("participant_users"))
    out = fill_weeks(counts, ["branch_id"], {"staff_users": 0, "participant_users": 0}, params)
    return out.select("branch_id", "week_start", F.col("staff_users").cast("bigint"),
                      F.col("participant_users").cast("bigint"))


def join_cohort_weekly(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Weekly distinct active learners across the network by joining month
    (``yyyy-MM``; a NULL join date forms a cohort of its own)."""
    act = with_weeks(activity.select("user_id", "lesson_date",
                                     F.date_format("date_joined", "yyyy-MM").alias("cohort")), params)
    counts = act.groupBy("cohort", "week_start").agg(F.count_distinct("user_id").alias("active_users"))
    out = fill_weeks(counts, ["cohort"], {"active_users": 0}, params)
    return out.select("cohort", "week_start", F.col("active_users").cast("bigint"))


def network_track_weekly(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Weekly distinct active learners per track name across all branches."""
    act = with_weeks(activity.where(F.col("track").isNotNull())
                     .select("user_id", "lesson_date", "track"), params)
    counts = act.groupBy("track", "week_start").agg(F.count_distinct("user_id").alias("active_users"))
    out = fill_weeks(counts, ["track"], {"active_users": 0}, params)
    return out.select("track", "week_start", F.col("active_users").cast("bigint"))


def weekly_active_rollup(activity: DataFrame, branch_types: DataFrame, params: ReportParams) -> DataFrame:
    """Weekly distinct active learners for the network, each branch type and
    each branch, in one table.

    ``branch_types`` maps ``branch_id`` to ``branch_type_name``.  A learner
    belongs to one branch (the activity takes the branch from the learner's
    row), so distinct learners of a branch type or of the network are the
    sum of those of its branches: the activity is reduced once to distinct
    learners per branch and week, and only that small table meets the
    branch types and the grouping sets."""
    act = with_weeks(activity.select("branch_id", "user_id", "lesson_date"), params)
    per_branch = (act.groupBy("branch_id", "week_start")
                  .agg(F.count_distinct("user_id").alias("n"))
                  .join(branch_types, "branch_id", "left"))
    agg = (per_branch.groupingSets([["week_start"], ["branch_type_name", "week_start"],
                                    ["branch_id", "week_start"]],
                                   "week_start", "branch_type_name", "branch_id")
           .agg(F.sum("n").alias("active_users"),
                F.grouping("branch_type_name").alias("gt"), F.grouping("branch_id").alias("gb")))
    level = (F.when((F.col("gt") == 1) & (F.col("gb") == 1), "network")
             .when(F.col("gb") == 1, "branch_type").otherwise("branch"))
    key = (F.when(level == "network", F.lit(""))
           .when(level == "branch_type", F.col("branch_type_name"))
           .otherwise(F.col("branch_id").cast("string")))
    counts = agg.select(level.alias("level"), key.alias("group_key"), "week_start", "active_users")
    out = fill_weeks(counts, ["level", "group_key"], {"active_users": 0}, params)
    return out.select("level", "group_key", "week_start", F.col("active_users").cast("bigint"))


def track_progress_distribution(activity: DataFrame) -> DataFrame:
    """Per track, the number of learners whose highest lesson in the range
    is each lesson number (a learner counts once per track)."""
    reached = (activity.where(F.col("track").isNotNull())
               .groupBy("track", "user_id").agg(F.max("lesson_no").alias("reached")))
    return (reached.groupBy("track", "reached")
            .agg(F.count("*").cast("bigint").alias("learners"))
            .select("track", F.col("reached").cast("int"), "learners"))


def approx_weekly_active_users(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Estimated distinct active learners per branch and week; exactly 0 for
    idle weeks."""
    act = with_weeks(activity.select("branch_id", "user_id", "lesson_date"), params)
    est = (act.groupBy("branch_id", "week_start")
           .agg(estimated_users().alias("active_users_estimate")))
    return fill_weeks(est, ["branch_id"], {"active_users_estimate": 0.0}, params)


def approx_lesson_quantiles(activity: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the daily top lesson per
    track; the rank error is at most rows / ``accuracy``."""
    q = (activity.where(F.col("track").isNotNull()).groupBy("track")
         .agg(F.count("*").cast("bigint").alias("rows"),
              F.percentile_approx("lesson_no", [0.5, 0.9], accuracy).alias("q")))
    return q.select("track", "rows", F.col("q")[0].cast("int").alias("median_lesson"),
                    F.col("q")[1].cast("int").alias("p90_lesson"))


def weekly_retention(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Per branch and reporting week except the last: learners active that
    week, how many of them are active again the next week, and the share.

    Each learner's active weeks form a bounded set; every week of the set is
    checked for its successor in the same set, so no self-join is needed."""
    weeks = report_weeks(params)
    act = with_weeks(activity.select("branch_id", "user_id", "lesson_date"), params)
    index = (F.array_position(weeks_array(weeks), F.col("week_start")) - 1).cast("int")
    # Lead-in days count as week -1, so that a branch seen only there keeps its rows.
    learners = (act.groupBy("branch_id", "user_id")
                .agg(F.collect_set(F.coalesce(index, F.lit(-1))).alias("weeks")))
    pairs = learners.select("branch_id", F.explode("weeks").alias("idx"), "weeks").select(
        "branch_id", "idx", F.array_contains("weeks", F.col("idx") + 1).cast("int").alias("again"))
    counts = (pairs.groupBy("branch_id", "idx")
              .agg(F.count("*").alias("active_users"), F.sum("again").alias("retained_users"))
              .select("branch_id", F.when(F.col("idx") >= 0, F.get(weeks_array(weeks), F.col("idx"))).alias("week_start"),
                      "active_users", "retained_users"))
    filled = fill_weeks(counts, ["branch_id"], {"active_users": 0, "retained_users": 0}, params)
    rate = F.when(F.col("active_users") > 0, F.col("retained_users") / F.col("active_users"))
    return (filled.where(F.col("week_start") < F.lit(weeks[-1]) if weeks else F.lit(False))
            .select("branch_id", "week_start", F.col("active_users").cast("bigint"),
                    F.col("retained_users").cast("bigint"), rate.cast("double").alias("retention_rate")))


def lesson_reach_funnel(activity: DataFrame) -> DataFrame:
    """Per track and lesson number from 1 to the highest reached, the
    learners whose highest lesson in the track is at least that number.

    Built from the (small) distribution of highest lessons: each track's
    lesson numbers are generated and the suffix sum taken over them."""
    dist = track_progress_distribution(activity)
    tops = dist.groupBy("track").agg(F.max("reached").alias("top")).where(F.col("top") >= 1)
    grid = tops.select("track", F.explode(F.sequence(F.lit(1), F.col("top"))).alias("lesson"))
    joined = grid.join(dist.withColumnRenamed("reached", "lesson"), ["track", "lesson"], "left")
    # at most one row per lesson number of a track
    suffix = F.sum(F.coalesce(F.col("learners"), F.lit(0))).over(
        Window.partitionBy("track").orderBy(F.col("lesson").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select("track", F.col("lesson").cast("int"), suffix.cast("bigint").alias("learners"))


# English day names in Spark's day-of-week order (1 = Sunday).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _weekday_counts_in_range(params: ReportParams) -> list[int]:
    """How many dates of each weekday (Sunday first) the range holds."""
    counts = [0] * 7
    first = params.range_start
    for offset in range((params.as_of - first).days + 1):
        day = first + dt.timedelta(days=offset)
        counts[(day.isoweekday() % 7)] += 1
    return counts


def branch_activity_by_weekday(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Per branch and day of the week (1 = Sunday .. 7 = Saturday), over the
    whole range: distinct learners active on that weekday, learner-days, the
    number of such dates in the range and the average learners per date.
    Every branch with activity gets all seven days.

    Learner-days are first reduced per (branch, weekday, learner), so a
    large branch is spread over many tasks by learner; the per-branch grid
    holds at most seven entries."""
    per_user = (activity.groupBy("branch_id", F.dayofweek("lesson_date").alias("day_of_week"), "user_id")
                .agg(F.count("*").alias("days")))
    counts = (per_user.groupBy("branch_id", "day_of_week")
              .agg(F.count("*").alias("active_users"), F.sum("days").alias("learner_days")))
    by_day = (counts.groupBy("branch_id")
              .agg(F.map_from_entries(F.collect_list(F.struct(
                  "day_of_week", F.struct("active_users", "learner_days")))).alias("_m")))
    in_range = _weekday_counts_in_range(params)
    cells = F.transform(F.array(*[F.lit(d) for d in range(1, 8)]),
                        lambda d: F.struct(d.alias("day_of_week"),
                                           F.try_element_at(F.col("_m"), d).alias("_v")))
    out = by_day.select("branch_id", F.explode(cells).alias("_c"))
    day = F.col("_c.day_of_week")
    dates = F.element_at(F.array(*[F.lit(n) for n in in_range]), day)
    learner_days = F.coalesce(F.col("_c._v.learner_days"), F.lit(0)).cast("bigint")
    return out.select(
        "branch_id", day.cast("int").alias("day_of_week"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), day).alias("day_name"),
        F.coalesce(F.col("_c._v.active_users"), F.lit(0)).cast("bigint").alias("active_users"),
        learner_days.alias("learner_days"),
        dates.cast("int").alias("days_in_range"),
        F.when(dates > 0, learner_days / dates).cast("double").alias("avg_daily_users"))


def track_switchers(activity: DataFrame) -> DataFrame:
    """Learners whose activity in the range spans more than one named track,
    per branch, with the tracks in the order first studied (ties by name).

    Learner-days are reduced to one row per (learner, track) before the
    learner's tracks are gathered, so each gathered list is bounded by the
    number of track names."""
    firsts = (activity.where(F.col("track").isNotNull())
              .groupBy("branch_id", "user_id", "track")
              .agg(F.min("lesson_date").alias("first_day")))
    per_user = (firsts.groupBy("branch_id", "user_id")
                .agg(F.array_sort(F.collect_list(F.struct("first_day", "track"))).alias("_t")))
    return (per_user.where(F.size("_t") > 1)
            .select("branch_id", "user_id", F.size("_t").cast("int").alias("n_tracks"),
                    F.transform("_t", lambda t: t["track"]).alias("tracks")))


def lesson_pace(activity: DataFrame, params: ReportParams) -> DataFrame:
    """Per learner and track: the first and last reporting week with
    activity, the highest lesson in each, weeks active, and the lessons
    gained per week between them (NULL when both are the same week), to
    spot learners who stall.  Lead-in days and rows without a track are out.

    One aggregation per (branch, learner, track): the smallest
    (week, -lesson) pair gives the first week with its highest lesson, the
    largest (week, lesson) pair the last week with its highest lesson, and
    the set of weeks is bounded by the number of reporting weeks."""
    act = with_weeks(activity.where(F.col("track").isNotNull())
                     .select("branch_id", "user_id", "track", "lesson_date", "lesson_no"), params)
    ends = (act.where(F.col("week_start").isNotNull())
            .groupBy("branch_id", "user_id", "track")
            .agg(F.min(F.struct("week_start", (-F.col("lesson_no")).alias("neg"))).alias("_f"),
                 F.max(F.struct("week_start", F.col("lesson_no").alias("top"))).alias("_l"),
                 F.size(F.collect_set("week_start")).alias("active_weeks")))
    gap = F.datediff(F.col("_l.week_start"), F.col("_f.week_start")) / 7
    gained = F.col("_l.top") + F.col("_f.neg")
    return ends.select(
        "branch_id", "user_id", "track",
        F.col("_f.week_start").alias("first_week"), F.col("_l.week_start").alias("last_week"),
        F.col("active_weeks").cast("int"),
        (-F.col("_f.neg")).cast("int").alias("first_lesson"), F.col("_l.top").cast("int").alias("last_lesson"),
        gap.cast("int").alias("weeks_between"),
        F.when(gap > 0, gained / gap).cast("double").alias("lessons_per_week"))


def branch_type_track_mix(activity: DataFrame, branch_types: DataFrame, params: ReportParams) -> DataFrame:
    """Per branch type, reporting week and track: learners active in the
    track, learners active in the branch type, and the share.  A learner
    counted under several tracks in one week counts in each, so shares can
    add up to more than 1.  Every track seen in a branch type (lead-in days
    included) gets every week.

    ``branch_types`` maps ``branch_id`` to ``branch_type_name``.  A learner
    belongs to one branch, so the counts of a branch type are sums over its
    branches: the activity is reduced once (grouping sets per branch and
    week, with and without the track), and only that small table meets the
    branch types."""
    act = with_weeks(activity.select("branch_id", "user_id", "lesson_date", "track"), params)
    per_branch = (act.groupingSets([["branch_id", "week_start"], ["branch_id", "week_start", "track"]],
                                   "branch_id", "week_start", "track")
                  .agg(F.count_distinct("user_id").alias("n"), F.grouping("track").alias("gt"))
                  .join(branch_types, "branch_id", "left"))
    totals = fill_weeks(per_branch.where(F.col("gt") == 1)
                        .groupBy("branch_type_name", "week_start")
                        .agg(F.sum("n").alias("type_active_users")),
                        ["branch_type_name"], {"type_active_users": 0}, params)
    per_track = fill_weeks(per_branch.where((F.col("gt") == 0) & F.col("track").isNotNull())
                           .groupBy("branch_type_name", "track", "week_start")
                           .agg(F.sum("n").alias("active_users")),
                           ["branch_type_name", "track"], {"active_users": 0}, params)
    t = totals.alias("t")
    p = per_track.alias("p")
    joined = p.join(t, F.col("p.branch_type_name").eqNullSafe(F.col("t.branch_type_name"))
                    & (F.col("p.week_start") == F.col("t.week_start")), "inner")
    share = F.when(F.col("t.type_active_users") > 0,
                   F.col("p.active_users") / F.col("t.type_active_users"))
    return joined.select(F.col("p.branch_type_name").alias("branch_type_name"),
                         F.col("p.week_start").alias("week_start"), F.col("p.track").alias("track"),
                         F.col("p.active_users").cast("bigint").alias("active_users"),
                         F.col("t.type_active_users").cast("bigint").alias("type_active_users"),
                         share.cast("double").alias("share"))
