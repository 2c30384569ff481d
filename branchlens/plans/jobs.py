"""Report jobs over the stored source tables.

Every job takes a session and the folder holding the source tables (one
``<table>.parquet`` each) plus optional run parameters, and returns a
DataFrame.  Jobs that persist data write under a fresh folder of the
session's shared checkpoint folder (see ``branchlens.session.run_dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.functions.dates import epoch_bounds
from branchlens.operators import accounts as account_ops
from branchlens.operators import activity as act_ops
from branchlens.operators import audit as audit_ops
from branchlens.operators import changes as change_ops
from branchlens.operators import difficulty as difficulty_ops
from branchlens.operators import directory as dir_ops
from branchlens.operators import dropout as dropout_ops
from branchlens.operators import engagement as eng_ops
from branchlens.operators import forecast as forecast_ops
from branchlens.operators import lessons as lesson_ops
from branchlens.operators import moves as move_ops
from branchlens.operators import progress as prog_ops
from branchlens.operators import sessions as session_ops
from branchlens.operators import shifts as shift_ops
from branchlens.operators import summary as sum_ops
from branchlens.operators import survival as survival_ops
from branchlens.operators import trend as trend_ops
from branchlens.operators import versions as version_ops
from branchlens.operators import weeks as week_ops
from branchlens.operators.roles import highest_role as highest_role_op
from branchlens.params import ReportParams
from branchlens.session import path_join, run_dir
from branchlens.sinks.landing import land_directory_entries, materialize
from branchlens.sources.schemas import RELATIONAL_SOURCES
from branchlens.sources.tables import SourceTables, load_sources

VISIT_TABLES = ("lessons_followup", "users_new", "lessons_mapping", "branch", "branch_types",
                "tracks", "track_name")


def _p(params: ReportParams | None) -> ReportParams:
    return params or ReportParams()


def _sources(spark: SparkSession, source_dir: str, tables=RELATIONAL_SOURCES) -> SourceTables:
    return load_sources(spark, source_dir, tables)


def activity_table(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                   *, with_roles: bool = True) -> DataFrame:
    """The activity table as a lazy plan (not written)."""
    tables = RELATIONAL_SOURCES if with_roles else VISIT_TABLES
    return act_ops.build_activity(_sources(spark, source_dir, tables), _p(params), with_roles=with_roles)


def activity_extract(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """One row per learner per active day over the trailing weeks, with
    branch, track, top lesson and highest role; written as the run's
    activity table and returned from there."""
    out = output_dir or run_dir(spark, "activity")
    activity_table(spark, source_dir, params).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def daily_top_lesson(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """The top lesson per learner and day among qualifying visits."""
    return act_ops.daily_top_lesson(_sources(spark, source_dir, VISIT_TABLES), _p(params))


def highest_role(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Each granted user's highest role, its name and the staff flag."""
    src = _sources(spark, source_dir, ("mdl_role_assignments", "mdl_role"))
    return highest_role_op(src, _p(params))


def learner_details(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Display name, email and joining month of every learner."""
    src = _sources(spark, source_dir, ("users_new",))
    return prog_ops.learner_details(src["users_new"], _p(params))


def assign_week(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Each activity row tagged with its reporting week (NULL on lead-in days)."""
    p = _p(params)
    return week_ops.assign_week(activity_table(spark, source_dir, p, with_roles=False), p)


def branch_summary(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Distinct active learners per branch and week, in total and per track."""
    p = _p(params)
    return sum_ops.branch_summary(activity_table(spark, source_dir, p, with_roles=False), p)


def historical_branch_summary(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """The branch summary with each day counted under the branch that the
    learner belonged to then, so that moves leave past weeks as they were."""
    p = _p(params)
    src = _sources(spark, source_dir, VISIT_TABLES + ("branch_moves",))
    return sum_ops.branch_summary(move_ops.historical_activity(src, p), p)


def weekly_max_lesson(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Highest lesson per learner, track and week bucket, in long form."""
    p = _p(params)
    return prog_ops.weekly_max_lesson(activity_table(spark, source_dir, p, with_roles=False), p)


def learner_progress(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Per branch, one row per learner and track with attendance, the highest
    lesson and the highest lesson of each shown week."""
    p = _p(params)
    src = _sources(spark, source_dir)
    act = act_ops.build_activity(src, p)
    return prog_ops.learner_progress(act, p, max_branches=_branch_bound(src))


def _branch_bound(src: SourceTables) -> int | None:
    from branchlens.sources.schemas import DIMENSION_ROW_BOUNDS
    return DIMENSION_ROW_BOUNDS["branch"] if src.is_small("branch") else None


def weekly_trend(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Least-squares trend of each branch's weekly total, ranked by slope."""
    p = _p(params)
    src = _sources(spark, source_dir, VISIT_TABLES)
    summary = sum_ops.branch_summary(act_ops.build_activity(src, p, with_roles=False), p)
    return trend_ops.weekly_trend(summary, p, max_branches=_branch_bound(src))


def chart_series(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Data of each branch's chart: bars per track, the total and its trend."""
    p = _p(params)
    return trend_ops.chart_series(branch_summary(spark, source_dir, p), p)


def branch_week_growth(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Week-over-week change of each branch's total active learners."""
    p = _p(params)
    return trend_ops.branch_week_growth(branch_summary(spark, source_dir, p), p)


def daily_active_users(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Distinct learners per branch and day, lead-in days included."""
    return eng_ops.daily_active_users(activity_table(spark, source_dir, params, with_roles=False))


def weekly_active_days(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Days each learner studied in each reporting week, per branch."""
    p = _p(params)
    return eng_ops.weekly_active_days(activity_table(spark, source_dir, p, with_roles=False), p)


def weekly_new_learners(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Learners whose first active day in the range falls in each week."""
    p = _p(params)
    return eng_ops.weekly_new_learners(activity_table(spark, source_dir, p, with_roles=False), p)


def learner_streaks(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Weeks active, longest and current run of consecutive active weeks."""
    p = _p(params)
    return eng_ops.learner_streaks(activity_table(spark, source_dir, p, with_roles=False), p)


def inactive_learners(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                      k: int = 3) -> DataFrame:
    """Learners active in the range but not in its last ``k`` weeks."""
    p = _p(params)
    return eng_ops.inactive_learners(activity_table(spark, source_dir, p, with_roles=False), p, k)


def staff_weekly_split(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Active staff and participants per branch and week."""
    p = _p(params)
    return eng_ops.staff_weekly_split(activity_table(spark, source_dir, p), p)


def join_cohort_weekly(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Weekly distinct active learners by joining month."""
    p = _p(params)
    return eng_ops.join_cohort_weekly(activity_table(spark, source_dir, p, with_roles=False), p)


def network_track_weekly(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Weekly distinct active learners per track across all branches."""
    p = _p(params)
    return eng_ops.network_track_weekly(activity_table(spark, source_dir, p, with_roles=False), p)


def weekly_active_rollup(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Weekly distinct active learners per network, branch type and branch."""
    p = _p(params)
    src = _sources(spark, source_dir, VISIT_TABLES)
    act = act_ops.build_activity(src, p, with_roles=False)
    types = act_ops.branch_type_names(src, p)
    return eng_ops.weekly_active_rollup(act, types, p)


def track_progress_distribution(spark: SparkSession, source_dir: str,
                                params: ReportParams | None = None) -> DataFrame:
    """Learners per track and highest lesson reached."""
    return eng_ops.track_progress_distribution(
        activity_table(spark, source_dir, params, with_roles=False))


def approx_weekly_active_users(spark: SparkSession, source_dir: str,
                               params: ReportParams | None = None) -> DataFrame:
    """Estimated distinct active learners per branch and week."""
    p = _p(params)
    return eng_ops.approx_weekly_active_users(activity_table(spark, source_dir, p, with_roles=False), p)


def approx_lesson_quantiles(spark: SparkSession, source_dir: str,
                            params: ReportParams | None = None) -> DataFrame:
    """Approximate median and 90th percentile of the daily top lesson per track."""
    return eng_ops.approx_lesson_quantiles(activity_table(spark, source_dir, params, with_roles=False))


def approx_distinct_learners(spark: SparkSession, source_dir: str,
                             params: ReportParams | None = None) -> DataFrame:
    """Estimated distinct learners per branch and month over all visits."""
    return act_ops.approx_monthly_learners(_sources(spark, source_dir, VISIT_TABLES), _p(params))


def visit_quality_audit(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Visits lost at each rule of the extract; they sum to all visits.  The
    counts are kept in the run folder (``audit``)."""
    src = _sources(spark, source_dir, ("lessons_followup", "users_new", "lessons_mapping", "branch",
                                       "branch_types", "tracks"))
    out = output_dir or run_dir(spark, "visit_quality_audit")
    return materialize(audit_ops.visit_quality_audit(src, _p(params)), path_join(out, "audit"))


def directory_entries(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Every directory entry with whether it gets a report, or why not.  The
    run folder keeps them, the quarantined ones and the skipped branches."""
    p = _p(params)
    src = _sources(spark, source_dir, VISIT_TABLES + ("branch_directory",))
    act = act_ops.build_activity(src, p, with_roles=False)
    entries = dir_ops.directory_entries(src["branch_directory"], act, p, broadcast_branches=src.is_small("branch"))
    return land_directory_entries(entries, output_dir or run_dir(spark, "directory_entries"))


def delivery_manifest(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """One row per branch to be mailed: recipient, subject, period, files."""
    p = _p(params)
    src = _sources(spark, source_dir, VISIT_TABLES + ("branch_directory",))
    act = act_ops.build_activity(src, p, with_roles=False)
    small = src.is_small("branch")
    entries = dir_ops.directory_entries(src["branch_directory"], act, p, broadcast_branches=small)
    return dir_ops.delivery_manifest(entries, act, p, broadcast_branches=small)


def directory_consistency(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Directory entries and branches that disagree."""
    src = _sources(spark, source_dir, ("branch_directory", "branch"))
    return dir_ops.directory_consistency(src["branch_directory"], src["branch"])


def weekly_retention(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Learners active in a week who come back the next week, per branch."""
    p = _p(params)
    return eng_ops.weekly_retention(activity_table(spark, source_dir, p, with_roles=False), p)


def lesson_reach_funnel(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Learners per track who reached at least each lesson number."""
    return eng_ops.lesson_reach_funnel(activity_table(spark, source_dir, params, with_roles=False))


def branch_activity_by_weekday(spark: SparkSession, source_dir: str,
                               params: ReportParams | None = None) -> DataFrame:
    """Active learners per branch and day of the week over the range."""
    p = _p(params)
    return eng_ops.branch_activity_by_weekday(activity_table(spark, source_dir, p, with_roles=False), p)


def track_switchers(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Learners who studied more than one track, per branch, tracks in order."""
    return eng_ops.track_switchers(activity_table(spark, source_dir, params, with_roles=False))


def lesson_pace(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Lessons gained per week by each learner and track."""
    p = _p(params)
    return eng_ops.lesson_pace(activity_table(spark, source_dir, p, with_roles=False), p)


def branch_type_track_mix(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Share of each branch type's weekly active learners in each track."""
    p = _p(params)
    src = _sources(spark, source_dir, VISIT_TABLES)
    act = act_ops.build_activity(src, p, with_roles=False)
    return eng_ops.branch_type_track_mix(act, act_ops.branch_type_names(src, p), p)


def dropout_risk(spark: SparkSession, source_dir: str, params: ReportParams | None = None, k: int = 4) -> DataFrame:
    """How likely each learner active in the last ``k`` weeks is to stop, now
    and, to test the estimate, ``k`` weeks ago."""
    return dropout_ops.dropout_risk(_sources(spark, source_dir, VISIT_TABLES), _p(params), k)


def lesson_dropoff_points(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                          k: int = 3) -> DataFrame:
    """Learners per track and highest lesson, and how many of them stopped."""
    p = _p(params)
    return eng_ops.lesson_dropoff_points(activity_table(spark, source_dir, p, with_roles=False), p, k)


def branch_peak_days(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """The busiest days of each branch and their active learners."""
    return eng_ops.branch_peak_days(activity_table(spark, source_dir, params, with_roles=False))


def track_completion(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Per track, learners who reached its last lesson in the range, and the
    weeks it took them."""
    return lesson_ops.track_completion(_sources(spark, source_dir, VISIT_TABLES + ("lesson_tracks",)), _p(params))


def lesson_track_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits opened under another track than the lesson's own."""
    return lesson_ops.lesson_track_conflicts(_sources(spark, source_dir, ("lessons_followup", "tracks", "lesson_tracks")))


def weekly_study_time(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Study sessions, learners and time per branch and week.  The run folder
    keeps the sessions, one row each (``sessions``)."""
    p = _p(params)
    out = output_dir or run_dir(spark, "weekly_study_time")
    sessions = session_ops.study_sessions(_sources(spark, source_dir, VISIT_TABLES), p)
    return session_ops.weekly_study_time(materialize(sessions, path_join(out, "sessions")), p)


def duplicate_accounts(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """The accounts of people who have several.  The run folder keeps them
    (``accounts``) and the branches' weekly totals with each person counted
    once (``weekly_people``)."""
    p = _p(params)
    out = output_dir or run_dir(spark, "duplicate_accounts")
    src = _sources(spark, source_dir, VISIT_TABLES + ("registrations",))
    accounts = materialize(account_ops.duplicate_accounts(src), path_join(out, "accounts"))
    activity = act_ops.build_activity(src, p, with_roles=False)
    materialize(account_ops.weekly_people(activity, accounts, p), path_join(out, "weekly_people"))
    return accounts


def learner_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated versions of every learner's name, email and branch."""
    return version_ops.learner_versions(_sources(spark, source_dir, ("users_new", "profile_changes", "branch_moves")))


def learner_changes(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Learners who joined, or whose name, email or branch differs from the
    beginning of the range, with what differs."""
    p = _p(params)
    src = _sources(spark, source_dir, ("users_new", "profile_changes", "branch_moves"))
    moment = epoch_bounds(p.range_start, p.as_of, p.tz)[0]
    joined = F.col("date_joined_lms").isNull() | (F.col("date_joined_lms") <= moment)
    changes = change_ops.table_changes(version_ops.learners_at(src, moment).where(joined), src["users_new"], ["userid_connect"])
    return changes.withColumnRenamed("userid_connect", "user_id")


def peak_concurrency(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """The most learners studying at once per branch and week.  The run folder
    keeps the sessions (``sessions``)."""
    p = _p(params)
    sessions = session_ops.study_sessions(_sources(spark, source_dir, VISIT_TABLES), p)
    out = output_dir or run_dir(spark, "peak_concurrency")
    return session_ops.peak_concurrency(materialize(sessions, path_join(out, "sessions")), p)


def learner_survival(spark: SparkSession, source_dir: str, params: ReportParams | None = None, k: int = 4) -> DataFrame:
    """How many learners stay with each track for how many weeks; a learner has
    stopped after ``k`` weeks without it."""
    src = _sources(spark, source_dir, VISIT_TABLES)
    return survival_ops.survival(survival_ops.track_times(src, _p(params), k), "track")


def lesson_difficulty(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """How long each lesson holds its learners up, whoever takes it."""
    return difficulty_ops.lesson_difficulty(_sources(spark, source_dir, VISIT_TABLES), _p(params))


def branch_forecast(spark: SparkSession, source_dir: str, params: ReportParams | None = None, h: int = 4) -> DataFrame:
    """Each branch's active learners in the next ``h`` weeks, with back-tests."""
    return forecast_ops.branch_forecast(_sources(spark, source_dir, VISIT_TABLES), _p(params), h)


def activity_shifts(spark: SparkSession, source_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Weeks of the last year in which a branch's activity moved to another level."""
    return shift_ops.activity_shifts(_sources(spark, source_dir, VISIT_TABLES), _p(params))
