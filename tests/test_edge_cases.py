"""Hand-built edge cases of the extract, the summary and the directory."""

from __future__ import annotations

import datetime as dt

from branchlens.operators import engagement, lessons, sessions
from branchlens.operators.activity import build_activity, daily_top_lesson
from branchlens.operators.roles import highest_role
from branchlens.operators.summary import branch_summary
from branchlens.params import TOTAL_SERIES, ReportParams
from builders import (BRANCH, BRANCH_TYPES, LESSONS, ROLES, TRACK_NAMES, TRACKS, lesson, make_sources,
                      noon)

PARAMS = ReportParams(as_of=dt.date(2024, 4, 24))


def user(uid, branch=10, email="x@example.org"):
    return (uid, "ann", "lee", email, noon("2023-01-01"), branch)


def sources(spark, visits, users=None, branches=None, **extra):
    return make_sources(spark, branch=branches or [(10, "Harbor", 2, 1)], branch_types=BRANCH_TYPES,
                        track_name=TRACK_NAMES, tracks=TRACKS, lessons_mapping=LESSONS, mdl_role=ROLES,
                        users_new=users or [user(1)], lessons_followup=visits, **extra)


def test_excluded_track_never_wins(spark):
    src = sources(spark, [(1, 14, lesson(9), noon("2024-02-01")), (1, 1, lesson(2), noon("2024-02-01"))])
    (row,) = daily_top_lesson(src, PARAMS).collect()
    assert (row.track_id, row.lesson_no) == (1, 2)


def test_repeated_visits_change_nothing(spark):
    v = (1, 2, lesson(4), noon("2024-02-01"))
    once = daily_top_lesson(sources(spark, [v]), PARAMS).collect()
    thrice = daily_top_lesson(sources(spark, [v, v, v]), PARAMS).collect()
    assert once == thrice and len(once) == 1


def test_null_track_counts_in_total_only(spark):
    # track 3's name id 3 is known; a track whose name id is unknown has no name
    src = sources(spark, [(1, 1, lesson(2), noon("2024-02-05")), (2, 4, lesson(3), noon("2024-02-05"))],
                  users=[user(1), user(2)])
    src = src.replace(tracks=spark.createDataFrame(TRACKS + [(4, 99, 1, 1)], src["tracks"].schema))
    rows = branch_summary(build_activity(src, PARAMS, with_roles=False), PARAMS).collect()
    week = dt.date(2024, 2, 4)
    by_series = {r.series: r.active_users for r in rows if r.week_start == week}
    assert by_series == {TOTAL_SERIES: 2, "Python": 1}


def test_branch_active_flag(spark):
    branches = [(10, "Harbor", 2, 0), (11, "Bay", 2, None)]
    src = sources(spark, [(1, 1, lesson(2), noon("2024-02-05")), (2, 1, lesson(2), noon("2024-02-05"))],
                  users=[user(1, 10), user(2, 11)], branches=branches)
    assert {r.branch_id for r in build_activity(src, PARAMS).collect()} == {10}


def test_highest_role(spark):
    src = make_sources(spark, mdl_role=ROLES + [(0, "none")],
                       mdl_role_assignments=[(1, 5, 0), (1, 28, 0), (2, 24, 0), (3, 4, 0), (3, 4, 1)])
    got = {r.user_id: (r.role_id, r.role_name, r.staff)
           for r in highest_role(src, PARAMS.with_(staff_roles=("teacher",))).collect()}
    assert got[1] == (5, "student", "No")
    assert got[2][0] == 0 and got[2][2] == "No"
    assert got[3] == (4, "teacher", "Yes")
    assert 4 not in got


def test_email_with_double_underscore_is_kept(spark):
    src = sources(spark, [(1, 1, lesson(2), noon("2024-02-05"))], users=[user(1, email="a__b@example.org")])
    (row,) = build_activity(src, PARAMS).collect()
    assert row.email == "a__b@example.org"


def test_no_visits_give_empty_typed_outputs(spark):
    src = sources(spark, [])
    act = build_activity(src, PARAMS)
    assert act.count() == 0
    assert branch_summary(act, PARAMS).count() == 0
    assert "active_users" in branch_summary(act, PARAMS).columns


def test_track_switchers_order_and_ties(spark):
    from branchlens.operators.engagement import track_switchers
    visits = [
        # learner 1: Web first, then Python and Data on the same later day (tie broken by name)
        (1, 2, lesson(3), noon("2024-02-01")),
        (1, 1, lesson(5), noon("2024-02-08")),
        (1, 3, lesson(4), noon("2024-02-09")),
        (1, 3, lesson(4), noon("2024-02-09")),
        # learner 2: one track only, on several days
        (2, 1, lesson(1), noon("2024-02-01")),
        (2, 1, lesson(2), noon("2024-02-02")),
    ]
    src = sources(spark, visits, users=[user(1), user(2)])
    act = build_activity(src, PARAMS, with_roles=False)
    rows = track_switchers(act).collect()
    assert [(r.user_id, r.n_tracks, r.tracks) for r in rows] == [(1, 3, ["Web", "Python", "Data"])]


def test_weekday_grid_is_dense(spark):
    from branchlens.operators.engagement import branch_activity_by_weekday
    # 2024-02-01 is a Thursday (day 5); two learners, one of them on two Thursdays
    visits = [(1, 1, lesson(1), noon("2024-02-01")), (1, 1, lesson(2), noon("2024-02-08")),
              (2, 2, lesson(1), noon("2024-02-01"))]
    src = sources(spark, visits, users=[user(1), user(2)])
    act = build_activity(src, PARAMS, with_roles=False)
    rows = {r.day_of_week: r for r in branch_activity_by_weekday(act, PARAMS).collect()}
    assert sorted(rows) == list(range(1, 8))
    assert (rows[5].day_name, rows[5].active_users, rows[5].learner_days) == ("Thursday", 2, 3)
    assert all(rows[d].active_users == 0 and rows[d].avg_daily_users == 0.0 for d in (1, 2, 3, 4, 6, 7))
    assert sum(r.days_in_range for r in rows.values()) == (PARAMS.as_of - PARAMS.range_start).days + 1


def test_lesson_pace_first_and_last_week(spark):
    from branchlens.operators.engagement import lesson_pace
    visits = [
        # learner 1, Python: lead-in day (2024-01-12, before the first Sunday) is left out;
        # week of 2024-01-14 tops at lesson 4, week of 2024-02-04 tops at lesson 10
        (1, 1, lesson(30), noon("2024-01-12")),
        (1, 1, lesson(2), noon("2024-01-15")),
        (1, 1, lesson(4), noon("2024-01-16")),
        (1, 1, lesson(7), noon("2024-01-22")),
        (1, 1, lesson(10), noon("2024-02-05")),
        (1, 1, lesson(6), noon("2024-02-06")),
        # learner 2: a single active week, so no pace
        (2, 2, lesson(3), noon("2024-03-05")),
        (2, 2, lesson(5), noon("2024-03-06")),
    ]
    src = sources(spark, visits, users=[user(1), user(2)])
    act = build_activity(src, PARAMS, with_roles=False)
    rows = {(r.user_id, r.track): r for r in lesson_pace(act, PARAMS).collect()}
    assert sorted(rows) == [(1, "Python"), (2, "Web")]
    one = rows[(1, "Python")]
    assert (str(one.first_week), str(one.last_week), one.active_weeks) == ("2024-01-14", "2024-02-04", 3)
    assert (one.first_lesson, one.last_lesson, one.weeks_between) == (4, 10, 3)
    assert one.lessons_per_week == 2.0
    two = rows[(2, "Web")]
    assert (two.first_lesson, two.last_lesson, two.weeks_between, two.lessons_per_week) == (5, 5, 0, None)


def test_branch_type_track_mix_shares(spark):
    from branchlens.operators.activity import branch_type_names
    from branchlens.operators.engagement import branch_type_track_mix
    from branchlens.operators.weeks import report_weeks
    branches = [(10, "Harbor", 2, 1), (11, "Hill", 2, 1)]
    visits = [
        # week of 2024-02-04: learners 1 and 2 in Python, learner 2 also in Web on another day
        (1, 1, lesson(1), noon("2024-02-05")),
        (2, 1, lesson(1), noon("2024-02-05")),
        (2, 2, lesson(1), noon("2024-02-06")),
        # learner 3 of the second branch, Data, only on a lead-in day
        (3, 3, lesson(1), noon("2024-01-11")),
    ]
    src = sources(spark, visits, users=[user(1), user(2), user(3, branch=11)], branches=branches)
    act = build_activity(src, PARAMS, with_roles=False)
    rows = branch_type_track_mix(act, branch_type_names(src, PARAMS), PARAMS).collect()
    weeks = report_weeks(PARAMS)
    assert len(rows) == 3 * len(weeks)
    got = {(r.track, str(r.week_start)): (r.active_users, r.type_active_users, r.share) for r in rows}
    assert got[("Python", "2024-02-04")] == (2, 2, 1.0)
    assert got[("Web", "2024-02-04")] == (1, 2, 0.5)
    assert got[("Data", "2024-02-04")] == (0, 2, 0.0)
    assert got[("Python", "2024-01-14")] == (0, 0, None)
    assert {r.branch_type_name for r in rows} == {"city"}


def test_track_order_same_with_and_without_size_check(spark):
    from branchlens.operators.activity import ranked_tracks
    from branchlens.sources.schemas import DIMENSION_ROW_BOUNDS
    from branchlens.sources.tables import SourceTables
    # track 4 has no name row; track 5 shares the name of track 1
    tracks = TRACKS + [(4, 99, 1, 1), (5, 1, 1, 1)]
    frames = make_sources(spark, tracks=tracks, track_name=TRACK_NAMES).frames
    # the same rows, once within the size bound and once stated as beyond it
    small = SourceTables(frames, {"tracks": len(tracks), "track_name": len(TRACK_NAMES)})
    large = SourceTables(frames, {"tracks": DIMENSION_ROW_BOUNDS["tracks"] + 1,
                                  "track_name": DIMENSION_ROW_BOUNDS["track_name"] + 1})
    assert small.is_small("tracks") and not large.is_small("tracks")
    want = [(3, "Data", 0), (1, "Python", 1), (5, "Python", 2), (2, "Web", 3), (4, None, 4)]
    for df in (ranked_tracks(small, PARAMS), ranked_tracks(large, PARAMS)):
        assert sorted(((r.track_id, r.track, r.track_order) for r in df.collect()), key=lambda t: t[2]) == want


def test_lesson_dropoff_points(spark):
    from branchlens.operators.engagement import lesson_dropoff_points
    visits = [
        # learner 1 stops after Python lesson 5 in February
        (1, 1, lesson(2), noon("2024-02-05")),
        (1, 1, lesson(5), noon("2024-02-06")),
        # learner 2 reaches Python lesson 5 too, but keeps studying Web into the last weeks
        (2, 1, lesson(5), noon("2024-02-05")),
        (2, 2, lesson(3), noon("2024-04-10")),
        # learner 3 studied only on a lead-in day
        (3, 3, lesson(9), noon("2024-01-11")),
    ]
    src = sources(spark, visits, users=[user(1), user(2), user(3)])
    act = build_activity(src, PARAMS, with_roles=False)
    rows = sorted((r.track, r.lesson, r.learners, r.stopped_learners, r.stop_rate)
                  for r in lesson_dropoff_points(act, PARAMS, k=3).collect())
    assert rows == [("Python", 5, 2, 1, 0.5), ("Web", 3, 1, 0, 0.0)]


def test_branch_peak_days_keep_ties(spark):
    from branchlens.operators.engagement import branch_peak_days
    visits = [(1, 1, lesson(1), noon("2024-02-01")), (2, 1, lesson(1), noon("2024-02-01")),
              (1, 1, lesson(2), noon("2024-02-08")), (2, 2, lesson(1), noon("2024-02-08")),
              (1, 1, lesson(3), noon("2024-02-09")),
              # learner 1 twice on one day counts once
              (1, 2, lesson(4), noon("2024-02-09"))]
    src = sources(spark, visits, users=[user(1), user(2)])
    act = build_activity(src, PARAMS, with_roles=False)
    rows = sorted((r.branch_id, str(r.lesson_date), r.active_users) for r in branch_peak_days(act).collect())
    assert rows == [(10, "2024-02-01", 2), (10, "2024-02-08", 2)]


def test_largest_lesson_number_keeps_its_row(spark):
    most = 2_147_483_647
    src = make_sources(spark, branch=BRANCH, branch_types=BRANCH_TYPES, track_name=TRACK_NAMES, tracks=TRACKS,
                       lessons_mapping=[(1, most), (2, 16_777_216), (3, 0)],
                       users_new=[(u, "ann", "lee", "x@example.org", noon("2023-01-01"), 10) for u in (1, 2, 3)],
                       lessons_followup=[(1, 2, 1, noon("2024-04-10")), (2, 1, 2, noon("2024-04-10")), (3, 3, 3, noon("2024-04-10"))])
    days = build_activity(src, ReportParams(as_of="2024-04-24"), with_roles=False)
    assert sorted((r.user_id, r.track, r.lesson_no) for r in days.collect()) == [
        (1, "Web", most), (2, "Python", 16_777_216), (3, "Data", 0)]
    funnel = engagement.lesson_reach_funnel(days.where("user_id = 3"))
    assert funnel.collect() == []


def test_track_completion_counts_weeks_from_the_first_day(spark):
    src = sources(spark, [(1, 1, lesson(1), noon("2023-12-30")), (1, 1, lesson(3), noon("2024-02-05")),  # six Sundays later
                          (2, 1, lesson(3), noon("2024-02-05")), (2, 1, lesson(4), noon("2024-03-05")),
                          (3, 1, lesson(2), noon("2024-02-05")), (3, 2, lesson(1), noon("2024-02-06")),
                          (4, 1, lesson(3), noon("2023-06-01")), (4, 1, lesson(3), noon("2024-02-05"))],
                  users=[user(n) for n in (1, 2, 3, 4)], lesson_tracks=[(lesson(2), 1), (lesson(3), 1), (lesson(9), None)])
    rows = {r.track: tuple(r)[1:] for r in lessons.track_completion(src, PARAMS).collect()}
    assert rows == {"Python": (3, 4, 2, 3.0), "Web": (None, 1, 0, None)}


def test_sessions_cross_hours_and_midnight(spark):
    start = noon("2024-02-05") + 11 * 3600  # 23:00
    visits = [start, start, start + 1800, start + 3600, start + 5400, start + 5400 + 1801]
    src = sources(spark, [(1, 1, lesson(1), t) for t in visits])
    found = sessions.study_sessions(src, PARAMS)
    assert sorted((r.started_at - start, r.ended_at - start) for r in found.collect()) == [(0, 5400), (7201, 7201)]
    week = sessions.weekly_study_time(found, PARAMS).where("sessions > 0").collect()
    assert [(str(r.week_start), r.sessions, r.learners, r.study_seconds) for r in week] == [("2024-02-04", 2, 1, 5400)]


def test_most_learners_at_once(spark):
    """Sessions that only touch in one second count together; a week without a session's start has no row."""
    at = noon("2024-02-06")
    rows = [(1, 10, at, at + 7200), (2, 10, at + 3600, at + 3700), (3, 10, at + 3700, at + 3700), (4, 10, at + 3701, at + 9000),
            (5, 20, at, at + 7 * 86_400), (6, 20, at + 14 * 86_400, at + 14 * 86_400)]
    table = spark.createDataFrame(rows, "user_id long, branch_id long, started_at long, ended_at long")
    found = sorted((r.branch_id, str(r.week_start), r.learners, r.reached_at - at) for r in sessions.peak_concurrency(table, PARAMS).collect())
    assert found == [(10, "2024-02-04", 3, 3700), (20, "2024-02-04", 1, 0), (20, "2024-02-18", 1, 14 * 86_400)]
    assert sessions.peak_concurrency(table.limit(0), PARAMS).count() == 0


def test_survival_counts_active_learners_while_they_are_known(spark):
    """Learner 1 stopped at once, 2 after two weeks, 3 is still active after two, 4 after five."""
    from branchlens.operators.survival import survival, track_times
    days = {1: ["2024-02-01"], 2: ["2024-02-01", "2024-02-15"], 3: ["2024-04-01", "2024-04-21"], 4: ["2024-03-20", "2024-04-24", "2024-04-25"]}
    visits = [(u, 1, lesson(3), noon(d)) for u, ds in days.items() for d in ds] + [(9, 1, lesson(3), noon("2024-02-01"))]
    src = sources(spark, visits, users=[user(u) for u in days])
    found = sorted(map(tuple, survival(track_times(src, PARAMS, 4), "track").collect()))
    assert found == [("Python", 0, 4, 1, 0.75), ("Python", 2, 3, 1, 0.5), ("Python", 5, 1, 0, 0.5)]
    # the last day exactly four weeks ago isn't long enough to have stopped
    edge = sources(spark, [(1, 1, lesson(3), noon("2024-03-27")), (2, 1, lesson(3), noon("2024-03-26"))], users=[user(1), user(2)])
    assert sorted(r.stopped for r in track_times(edge, PARAMS, 4).collect()) == [False, True]
