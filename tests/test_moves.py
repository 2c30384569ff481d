"""Days under the branch of that day, on hand-worked moves."""

from __future__ import annotations

import datetime as dt

from branchlens.operators.moves import historical_activity
from branchlens.operators.summary import branch_summary
from branchlens.operators.activity import build_activity
from branchlens.params import ReportParams
from builders import BRANCH_TYPES, LESSONS, TRACK_NAMES, TRACKS, lesson, make_sources, noon

PARAMS = ReportParams(as_of=dt.date(2026, 6, 24))
DAYS = ["2026-06-01", "2026-06-03", "2026-06-05", "2026-06-09"]


def school(spark, moves):
    return make_sources(
        spark, lessons_followup=[(1, 1, lesson(3), noon(d)) for d in DAYS], users_new=[(1, "A", "B", "c", 0, 10)],
        lessons_mapping=LESSONS, branch=[(10, "Harbor", 2, 1), (20, "Hill", 2, 1), (30, "Online", 1, 1)], branch_types=[*BRANCH_TYPES, (1, "online")],
        tracks=TRACKS, track_name=TRACK_NAMES, branch_moves=moves)


def branches(spark, moves):
    return {r["lesson_date"].isoformat(): r["branch_id"] for r in historical_activity(school(spark, moves), PARAMS).collect()}


def test_day_of_a_move_belongs_to_the_next_branch(spark):
    moves = [(1, 1, 20, noon("2026-06-03")), (2, 1, None, noon("2026-06-05")), (3, 1, 30, noon("2026-06-05") + 1), (4, 1, 20, noon("2026-07-05")),
             (5, None, 20, noon("2026-06-05")), (6, 1, 20, None)]
    assert branches(spark, moves) == {DAYS[0]: 20, DAYS[2]: 20, DAYS[3]: 20}  # no branch on the second day
    assert branches(spark, moves + [(7, *moves[1][1:]), (8, *moves[0][1:])]) == branches(spark, moves)


def test_without_moves_equals_the_branch_summary(spark):
    src = school(spark, [])
    rows = lambda activity: sorted(map(tuple, branch_summary(activity, PARAMS).collect()))
    assert rows(historical_activity(src, PARAMS)) == rows(build_activity(src, PARAMS)) != []
