"""The worked example: one branch, three learners, a Wednesday run."""

from __future__ import annotations

import datetime as dt

import pytest

from branchlens.operators.activity import build_activity
from branchlens.operators.summary import branch_summary
from branchlens.params import TOTAL_SERIES, ReportParams
from builders import (BRANCH, BRANCH_TYPES, LESSONS, ROLES, TRACK_NAMES, TRACKS, lesson,
                      make_sources, noon)

PARAMS = ReportParams(as_of=dt.date(2024, 4, 24), staff_roles=("teacher",))

# user, track, lesson, day
VISITS = [
    (1, 1, 9, "2024-01-09"),   # one day before the range
    (1, 1, 1, "2024-01-10"),   # first day of the range, a lead-in day
    (1, 1, 2, "2024-01-14"),   # loses to the next row
    (1, 2, 5, "2024-01-14"),   # Sunday of week 0
    (1, 1, 3, "2024-01-20"),   # Saturday of week 0
    (2, 1, 4, "2024-01-21"),   # wins the tie by track name
    (2, 2, 4, "2024-01-21"),   # loses the tie
    (3, 2, 7, "2024-04-24"),   # last day of the range, week 14
]

# made-up learners
USERS = [
    (1, "dana", "o'neil", "dana@example.org", noon("2023-08-01"), 10),
    (2, "MARY ann", "ben-levi", "mary@example.org", noon("2023-09-15"), 10),
    (3, "Noa", "Levi", None, noon("2023-10-01"), 10),
]


@pytest.fixture(scope="module")
def src(spark):
    return make_sources(
        spark, branch=BRANCH, branch_types=BRANCH_TYPES, track_name=TRACK_NAMES, tracks=TRACKS,
        lessons_mapping=LESSONS, mdl_role=ROLES, users_new=USERS,
        mdl_role_assignments=[(2, 4, 0), (1, 5, 0)],
        lessons_followup=[(u, t, lesson(n), noon(d)) for u, t, n, d in VISITS])


@pytest.fixture(scope="module")
def activity(src):
    return build_activity(src, PARAMS).cache()


def test_activity_rows(activity):
    got = {(r.user_id, r.lesson_date.isoformat(), r.track, r.lesson_no) for r in activity.collect()}
    assert got == {(1, "2024-01-10", "Python", 1), (1, "2024-01-14", "Web", 5),
                   (1, "2024-01-20", "Python", 3), (2, "2024-01-21", "Python", 4),
                   (3, "2024-04-24", "Web", 7)}


def test_summary(activity):
    rows = branch_summary(activity, PARAMS).collect()
    weeks = sorted({r.week_start for r in rows})
    assert len(weeks) == 15 and weeks[0] == dt.date(2024, 1, 14) and weeks[-1] == dt.date(2024, 4, 21)
    series = {}
    for r in rows:
        series.setdefault(r.series, [0] * 15)[weeks.index(r.week_start)] = r.active_users
    assert series[TOTAL_SERIES] == [1, 1] + [0] * 12 + [1]
    assert series["Python"] == [1, 1] + [0] * 13
    assert series["Web"] == [1, 0] + [0] * 12 + [1]
    assert {r.week_label for r in rows if r.week_start == weeks[0]} == {"14/01/2024-20/01/2024"}
