"""Lesson difficulty against a direct least-squares solution, and its steps against reference SQL."""

from __future__ import annotations

import os

import numpy as np
import pytest

from branchlens.operators.difficulty import lesson_difficulty, lesson_steps
from branchlens.params import ReportParams
from branchlens.plans import jobs
from branchlens.plans.reference import reference_sql
from branchlens.sources.tables import load_sources
from builders import BRANCH, BRANCH_TYPES, LESSONS, TRACK_NAMES, TRACKS, lesson, make_sources, noon
from compare import assert_same_rows
from tables import data_root, duck_views

PARAMS = ReportParams(as_of="2026-06-24")


def slowness(steps) -> dict[int, float]:
    """Ridge regression over one column per learner and lesson; the base is free.  steps: (user, lesson, seconds)."""
    users, lessons = sorted({s[0] for s in steps}), sorted({s[1] for s in steps})
    x = np.zeros((len(steps), 1 + len(users) + len(lessons)))
    for row, (user, number, _) in enumerate(steps):
        x[row, [0, 1 + users.index(user), 1 + len(users) + lessons.index(number)]] = 1
    cost = np.diag(np.r_[0.0, np.ones(x.shape[1] - 1)])
    solved = np.linalg.solve(x.T @ x + cost, x.T @ np.log([s[2] for s in steps]))
    return dict(zip(lessons, np.exp(solved[1 + len(users):])))


def school(spark, visits):
    return make_sources(spark, lessons_followup=visits, users_new=[(u, "A", "B", "c", 0, 10) for u in (1, 2, 3)], lessons_mapping=[*LESSONS, (900, 2)],
                        branch=BRANCH, branch_types=BRANCH_TYPES, tracks=TRACKS, track_name=TRACK_NAMES)


def test_steps_and_slowness(spark):
    t = noon("2026-06-01")
    visits = [(1, 1, lesson(1), t), (1, 1, lesson(1), t + 50), (1, 1, lesson(3), t), (1, 1, lesson(2), t + 100), (1, 1, lesson(3), t + 400),
              (1, 2, lesson(1), t + 10), (1, 2, lesson(9), t + 80),  # the other track has its own step on lesson 1
              (2, 1, 900, t), (2, 1, lesson(3), t + 5000), (2, 1, lesson(1), t + 6000), (3, 1, lesson(1), t + 1), (3, 1, lesson(2), t + 9),
              (99, 1, lesson(1), t), (99, 1, lesson(2), t + 1), (2, 1, lesson(4), noon("2026-06-25"))]
    steps = [(1, lesson(1), 100), (1, lesson(2), 300), (1, lesson(1), 70), (2, 900, 5000), (3, lesson(1), 8)]
    for rows in (visits, visits * 2):
        found = lesson_steps(school(spark, rows), PARAMS).collect()
        assert sorted((r.user_id, r.lesson_id, r.seconds) for r in found) == sorted(steps)
    result = {r.lesson_id: (r.learners, r.slowness) for r in lesson_difficulty(school(spark, visits), PARAMS).collect()}
    assert {k: v[0] for k, v in result.items()} == {lesson(1): 2, lesson(2): 1, 900: 1}
    assert {k: v[1] for k, v in result.items()} == pytest.approx(slowness(steps), rel=1e-8)


def test_no_steps(spark):
    assert lesson_difficulty(school(spark, [(1, 1, lesson(1), noon("2026-06-01"))]), PARAMS).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_tables(spark, scale):
    folder = os.path.join(data_root(), scale)
    con = duck_views(folder)
    assert_same_rows(lesson_steps(load_sources(spark, folder, jobs.VISIT_TABLES), ReportParams()), con, reference_sql("lesson_steps"))
    found = {r.lesson_id: r.slowness for r in jobs.lesson_difficulty(spark, folder).collect()}
    if scale == "sf0.001":
        assert found == pytest.approx(slowness(con.sql(f"SELECT user_id, lesson_id, seconds FROM ({reference_sql('lesson_steps')})").fetchall()), rel=1e-7)
    assert np.log(list(found.values())).sum() == pytest.approx(0, abs=1e-6)
