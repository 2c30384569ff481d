"""The risk of stopping: its back-test on stored tables, and its laws on small ones."""

from __future__ import annotations

import datetime as dt

from branchlens.operators.dropout import dropout_risk
from branchlens.params import ReportParams
from branchlens.plans import jobs
from builders import BRANCH, BRANCH_TYPES, LESSONS, TRACK_NAMES, TRACKS, lesson, make_sources

PARAMS = ReportParams(as_of=dt.date(2026, 6, 24))
BACK = dt.date(2026, 5, 27)


def test_back_test_tells_who_stops(spark, sf01):
    found = jobs.dropout_risk(spark, sf01).toPandas()
    assert not found.duplicated(["scored_on", "user_id"]).any() and found["risk"].between(0, 1).all()
    assert found[found["scored_on"] == PARAMS.as_of]["stopped"].isna().all()
    back = found[found["scored_on"] == BACK]
    stopped = back["stopped"].astype(bool)
    assert len(back) >= 200
    left, stayed = back["risk"][stopped].to_numpy(), back["risk"][~stopped].to_numpy()
    higher = (left[:, None] > stayed).mean() + (left[:, None] == stayed).mean() / 2
    assert higher >= 0.7
    assert ((back["risk"] - stopped) ** 2).mean() < stopped.mean() * (1 - stopped.mean())


def _risks(spark, days_ago):
    """Scores of learners who were active so many days before the run date."""
    last = dt.datetime(2026, 6, 24, 12, tzinfo=dt.timezone.utc).timestamp()
    visits = [(user, 1, lesson(3), int(last) - 86_400 * n) for user, days in days_ago.items() for n in days]
    src = make_sources(spark, lessons_followup=visits, users_new=[(u, "A", "B", "c", 0, 10) for u in days_ago], lessons_mapping=LESSONS,
                       branch=BRANCH, branch_types=BRANCH_TYPES, tracks=TRACKS, track_name=TRACK_NAMES)
    return {(r["scored_on"], r["user_id"]): (r["risk"], r["stopped"]) for r in dropout_risk(src, PARAMS).collect()}


def test_windows_and_later_visits(spark):
    before = {1: [28], 2: [27, 55], 3: [56], 4: [0, -1], 5: [30, 60, 90]}
    found = _risks(spark, before)
    assert {k: stopped for k, (_, stopped) in found.items()} == {
        (BACK, 1): True, (BACK, 2): False, (BACK, 5): True, (PARAMS.as_of, 2): None, (PARAMS.as_of, 4): None}
    more = _risks(spark, before | {1: [28, 3], 5: [30, 60, 90, 1]})
    assert all(more[BACK, user][0] == found[BACK, user][0] for user in (1, 2, 5))
    assert more[BACK, 1][1] is False
    assert _risks(spark, {1: [400]}) == {}
