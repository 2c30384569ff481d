"""Streaming activity: batches, a restart from the checkpoint, repeats."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from branchlens.params import ReportParams
from branchlens.plans.reference import reference_sql
from branchlens.sources.tables import load_sources
from branchlens.streaming.activity_stream import STATIC_TABLES, run_daily_activity, run_weekly_active
from branchlens.streaming.session_stream import run_study_sessions
from compare import assert_same_rows
from tables import duck_views


def _parts(spark, sf001, folder):
    """The stored visits in three files by stored order, the last one also
    repeating some rows of the first."""
    raw = spark.read.parquet(os.path.join(sf001, "lessons_followup.parquet")).select(
        "*", F.col("_metadata.row_index").alias("_row"))
    n = raw.count()
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = []
    for i in range(3):
        part = raw.where((F.col("_row") >= cuts[i]) & (F.col("_row") < cuts[i + 1]))
        if i == 2:
            part = part.unionByName(raw.where(F.col("_row") < 500))
        path = os.path.join(folder, f"part{i}")
        part.drop("_row").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _stage(parts, upto, inbox):
    """Moves finished files into the stream's input folder, as an upstream
    writer publishes them."""
    for path in parts[:upto]:
        for name in os.listdir(path):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(inbox, f"{os.path.basename(path)}-{name}")):
                with open(os.path.join(path, name), "rb") as src, \
                        open(os.path.join(inbox, f"{os.path.basename(path)}-{name}"), "wb") as dst:
                    dst.write(src.read())


def test_weekly_and_daily_survive_a_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    parts = _parts(spark, sf001, os.path.join(scratch, "parts"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    src = load_sources(spark, sf001, STATIC_TABLES)
    params = ReportParams()
    weekly_out, daily_out = os.path.join(scratch, "weekly"), os.path.join(scratch, "daily")

    _stage(parts, 2, inbox)
    run_weekly_active(spark, inbox, src, params, weekly_out, max_files_per_trigger=1)
    run_daily_activity(spark, inbox, src, params, daily_out, max_files_per_trigger=1)
    _stage(parts, 3, inbox)
    weekly = run_weekly_active(spark, inbox, src, params, weekly_out, max_files_per_trigger=1)
    daily = run_daily_activity(spark, inbox, src, params, daily_out, max_files_per_trigger=1)

    batches = {int(p.split("=")[1]) for p in os.listdir(os.path.join(weekly_out, "log")) if "=" in p}
    assert len(batches) == 3
    duck = duck_views(sf001)
    assert_same_rows(weekly, duck, reference_sql("streaming_weekly_active", params))
    assert_same_rows(daily, duck, reference_sql("streaming_daily_activity", params))


def _write_visit_files(spark, folder, batches):
    from branchlens.sources.schemas import SOURCE_SCHEMAS
    parts = []
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part{i}")
        spark.createDataFrame(rows, SOURCE_SCHEMAS["lessons_followup"]).coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def test_days_keep_their_track_when_a_track_is_added(spark):
    from builders import BRANCH, BRANCH_TYPES, LESSONS, TRACK_NAMES, TRACKS, lesson, make_sources, noon
    fixed = dict(branch=BRANCH, branch_types=BRANCH_TYPES, lessons_mapping=LESSONS,
                 users_new=[(u, "ann", "lee", "x@example.org", noon("2023-01-01"), 10) for u in (1, 2)])
    before = make_sources(spark, track_name=TRACK_NAMES, tracks=TRACKS, **fixed)
    after = make_sources(spark, track_name=[*TRACK_NAMES, (4, "Art")], tracks=[*TRACKS, (4, 4, 1, 1)], **fixed)
    scratch = tempfile.mkdtemp(prefix="stream-tracks-")
    parts = _write_visit_files(spark, os.path.join(scratch, "parts"), [
        [(1, 2, lesson(5), noon("2024-04-10")), (2, 1, lesson(5), noon("2024-04-10"))],
        [(1, 4, lesson(4), noon("2024-04-10")), (2, 4, lesson(5), noon("2024-04-10"))]])
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    params = ReportParams(as_of="2024-04-24")
    _stage(parts, 1, inbox)
    run_daily_activity(spark, inbox, before, params, os.path.join(scratch, "d"))
    _stage(parts, 2, inbox)
    daily = run_daily_activity(spark, inbox, after, params, os.path.join(scratch, "d"))
    assert sorted((r.user_id, r.track, r.lesson_no) for r in daily.collect()) == [(1, "Web", 5), (2, "Art", 5)]


def test_a_day_keeps_its_lesson_when_the_learner_moves(spark):
    from builders import BRANCH, BRANCH_TYPES, LESSONS, TRACK_NAMES, TRACKS, lesson, make_sources, noon
    branches = [BRANCH[0], (11, *BRANCH[0][1:])]
    src = [make_sources(spark, branch=branches, branch_types=BRANCH_TYPES, lessons_mapping=LESSONS, track_name=TRACK_NAMES, tracks=TRACKS,
                        users_new=[(1, "ann", "lee", "x@example.org", 0, at)]) for at in (BRANCH[0][0], 11)]
    scratch = tempfile.mkdtemp(prefix="stream-moves-")
    parts = _write_visit_files(spark, os.path.join(scratch, "parts"), [[(1, 1, lesson(n), noon("2024-04-10"))] for n in (5, 4)])
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for upto in (1, 2):
        _stage(parts, upto, inbox)
        daily = run_daily_activity(spark, inbox, src[upto - 1], ReportParams(), os.path.join(scratch, "d"))
    assert [(r.lesson_no, r.branch_id) for r in daily.collect()] == [(5, 11)]


def test_visits_are_reduced_before_they_meet_the_users(spark, capsys):
    from builders import BRANCH, BRANCH_TYPES, LESSONS, TRACK_NAMES, TRACKS, lesson, make_sources, noon
    from branchlens.sources.schemas import SOURCE_SCHEMAS
    from branchlens.streaming import activity_stream
    src = make_sources(spark, branch=BRANCH, branch_types=BRANCH_TYPES, lessons_mapping=LESSONS, track_name=TRACK_NAMES, tracks=TRACKS,
                       users_new=[(1, "ann", "lee", "x@example.org", 0, 10)])
    visits = spark.createDataFrame([(1, 1, lesson(5), noon("2024-04-10") + i) for i in range(500)], SOURCE_SCHEMAS["lessons_followup"])
    for reduced in (activity_stream.daily_best_visits, activity_stream.weekly_learners):
        rows = reduced(visits, src, ReportParams())
        assert rows.count() == 1
        capsys.readouterr()
        rows.explain()
        lines = capsys.readouterr().out.splitlines()
        users = next(i for i, line in enumerate(lines) if "Join [user_id" in line)
        assert any("HashAggregate(keys=[user_id" in line for line in lines[users:])


def test_late_visits_join_sessions(spark):
    from builders import BRANCH, BRANCH_TYPES, LESSONS, TRACK_NAMES, TRACKS, lesson, make_sources, noon
    src = make_sources(spark, branch=BRANCH, branch_types=BRANCH_TYPES, lessons_mapping=LESSONS, track_name=TRACK_NAMES, tracks=TRACKS,
                       users_new=[(u, "ann", "lee", "x@example.org", 0, 10) for u in (1, 2)])
    t, midnight = noon("2024-04-10"), noon("2024-04-10") + 43_200
    visits = lambda user, *times: [(user, 1, lesson(5), at) for at in times]
    scratch = tempfile.mkdtemp(prefix="stream-sessions-")
    parts = _write_visit_files(spark, os.path.join(scratch, "parts"), [
        visits(1, t, t + 3000, t + 3000, midnight - 60) + visits(2, t),
        visits(1, t + 1500, midnight + 1700),  # between two sessions, and over midnight
        visits(2, t - 1801, t) + visits(1, t + 1500)])
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    found = []
    for upto in (1, 2, 3):
        _stage(parts, upto, inbox)
        sessions = run_study_sessions(spark, inbox, src, ReportParams(), os.path.join(scratch, "out"))
        found.append(sorted((r.user_id, r.started_at - t, r.ended_at - t) for r in sessions.collect()))
    last = (1, 43_140, 43_140)
    assert found[0] == [(1, 0, 0), (1, 3000, 3000), last, (2, 0, 0)]
    assert found[1] == [(1, 0, 3000), (1, 43_140, 44_900), (2, 0, 0)]
    assert found[2] == [(1, 0, 3000), (1, 43_140, 44_900), (2, -1801, -1801), (2, 0, 0)]


def test_a_batch_keeps_one_stretch_however_many_visits(spark, capsys):
    from builders import BRANCH, BRANCH_TYPES, LESSONS, TRACK_NAMES, TRACKS, lesson, make_sources, noon
    from branchlens.sources.schemas import SOURCE_SCHEMAS
    from branchlens.streaming.session_stream import session_stretches
    src = make_sources(spark, branch=BRANCH, branch_types=BRANCH_TYPES, lessons_mapping=LESSONS, track_name=TRACK_NAMES, tracks=TRACKS, users_new=[])
    start = noon("2024-04-10") // 1801 * 1801
    visits = spark.createDataFrame([(1, 1, lesson(5), start + i % 1801) for i in range(4000)] + [(1, 1, lesson(5), start + 1801)],
                                   SOURCE_SCHEMAS["lessons_followup"])
    stretches = session_stretches(visits, src, ReportParams(), 1800)
    assert sorted(map(tuple, stretches.collect())) == [(1, start, start + 1800), (1, start + 1801, start + 1801)]
    stretches.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_stored_sessions_in_one_stream(spark, sf001):
    from branchlens.streaming.session_stream import streaming_study_sessions
    assert_same_rows(streaming_study_sessions(spark, sf001), duck_views(sf001), reference_sql("streaming_study_sessions"))


def test_folded_log_gives_the_same_table(spark):
    from pyspark.sql.types import LongType, StructField, StructType
    from branchlens.streaming.changelog import changelog_writer, current_table, fold
    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    log = os.path.join(tempfile.mkdtemp(prefix="changelog-"), "log")
    write, want = changelog_writer(log), {}
    table = lambda: dict(map(tuple, current_table(spark, log, ["k"], schema).collect()))
    fold(spark, log, ["k"], schema, after=1)
    assert table() == {}
    for batch in range(7):
        rows = [(k, 10 * batch + k) for k in range(batch, batch + 3)]
        want |= dict(rows)
        write(spark.createDataFrame(rows, schema), batch)
        fold(spark, log, ["k"], schema, after=3)
        assert table() == want
    assert sorted(os.listdir(f"{log}_base")) == ["2", "5"]
