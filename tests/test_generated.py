"""Generated source tables (nulls, repeats, ties, unknown keys, a hot
account and a hot branch): the Spark jobs against the reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from branchlens.params import ReportParams
from branchlens.plans import jobs
from branchlens.plans.reference import reference_sql
from compare import assert_same_rows
from tables import duck_views

AS_OF = dt.date(2024, 4, 24)
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Fixed dimensions, made up for the tests: branch 3 has an excluded type,
# branch 4 a NULL active flag, branch 5 an unknown type; track 4 has an
# excluded category, track 5 no known name, track 14 is always excluded;
# tracks 1 and 6 share a name; lesson 10 has no number.
DIMENSIONS = {
    "branch": ([(1, "North", 2, 1), (2, "South", 3, 0), (3, "Offline", 9, 1), (4, "Closed", 2, None),
                (5, "Odd", 11, 1)],
               [("id", pa.int64()), ("short_name", pa.string()), ("branch_type", pa.int32()),
                ("active", pa.int32())]),
    "branch_types": ([(2, "city"), (3, "campus"), (9, "pilot")],
                     [("id", pa.int32()), ("branch_type", pa.string())]),
    "tracks": ([(1, 1, 1, 1), (2, 2, 1, 2), (3, 3, 2, 1), (4, 1, 8, 1), (5, 99, 1, 1), (6, 1, 1, 1),
                (14, 2, 1, 1), (7, 3, 1, None)],
               [("track_id_connect", pa.int64()), ("track_name", pa.int64()),
                ("track_category", pa.int32()), ("track_type", pa.int32())]),
    "track_name": ([(1, "Python"), (2, "python "), (3, "Web")],
                   [("id", pa.int64()), ("track_name", pa.string())]),
    "lessons_mapping": ([(i, i % 7 + 1 if i != 10 else None) for i in range(1, 12)],
                        [("lesson_id_connect", pa.int64()), ("serial_number", pa.int32())]),
    "mdl_role": ([(4, "teacher"), (5, "student"), (20, "branch_manager")],
                 [("id", pa.int64()), ("shortname", pa.string())]),
    "branch_directory": ([("1", "North", "n@example.org", 2), ("02", "South", "s@example.org", None),
                          ("x", "Bad", "b@example.org", 2), ("4", "Closed", None, 2)],
                         [("id", pa.string()), ("branch_name", pa.string()), ("branch_email", pa.string()),
                          ("branch_type", pa.int32())]),
}

USER_SCHEMA = [("userid_connect", pa.int64()), ("firstname_eng", pa.string()), ("lastname_eng", pa.string()),
               ("email", pa.string()), ("date_joined_lms", pa.int64()), ("branch_id", pa.int64())]
VISIT_SCHEMA = [("userid_connect", pa.int64()), ("track_id_connect", pa.int64()),
                ("lesson_id_connect", pa.int64()), ("timestamp", pa.int64())]
GRANT_SCHEMA = [("userid", pa.int64()), ("roleid", pa.int64()), ("timemodified", pa.int64())]


def _write(folder, name, rows, schema):
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({n: pa.array(list(c), type=t) for (n, t), c in zip(schema, cols)})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def write_tables(users, visits, grants) -> str:
    folder = tempfile.mkdtemp(prefix="generated-")
    for name, (rows, schema) in DIMENSIONS.items():
        _write(folder, name, rows, schema)
    _write(folder, "users_new", users, USER_SCHEMA)
    _write(folder, "lessons_followup", visits, VISIT_SCHEMA)
    _write(folder, "mdl_role_assignments", grants, GRANT_SCHEMA)
    return folder


names = st.sampled_from(["ann", "o'neil", "MARY ann", None, "ben-levi"])
user_rows = st.lists(st.tuples(st.integers(1, 8), names, names,
                               st.sampled_from(["a@example.org", None, "A__B@example.org "]),
                               st.one_of(st.none(), st.integers(1_600_000_000, 1_700_000_000)),
                               st.sampled_from([1, 2, 3, 4, 5, 777, None])),
                     max_size=8, unique_by=lambda r: r[0])
visit_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 9)),
                                st.one_of(st.none(), st.sampled_from([1, 2, 3, 4, 5, 6, 7, 14, 30])),
                                st.one_of(st.none(), st.integers(1, 12)),
                                st.one_of(st.none(), st.integers(0, 130 * 86400).map(
                                    lambda s: int(START.timestamp()) + s))),
                      max_size=60)
grant_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 9)), st.sampled_from([4, 5, 20, 24, 28]),
                                st.just(0)), max_size=10)

CHECKED = ["activity_extract", "branch_summary", "learner_progress", "visit_quality_audit",
           "delivery_manifest", "weekly_trend"]
JOBS = {"activity_extract": jobs.activity_table, "branch_summary": jobs.branch_summary,
        "learner_progress": jobs.learner_progress, "visit_quality_audit": jobs.visit_quality_audit,
        "delivery_manifest": jobs.delivery_manifest, "weekly_trend": jobs.weekly_trend}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(users=user_rows, visits=visit_rows, grants=grant_rows, tz=st.sampled_from(["UTC", "Asia/Jerusalem"]))
def test_generated_tables_match_reference(spark, users, visits, grants, tz):
    # repeat some visits exactly
    visits = visits + visits[: len(visits) // 4]
    folder = write_tables(users, visits, grants)
    params = ReportParams(as_of=AS_OF, tz=tz)
    duck = duck_views(folder)
    for name in CHECKED:
        assert_same_rows(JOBS[name](spark, folder, params), duck, reference_sql(name, params))


def test_hot_account_and_hot_branch(spark):
    """One account opens a third of all lessons and one branch holds a third
    of the learners; small shuffle partitions and a low skew threshold make
    the planner split them."""
    users = [(u, "ann", "lee", f"u{u}@example.org", 1_650_000_000, 1 if u <= 10 else 2 + u % 2)
             for u in range(1, 31)]
    visits = []
    for day in range(110):
        ts = int(START.timestamp()) + day * 86400 + 3600
        for k in range(10):
            visits.append((1, 1 + k % 3, 1 + (day + k) % 11, ts + k))
        for u in range(2, 31):
            if (u + day) % 3 == 0:
                visits.append((u, 1 + u % 3, 1 + u % 11, ts + u))
    folder = write_tables(users, visits, [(1, 20, 0), (2, 4, 0)])
    params = ReportParams(as_of=AS_OF)
    duck = duck_views(folder)
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
        for name in CHECKED:
            assert_same_rows(JOBS[name](spark, folder, params), duck, reference_sql(name, params))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
