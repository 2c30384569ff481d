"""CSV exports and the dated archive, written to fresh folders."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql.types import LongType, StructType

from branchlens.operators.activity import build_activity
from branchlens.operators.summary import branch_summary
from branchlens.params import ReportParams
from branchlens.plans import history
from branchlens.sinks import exports
from builders import BRANCH_TYPES, LESSONS, ROLES, TRACK_NAMES, TRACKS, lesson, make_sources, noon

PARAMS = ReportParams(as_of=dt.date(2024, 4, 24))
COUNTS = StructType().add("branch_id", LongType()).add("active_users", LongType())


def _src(spark):
    # made-up learners with a quote, a comma and Hebrew in their fields
    users = [(1, 'dana "dee"', "o'neil, jr", "d@example.org", noon("2023-08-01"), 10),
             (2, "נועה", "כהן", "n@example.org", noon("2023-08-01"), 11)]
    return make_sources(spark, branch=[(10, "Harbor", 2, 1), (11, "עמק", 2, 1)], branch_types=BRANCH_TYPES,
                        track_name=TRACK_NAMES + [(4, "פיתון")], tracks=TRACKS + [(4, 4, 1, 1)],
                        lessons_mapping=LESSONS, mdl_role=ROLES, users_new=users,
                        lessons_followup=[(1, 1, lesson(3), noon("2024-02-05")),
                                          (2, 4, lesson(5), noon("2024-02-06"))])


def _files(folder, branch):
    return sorted(glob.glob(os.path.join(folder, f"branch_id={branch}", "*.csv")))


def test_exports_without_visits_are_empty(spark):
    folder = tempfile.mkdtemp(prefix="no-visits-")
    for name, frame in make_sources(spark).frames.items():
        frame.write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert history.archive_runs(spark, folder, PARAMS).count() == 0
    for export in (exports.summary_csv_export, exports.progress_csv_export):
        assert export(spark, folder, PARAMS).collect() == []
