"""Small source tables built row by row for hand-worked cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from branchlens.sources.schemas import SOURCE_SCHEMAS
from branchlens.sources.tables import SourceTables


def noon(day: str) -> int:
    """Epoch seconds of 12:00 UTC on an ISO day."""
    d = dt.date.fromisoformat(day)
    return int(dt.datetime(d.year, d.month, d.day, 12, tzinfo=dt.timezone.utc).timestamp())


def make_sources(spark: SparkSession, **rows) -> SourceTables:
    """Source tables from lists of tuples in declared column order; tables
    not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema)
              for name, schema in SOURCE_SCHEMAS.items()}
    return SourceTables(frames)


# A school of one branch with two tracks (made up for the tests).
BRANCH = [(10, "Harbor", 2, 1)]
BRANCH_TYPES = [(2, "city"), (7, "offline_group")]
TRACK_NAMES = [(1, "Python"), (2, "Web"), (3, "Data")]
TRACKS = [(1, 1, 1, 1), (2, 2, 1, 1), (3, 3, 1, 1), (14, 1, 1, 1)]
LESSONS = [(100 + n, n) for n in range(1, 41)]
ROLES = [(5, "student"), (4, "teacher")]


def lesson(n: int) -> int:
    return 100 + n
