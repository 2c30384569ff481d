"""Where the test tables are, and DuckDB views of them."""

from __future__ import annotations

import os

import duckdb
import pytest

from branchlens.sources.schemas import ALL_SOURCES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding the test tables", returncode=2)
    return root


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A connection with a view of every source table stored in the folder."""
    con = duckdb.connect()
    for table in (*ALL_SOURCES, "lesson_tracks", "branch_moves", "registrations", "profile_changes"):
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con
