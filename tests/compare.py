"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if isinstance(value, (np.floating,)):
        return _norm(float(value), digits)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        return value.date() if value == value.normalize() else value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    if value is pd.NA or value is pd.NaT:
        return None
    return value


def rows_of(records, digits: int) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, duck_con, sql: str, digits: int = 6) -> None:
    """Same column names and the same multiset of rows."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    rel = duck_con.sql(sql)
    want_cols = list(rel.columns)
    want_rows = rel.fetchall()
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = rows_of(got_rows, digits)
    want = rows_of(want_rows, digits)
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
