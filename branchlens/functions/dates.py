"""Date and week expressions.

Visits and registrations are epoch seconds (UTC instants).  A calendar day is
always taken in an explicit IANA zone, so results do not depend on the
session time zone.  Weeks run Sunday to Saturday.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "UCT", "Etc/UCT", "Zulu", "Etc/Zulu"}
_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Display formats: week bounds, join month, period bounds and archive date.
WEEK_LABEL_FORMAT = "dd/MM/yyyy"
JOINED_MONTH_FORMAT = "MMM yy"
PERIOD_FORMAT = "dd.MM.yyyy"
ARCHIVE_DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_date(epoch: Column | str, tz: str) -> Column:
    """Calendar day of an epoch-seconds instant in zone ``tz``."""
    secs = _col(epoch)
    if tz in _UTC_NAMES:
        return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    utc_wall = F.timestamp_add("SECOND", secs, F.expr(_NTZ_EPOCH))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))


def day_start_epoch(day: dt.date, tz: str) -> int:
    """Epoch seconds of the first instant of ``day`` in zone ``tz``."""
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).timestamp())


def epoch_bounds(first_day: dt.date, last_day: dt.date, tz: str, slack_days: int = 1) -> tuple[int, int]:
    """A half-open epoch range that contains every instant whose day in
    ``tz`` lies in [first_day, last_day], widened by ``slack_days`` on both
    sides.  It lets the range reach the Parquet scan as a pushed filter on
    the stored column; the exact day test is applied on top of it."""
    lo = day_start_epoch(first_day - dt.timedelta(days=slack_days), tz)
    hi = day_start_epoch(last_day + dt.timedelta(days=1 + slack_days), tz)
    return lo, hi


def week_start_of(day: Column | str) -> Column:
    """The Sunday on or before ``day``."""
    d = _col(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_label(week_start: Column | str) -> Column:
    """``dd/MM/yyyy-dd/MM/yyyy``: the week's Sunday and Saturday."""
    ws = _col(week_start)
    return F.concat(F.date_format(ws, WEEK_LABEL_FORMAT), F.lit("-"),
                    F.date_format(F.date_add(ws, 6), WEEK_LABEL_FORMAT))


def week_label_text(week_start: dt.date) -> str:
    """The label of a week as text, for column names of exported grids."""
    saturday = week_start + dt.timedelta(days=6)
    return f"{week_start:%d/%m/%Y}-{saturday:%d/%m/%Y}"


def joined_month(day: Column | str) -> Column:
    """Month of a date as ``MMM yy`` with English abbreviations, e.g. ``Aug 20``."""
    return F.date_format(_col(day), JOINED_MONTH_FORMAT)


def normalize_bound(value, *, is_end: bool) -> dt.date:
    """A calendar bound given as a date, a datetime (cut to its day), a year
    (1 January, or 31 December for an end bound) or a list (its first item)."""
    if isinstance(value, (list, tuple)):
        value = value[0]
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    year = int(value)
    return dt.date(year, 12, 31) if is_end else dt.date(year, 1, 1)


def sundays_between(start, end) -> list[dt.date]:
    """Every Sunday from ``start`` through ``end``, both included."""
    first = normalize_bound(start, is_end=False)
    last = normalize_bound(end, is_end=True)
    sunday = first + dt.timedelta(days=(6 - first.weekday()) % 7)
    out = []
    while sunday <= last:
        out.append(sunday)
        sunday += dt.timedelta(days=7)
    return out


def format_period(as_of: dt.date, range_start: dt.date) -> str:
    """The mail period: the run date first, then the range start."""
    return f"{as_of:%d.%m.%Y} - {range_start:%d.%m.%Y}"
