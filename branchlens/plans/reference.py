"""Reference SQL of the report queries, for checking the Spark jobs.

Each ``sql/<query>.sql`` file states, in plain SQL over the source tables
(DuckDB dialect), what the query of the same name returns.  It is written
for clarity, not speed: correlated subqueries and whole-table scans are
fine there.  ``${name}`` placeholders are filled from the run parameters;
``${activity}`` expands to the activity query in parentheses.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from branchlens.functions.dates import epoch_bounds
from branchlens.operators.weeks import report_weeks, shown_weeks
from branchlens.params import TOTAL_SERIES, TREND_SERIES, ReportParams

SQL_DIR = Path(__file__).parent / "sql"


def _date_list(days) -> str:
    if not days:
        return "CAST([] AS DATE[])"
    return "[" + ", ".join(f"DATE '{d.isoformat()}'" for d in days) + "]"


def _text_list(items) -> str:
    if not items:
        return "CAST([] AS VARCHAR[])"
    return "[" + ", ".join("'" + s.replace("'", "''") + "'" for s in items) + "]"


_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def title_case_sql(column: str) -> str:
    """Title case in SQL: each run of cased letters gets an upper-case first
    letter and lower-case rest; other characters stay."""
    runs = f"regexp_extract_all({column}, '([{_CASED}]+|[^{_CASED}]+)', 1)"
    fix = f"lambda r: CASE WHEN regexp_matches(r, '^[{_CASED}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END"
    return f"array_to_string(list_transform({runs}, {fix}), '')"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def substitutions(params: ReportParams, **extra) -> dict[str, str]:
    weeks = report_weeks(params)
    subs = {
        "as_of": params.as_of.isoformat(),
        "range_start": params.range_start.isoformat(),
        "tz": params.tz,
        "n_weeks": str(params.n_weeks),
        "weeks": _date_list(weeks),
        "first_week": weeks[0].isoformat() if weeks else params.as_of.isoformat(),
        "shown_weeks": _date_list(shown_weeks(params)),
        "total_series": TOTAL_SERIES,
        "trend_series": TREND_SERIES,
        "staff_roles": _text_list(params.staff_roles),
        "title": params.title.replace("'", "''"),
        "recipient_sql": ("'" + params.recipient.replace("'", "''") + "'") if params.recipient
                         else "d.branch_email",
        "k": "3",
        "branch_id": "1",
        "moment": str(epoch_bounds(params.range_start, params.as_of, params.tz)[0]),
        "test_recipient": "reports-test@example.org",
    }
    for column in ("firstname_eng", "lastname_eng", "first_name", "last_name"):
        subs[f"title_{column}"] = title_case_sql(column)
    subs.update({k: str(v) for k, v in extra.items()})
    return subs


def reference_sql(name: str, params: ReportParams | None = None, **extra) -> str:
    """The reference SQL of query ``name`` with its parameters filled in."""
    p = params or ReportParams()
    subs = substitutions(p, **extra)
    activity = Template((SQL_DIR / "activity_extract.sql").read_text()).substitute(subs)
    subs["activity"] = "(\n" + activity + "\n)"
    summary = Template((SQL_DIR / "branch_summary.sql").read_text()).substitute(subs)
    subs["summary"] = "(\n" + summary + "\n)"
    visits = Template((SQL_DIR / "counted_visits.sql").read_text()).substitute(subs)
    subs["counted_visits"] = "(\n" + visits + "\n)"
    subs["versions"] = "(\n" + (SQL_DIR / "learner_versions.sql").read_text() + "\n)"
    return Template((SQL_DIR / f"{name}.sql").read_text()).substitute(subs)


def summary_history_sql(run_dates, params: ReportParams | None = None) -> str:
    """The branch summary of each run date, stacked with a run_date column."""
    p = params or ReportParams()
    parts = [f"SELECT DATE '{r.isoformat()}' AS run_date, s.* FROM (\n"
             + reference_sql("branch_summary", p.with_(as_of=r)) + "\n) s" for r in run_dates]
    return "\nUNION ALL\n".join(parts)


def archive_sql(run_dates, params: ReportParams | None = None) -> str:
    """The summary archive after full runs on ``run_dates``."""
    return ("SELECT run_date, branch_id, is_total, series, week_start, active_users FROM (\n"
            + summary_history_sql(run_dates, params) + "\n)")
