"""Run parameters and the fixed business rules of the weekly branch report.

Everything a run depends on is passed in explicitly: the run date, the time
zone in which visits are turned into days, and the window length.  Nothing
reads the system clock, so a run can be repeated or backfilled exactly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Track categories, track types and branch types whose visits never count,
# and the one track id that is always left out.
EXCLUDED_TRACK_CATEGORIES: tuple[int, ...] = (0, 8)
EXCLUDED_TRACK_TYPES: tuple[int, ...] = (0, 3)
EXCLUDED_BRANCH_TYPES: tuple[int, ...] = (1, 9)
EXCLUDED_TRACK_IDS: tuple[int, ...] = (14,)

# Role ids (trial student, suspended and a role with no definition) that are
# demoted to 0, so that they lose to any other role a user holds.
DEMOTED_ROLE_IDS: tuple[int, ...] = (24, 25, 28)

# Branch types of the mailing directory that receive no report
# (online-only, offline groups and pilot sites).
DIRECTORY_EXCLUDED_TYPES: tuple[int, ...] = (1, 7, 9)

# Series names shown in the summary and in the chart.
TOTAL_SERIES = "Total participants+staff"
TREND_SERIES = "Trendline (Total P+S)"

# Default mail subject prefix ("Weekly report for branch managers "); the
# branch name or id follows it.
DEFAULT_TITLE = 'דו"ח שבועי למנהלות סניף '

# Role short names treated as staff when no list is given.
DEFAULT_STAFF_ROLES: tuple[str, ...] = ("teacher", "lead_teacher", "mentor", "branch_manager")

# The weekly run used when no date is given: a Wednesday inside the visit data.
DEFAULT_AS_OF = dt.date(2026, 6, 24)


@dataclass(frozen=True)
class ReportParams:
    """Parameters of one weekly report run.

    as_of        last day of the reporting range (the run date)
    tz           IANA zone in which epoch seconds become calendar days
    n_weeks      the range starts 7 * n_weeks days before as_of
    sunday_trim  weeks hidden from the progress grid on a Sunday run
    staff_roles  role short names that make a user staff
    title        mail subject prefix
    recipient    one address that replaces every branch's own, if given
    """

    as_of: dt.date = DEFAULT_AS_OF
    tz: str = "UTC"
    n_weeks: int = 15
    sunday_trim: int = 2
    staff_roles: tuple[str, ...] = DEFAULT_STAFF_ROLES
    title: str = DEFAULT_TITLE
    recipient: str | None = None
    excluded_track_categories: tuple[int, ...] = field(default=EXCLUDED_TRACK_CATEGORIES)
    excluded_track_types: tuple[int, ...] = field(default=EXCLUDED_TRACK_TYPES)
    excluded_branch_types: tuple[int, ...] = field(default=EXCLUDED_BRANCH_TYPES)
    excluded_track_ids: tuple[int, ...] = field(default=EXCLUDED_TRACK_IDS)
    demoted_role_ids: tuple[int, ...] = field(default=DEMOTED_ROLE_IDS)
    directory_excluded_types: tuple[int, ...] = field(default=DIRECTORY_EXCLUDED_TYPES)

    def __post_init__(self) -> None:
        if isinstance(self.as_of, dt.datetime):
            object.__setattr__(self, "as_of", self.as_of.date())
        elif isinstance(self.as_of, str):
            object.__setattr__(self, "as_of", dt.date.fromisoformat(self.as_of))
        if self.n_weeks < 1:
            raise ValueError("n_weeks must be at least 1")
        if self.sunday_trim < 0:
            raise ValueError("sunday_trim must not be negative")
        object.__setattr__(self, "staff_roles", tuple(self.staff_roles))

    @property
    def range_start(self) -> dt.date:
        """First day of the reporting range: as_of minus 7 * n_weeks days."""
        return self.as_of - dt.timedelta(days=7 * self.n_weeks)

    @property
    def is_sunday_run(self) -> bool:
        return self.as_of.isoweekday() == 7

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)
