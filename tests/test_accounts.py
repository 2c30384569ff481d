"""People with several accounts: hand-worked forms, and many made-up names on one birth date."""

from __future__ import annotations

import datetime as dt
import random

from branchlens.operators.accounts import duplicate_accounts, weekly_people
from branchlens.operators.activity import build_activity
from branchlens.params import ReportParams
from builders import BRANCH, BRANCH_TYPES, LESSONS, TRACK_NAMES, TRACKS, lesson, make_sources, noon

PARAMS = ReportParams(as_of=dt.date(2026, 6, 24))
DAY, OTHER = dt.date(2001, 5, 20), dt.date(2002, 5, 20)


def people(spark, forms, users=None):
    """The accounts found together, as sets, from (user, name, birth date)."""
    users = users or sorted({u for u, _, _ in forms if u is not None})
    src = make_sources(spark, registrations=[(i, *form) for i, form in enumerate(forms)], users_new=[(u, "A", "B", "c", 0, 10) for u in users])
    groups: dict[int, set[int]] = {}
    rows = duplicate_accounts(src).collect()
    for r in rows:
        groups.setdefault(r["person_id"], set()).add(r["user_id"])
    assert all(r["accounts"] == len(groups[r["person_id"]]) and r["person_id"] == min(groups[r["person_id"]]) for r in rows)
    return sorted(map(sorted, groups.values()))


def test_spelling_order_and_spaces_do_not_matter(spark):
    forms = [(5, "Dana Levinson", DAY), (3, " LEVINSON  dana\t", DAY), (9, "Dana Levinsonn", DAY), (7, "Dana Levinson", OTHER), (8, "Noa Levinson", DAY),
             (8, "Noa Levinson", DAY)]
    assert people(spark, forms) == [[3, 5, 9]]
    assert people(spark, forms * 2) == [[3, 5, 9]]


def test_accounts_are_linked_through_others(spark):
    """Account 2 signed up under both names."""
    forms = [(1, "Dana Levinson", DAY), (2, "Dana Levinson", DAY), (2, "Dana Mizrahi", OTHER), (3, "Dana Mizrahi", OTHER)]
    assert people(spark, forms) == [[1, 2, 3]]


def test_forms_without_a_person_match_nothing(spark):
    forms = [(1, "Dana", None), (2, "Dana", None), (3, None, DAY), (4, None, DAY), (5, "Dana", dt.date(1970, 1, 1)), (6, "Dana", dt.date(1970, 1, 1)),
             (7, "D L", DAY), (8, "D L", DAY), (9, "", DAY), (10, "", DAY), (None, "Noa", DAY), (11, "Noa", DAY), (12, "Noa", DAY)]
    assert people(spark, forms, users=range(1, 12)) == []
    assert people(spark, [], users=[1]) == []


def test_many_names_on_one_birth_date(spark):
    rng = random.Random(8)
    names = ["".join(rng.choice(["ra", "ve", "lo", "mi", "sh", "דנ", "n"]) for _ in range(rng.randint(2, 6))) for _ in range(300)]

    def pairs(name):
        return {name[i:i + 2] for i in range(len(name) - 1)}

    group = list(range(300))
    for _ in range(30):
        for a in range(300):
            for b in range(300):
                if len(pairs(names[a]) & pairs(names[b])) * 10 >= 6 * len(pairs(names[a]) | pairs(names[b])):
                    group[a] = min(group[a], group[b])
    expected = [[i for i in range(300) if group[i] == g] for g in sorted(set(group))]
    assert people(spark, [(i, name, DAY) for i, name in enumerate(names)]) == [e for e in expected if len(e) > 1]


def test_weekly_totals_count_a_person_once(spark):
    visits = [(1, 1, lesson(3), noon("2026-06-15")), (2, 2, lesson(3), noon("2026-06-16")), (3, 1, lesson(3), noon("2026-06-16"))]
    src = make_sources(spark, lessons_followup=visits, users_new=[(u, "A", "B", "c", 0, 10) for u in (1, 2, 3)], lessons_mapping=LESSONS,
                       branch=BRANCH, branch_types=BRANCH_TYPES, tracks=TRACKS, track_name=TRACK_NAMES,
                       registrations=[(1, 1, "Dana Levinson", DAY), (2, 2, "Levinson Dana", DAY), (3, 3, "Noa Levinson", DAY)])
    weeks = weekly_people(build_activity(src, PARAMS, with_roles=False), duplicate_accounts(src), PARAMS).collect()
    assert len(weeks) == 15 and all(r["is_total"] for r in weeks)
    assert {str(r["week_start"]): r["active_users"] for r in weeks if r["active_users"]} == {"2026-06-14": 2}
