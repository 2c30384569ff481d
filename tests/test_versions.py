"""Past details of learners on hand-worked changes, and what differs between two snapshots."""

from __future__ import annotations

import os

from branchlens.operators.changes import table_changes

USERS = [(1, "Dana", "Levi", None, 5, 10), (2, "Noa", "Katz", "n@example.org", 6, 20)]
# made-up changes: a name that was missing, an e-mail removed, two moves in one second, one change that changed nothing
CHANGES = [(1, 1, "firstname_eng", None, 100), (2, 1, "email", "old@example.org", 200), (3, 1, "email", "unseen@example.org", 200),
           (4, 1, "phone", "5", 150), (5, 1, "lastname_eng", "Levi", 160), (6, None, "email", "x", 100), (7, 99, "email", "x", 100), (8, 1, "email", "x", None)]
MOVES = [(2, 1, 31, 100), (1, 1, 30, 100)]


def test_added_changed_and_removed_rows(spark):
    schema = "a int, b string, id int, part string"
    old = spark.createDataFrame([(1, "x", 1, "p"), (None, None, 2, "p"), (3, "x", 3, "p"), (4, None, 4, "p")], schema)
    new = spark.createDataFrame([(1, "x", 1, "p"), (None, None, 2, "p"), (5, None, 3, "p"), (4, None, 4, "q")], schema)
    assert sorted(map(tuple, table_changes(old, new, ["id", "part"]).collect())) == [
        (3, "p", "changed", ["a", "b"]), (4, "p", "removed", None), (4, "q", "added", None)]
    assert table_changes(old, old, ["id", "part"]).count() == 0
