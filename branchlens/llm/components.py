"""A reduction, inside tasks, of the links between items."""

from __future__ import annotations

import numpy as np


class LocalGroups:
    """Reduces the links found by one task to one link per linked item.

    A group of m items that are all close to each other has m * (m - 1) / 2
    links; the task passes on at most m - 1, from each item to the smallest
    id of its group, which connect the same items.
    """

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.group = np.arange(len(ids), dtype=np.int32)

    def link(self, item: int, others: np.ndarray) -> None:
        found = self.group[others]
        own = self.group[item]
        if (found == own).all():
            return
        for old in np.unique(found):
            if old != own:
                self.group[self.group == old] = own

    def link_matrix(self, hits: np.ndarray, row_offset: int, columns: np.ndarray) -> None:
        """Links item ``row_offset + r`` with ``columns[c]`` for every hit (r, c)."""
        rows, cols = np.nonzero(hits)
        if not len(rows):
            return
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(rows)]):
            self.link(row_offset + int(rows[start]), columns[cols[start:end]])

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (id, smallest id of its group), without an item's link to itself."""
        smallest = np.full(len(self.ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, self.group, self.ids)
        to = smallest[self.group]
        kept = to != self.ids
        return self.ids[kept], to[kept]
