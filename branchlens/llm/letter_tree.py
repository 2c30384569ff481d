"""K-d trees over the letter counts of words, to find words one edit apart.

A letter's class is its code point modulo 32.  A word is placed by how often
each class occurs in it, none, once or more, written as 64 bits: one for each
class that occurs, one for each that occurs again.  The L1 distance of two
such places is the number of bits that differ.  One inserted or deleted letter
changes it by at most one and a replaced letter by at most two, so words
farther apart need no look at their letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def reach(sizes_differ: bool) -> int:
    """The largest distance of two words that are one edit apart."""
    return 1 if sizes_differ else 2


def code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def letter_counts(words: list[str]) -> np.ndarray:
    """The place of each word, as one unsigned 64-bit number."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    cells = np.repeat(np.arange(len(words)) * 32, sizes) + code_points(words) % 32
    counts = np.bincount(cells, minlength=32 * len(words)).reshape(-1, 32)
    return np.packbits(np.hstack([counts > 0, counts > 1]), axis=1).view(np.uint64).ravel()


@dataclass
class Node:
    """A part of the tree.  ``rows`` are its places' numbers (leaves only);
    the bits ``every`` are set in all of them, those outside ``some`` in none."""

    every: np.uint64
    some: np.uint64
    rows: np.ndarray | None = None
    bit: np.uint64 = np.uint64(0)
    parts: tuple[Node, ...] = ()


def build(places: np.ndarray, rows: np.ndarray, leaf: int) -> Node:
    """Halves the places by the letter count that splits them most evenly,
    until at most ``leaf`` are left, or all are equal."""
    here = places[rows]
    node = Node(np.bitwise_and.reduce(here), np.bitwise_or.reduce(here))
    if len(rows) > leaf and node.every != node.some:
        bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
        shares = np.array([np.count_nonzero(here & bit) for bit in bits]) / len(here)
        node.bit = bits[np.abs(shares - 0.5).argmin()]
        high = (here & node.bit) != 0
        node.parts = build(places, rows[~high], leaf), build(places, rows[high], leaf)
    else:
        node.rows = rows
    return node


def leaves(node: Node) -> Iterator[Node]:
    if node.parts:
        for part in node.parts:
            yield from leaves(part)
    else:
        yield node


def reached(node: Node, places: np.ndarray, rows: np.ndarray, within: int, crossed: np.ndarray | None = None) -> Iterator[tuple[Node, np.ndarray]]:
    """Each leaf with those of ``rows`` whose places lie in it (``within`` 0)
    or behind at most ``within`` of the splits that lead to it."""
    if crossed is None:
        crossed = np.zeros(len(rows), np.int8)
    if not len(rows):
        return
    if not node.parts:
        yield node, rows
        return
    high = (places[rows] & node.bit) != 0
    for part, outside in zip(node.parts, (high, ~high)):
        now = crossed + outside
        near = now <= within
        yield from reached(part, places, rows[near], within, now[near])


def in_range(node: Node, places: np.ndarray, asked: np.ndarray, rows: np.ndarray, within: int, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (number in ``asked``, number in ``places``) at most ``within``
    apart, looking only into boxes that near.  ``at_once`` bounds the pairs
    compared together."""
    here = asked[rows]
    apart = np.bitwise_count(node.every & ~here) + np.bitwise_count(here & ~node.some)
    rows = rows[apart <= within]
    if not len(rows):
        return
    for part in node.parts:
        yield from in_range(part, places, asked, rows, within, at_once)
    if node.rows is not None:
        step = max(1, at_once // len(node.rows))
        for start in range(0, len(rows), step):
            some = rows[start:start + step]
            near, to = np.nonzero(np.bitwise_count(asked[some, None] ^ places[node.rows]) <= within)
            if len(near):
                yield some[near], node.rows[to]


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether words (rows of code points) differ by exactly one replaced letter
    or, where ``longer`` has one more column, one inserted letter."""
    size = shorter.shape[1]
    same = shorter == longer[:, :size]
    if longer.shape[1] == size:
        return size - same.sum(axis=1) == 1
    from_end = (shorter == longer[:, 1:])[:, ::-1]
    matched = sum(np.logical_and.accumulate(side, axis=1).sum(axis=1) for side in (same, from_end))
    return matched >= size
