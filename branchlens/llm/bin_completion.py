"""Packing documents into as few training sequences as possible by bin
completion (Korf, 2002).

Sequences are completed one after another: the longest document left opens a
sequence, and the search branches over the undominated ways to fill its rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from branchlens.llm.token_matrices import best_fit_decreasing
from branchlens.llm.tokens import buffered_pieces, tokenizer_dir

PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class _Stock:
    """How many documents of each length are left."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.count = np.bincount(lengths, minlength=capacity + 1)
        self.have = self.count > 0
        self.left = len(lengths)

    def change(self, filling: tuple[int, ...], by: int) -> None:
        for length in filling:
            self.count[length] += by
            self.have[length] = self.count[length] > 0
        self.left += by * len(filling)

    def longest(self) -> int:
        return len(self.have) - 1 - int(np.argmax(self.have[::-1]))

    def fullest(self, room: int) -> tuple[int, ...]:
        """Lengths with the largest sum that fits, by reachable sums kept as bits."""
        lengths, reached = [], [1]
        for length in np.flatnonzero(self.have[:room + 1])[::-1].tolist():
            copies, times = min(int(self.count[length]), room // length), 1
            while copies:
                times = min(times, copies)
                lengths.append((length, times))
                reached.append((reached[-1] | reached[-1] << length * times) & ((2 << room) - 1))
                copies, times = copies - times, 2 * times
            if reached[-1] >> room:
                break
        total, filling = reached[-1].bit_length() - 1, []
        for (length, times), before in zip(lengths[::-1], reached[-2::-1]):
            if not before >> total & 1:
                filling += [length] * times
                total -= length * times
        return tuple(filling)

    def fillings(self, room: int) -> Iterator[tuple[int, ...]]:
        """Undominated fillings, the least waste first.

        One document that fits exactly dominates any other filling.  Then come
        all exact pairs, or without one, the fullest filling and the pairs
        that leave no room for another document.
        """
        if not room or self.have[room]:
            yield (room,) if room else ()
            return
        small = self.have[1:room]
        pairs = np.flatnonzero(small & small[::-1]) + 1
        pairs = [(a, room - a) for a in pairs[2 * pairs >= room].tolist() if 2 * a > room or self.count[a] > 1]
        if pairs:
            yield from pairs  # the evenest first: short documents fill the last gaps best
            return
        best = self.fullest(room)
        yield best
        fitting = np.flatnonzero(self.have[:room + 1])
        if len(fitting):
            pairs = []
            for a in fitting[::-1].tolist():
                others = fitting[:np.searchsorted(fitting, min(a, room - a), side="right")]
                b = next((int(x) for x in others[::-1] if x != a or self.count[a] > 1), 0)
                if room - a - b < fitting[0]:
                    pairs.append((room - a - b, (a, b) if b else (a,)))
            yield from (filling for _, filling in sorted(pairs) if filling != best)

    def every_filling(self, room: int) -> Iterator[tuple[int, ...]]:
        """All fillings that leave no room for another document; any other
        filling is dominated by one of them."""
        lengths = np.flatnonzero(self.have[:room + 1])[::-1].tolist()
        count = {n: int(self.count[n]) for n in lengths}

        def extend(start: int, room: int, taken: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
            for i in range(start, len(lengths)):
                for copies in range(min(count[lengths[i]], room // lengths[i]), 0, -1):
                    yield from extend(i + 1, room - copies * lengths[i], taken + (lengths[i],) * copies)
            if all(n > room or count[n] == taken.count(n) for n in lengths):
                yield taken

        return extend(0, room, ())


def _fewer(lengths: np.ndarray, capacity: int, incumbent: int, nodes: float) -> list[tuple[int, ...]] | None:
    """Lengths grouped into fewer sequences than the incumbent has, or None.

    Depth first over the fillings around the longest document left.  A branch
    ends as soon as its waste leaves no better result than the incumbent.
    Without a limit on ``nodes`` all fillings are tried, and None is a proof.
    """
    stock, spare = _Stock(lengths, capacity), (incumbent - 1) * capacity - int(lengths.sum())
    path: list[list] = []  # [longest document, fillings still to try, filling taken]
    waste, forward = 0, True
    while nodes and spare >= 0:
        if forward:
            if not stock.left:
                return [(first, *taken) for first, _, taken in path]
            first = stock.longest()
            stock.change((first,), -1)
            path.append([first, (stock.every_filling if nodes == math.inf else stock.fillings)(capacity - first), None])
        first, fillings, taken = path[-1]
        if taken is not None:
            stock.change(taken, 1)
            waste -= capacity - first - sum(taken)
        taken = path[-1][2] = next(fillings, None)
        forward = False
        if taken is None:
            stock.change((first,), 1)
            path.pop()
            if not path:
                return None
            continue
        nodes -= 1
        stock.change(taken, -1)
        waste += capacity - first - sum(taken)
        forward = waste <= spare
    return None


def _grouped(items: np.ndarray, lengths: np.ndarray, found: list[tuple[int, ...]]) -> list[list[int]]:
    """The items with the lengths of each group."""
    places: dict[int, list[int]] = {}
    for item in items.tolist():
        places.setdefault(int(lengths[item]), []).append(item)
    return [[places[n].pop() for n in group] for group in found]


def complete_bins(lengths: np.ndarray, capacity: int, tries: int = 40, nodes: int = 1000, to_the_end: bool = False) -> list[list[int]]:
    """Places of the lengths, grouped into sequences of at most ``capacity``.

    The best-fit-decreasing packing is the first incumbent.  While it has more
    sequences than the lower bound, the emptiest sequences, with some of the
    others that hold many documents, are packed anew into fewer by branch and bound;
    each success is the next incumbent.  ``to_the_end`` then searches all
    lengths together without a limit, until no packing can have fewer
    sequences; the time for that may grow exponentially.
    """
    packing = best_fit_decreasing(lengths, capacity)
    bound = -(-int(lengths.sum()) // capacity)
    rng = np.random.default_rng(0)
    for _ in range(tries):
        if len(packing) <= bound:
            break
        room = np.array([capacity - int(lengths[items].sum()) for items in packing])
        order = np.lexsort((rng.random(len(packing)), -room))
        emptiest = 1 + int(np.searchsorted(np.cumsum(room[order]), capacity))
        others = order[emptiest:]
        held = np.array([len(packing[i]) for i in others])
        opened = np.r_[order[:emptiest], others[np.argsort(-held * rng.random(len(held)))][:rng.integers(4, 80)]]
        items = np.concatenate([packing[i] for i in opened])
        found = _fewer(lengths[items], capacity, len(opened), nodes)
        if found:
            closed = set(opened.tolist())
            packing = [p for i, p in enumerate(packing) if i not in closed] + _grouped(items, lengths, found)
    while to_the_end and len(packing) > bound and (found := _fewer(lengths, capacity, len(packing), math.inf)):
        packing = _grouped(np.arange(len(lengths)), lengths, found)
    return packing


def packed_pieces(docs: DataFrame, capacity: int = 1024, end_id: int = 2, buffer_pieces: int = 1 << 14,
                  tokenizers: str | None = None) -> DataFrame:
    """One row per piece of a document with its ids and its place.

    A document is its token ids and ``end_id``; a null text counts as an empty
    one.  Only documents longer than ``capacity`` are cut, into pieces that
    fill a sequence each; the first may be shorter.  ``start`` counts the
    document's ids before the piece, ``ids`` are little-endian unsigned 32-bit
    numbers, and ``sequence_id`` and ``offset`` say where the piece lies.
    Repeated rows are packed like any others.

    Each task packs its own documents, ``buffer_pieces`` at a time, so memory
    is bounded and nothing is shuffled; a buffer ends with one sequence that
    may be partly empty, besides what the search can't fill.  Small partitions
    are joined until each has about a quarter of a buffer, so that the
    result hardly depends on how the input was split.
    """
    folder = tokenizer_dir(tokenizers)
    docs = docs.select("doc_id", "text").coalesce(max(1, 4 * docs.count() // buffer_pieces))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for waiting in buffered_pieces(batches, folder, capacity, end_id, buffer_pieces):
            rows = []
            for items in complete_bins(np.array([len(p.ids) for p in waiting]), capacity):
                offset = 0
                for piece in (waiting[i] for i in items):
                    rows.append((piece.doc_id, piece.number, piece.start, len(piece.ids), piece.ids.astype("<u4").tobytes(), sequence, offset))
                    offset += len(piece.ids)
                sequence += 1
            for at in range(0, len(rows), 4096):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + 4096]), PIECE)], schema=PIECE)

    return docs.mapInArrow(
        places, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
