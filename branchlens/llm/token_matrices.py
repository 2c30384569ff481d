"""Training sequences as binary id matrices, packed best-fit-decreasing.

Documents are tokenized, cut without loss where they are longer than a
sequence, and placed longest first into the fullest sequence that still has
room.  A segment tree over the room left finds that sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from branchlens.llm.tokens import END_OF_TEXT, buffered_pieces, tokenizer_dir

MATRIX = pa.schema([
    ("matrix_id", pa.int64()), ("n_rows", pa.int32()), ("width", pa.int32()), ("ids", pa.binary()), ("positions", pa.binary()),
    ("cumulative_lengths", pa.list_(pa.list_(pa.int32()))), ("doc_ids", pa.list_(pa.list_(pa.int64()))), ("pieces", pa.list_(pa.list_(pa.int32()))),
])
_MATRIX_SQL = ("matrix_id long, n_rows int, width int, ids binary, positions binary, cumulative_lengths array<array<int>>, "
               "doc_ids array<array<long>>, pieces array<array<int>>")


class RoomTree:
    """A segment tree over room 0..capacity: each node counts the sequences
    with that much room left below it."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def smallest(self, least: int) -> int | None:
        """The smallest room of at least ``least`` that some sequence has."""
        node = least + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child has nothing to its right below the same parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Places of the lengths, grouped into sequences of at most ``capacity``."""
    tree, sequences = RoomTree(capacity), []
    having: list[list[int]] = [[] for _ in range(capacity + 1)]
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        room = tree.smallest(length)
        if room is None:
            room, at = capacity, len(sequences)
            sequences.append([])
        else:
            at = having[room].pop()
            tree.add(room, -1)
        sequences[at].append(item)
        having[room - length].append(at)
        tree.add(room - length, 1)
    return sequences


def packed_matrices(docs: DataFrame, capacity: int = 1024, rows: int = 64, end_id: int = END_OF_TEXT[1],
                    buffer_pieces: int = 1 << 14, tokenizers: str | None = None) -> DataFrame:
    """One row per matrix of up to ``rows`` sequences of ``capacity`` tokens.

    ``ids`` and ``positions`` hold the matrix row by row as little-endian
    unsigned 16-bit numbers.  Every document ends with ``end_id``, which also
    fills the rest of a sequence.  Positions start again from 0 at each
    segment and in the filling.  For each row, ``cumulative_lengths`` gives 0
    and the end of every segment, and ``doc_ids`` and ``pieces`` say which
    piece of which document it holds.  No token is dropped.

    A null text counts as an empty one: only ``end_id``.  Each task packs its
    own documents, ``buffer_pieces`` at a time, so memory is bounded and
    nothing is shuffled; a buffer leaves at most the usual best-fit waste.
    """
    folder = tokenizer_dir(tokenizers)

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = TaskContext.get().partitionId() << 40
        for waiting in buffered_pieces(batches, folder, capacity, end_id, buffer_pieces):
            sequences = best_fit_decreasing(np.array([len(p.ids) for p in waiting]), capacity)
            for at in range(0, len(sequences), rows):
                part = [[waiting[i] for i in items] for items in sequences[at:at + rows]]
                ids = np.full((len(part), capacity), end_id, "<u2")
                positions = np.zeros_like(ids)
                ends = []
                for row, held in enumerate(part):
                    cuts = np.cumsum([0, *(len(p.ids) for p in held)])
                    ids[row, :cuts[-1]] = np.concatenate([p.ids for p in held])
                    lengths = np.append(np.diff(cuts), capacity - cuts[-1])
                    positions[row] = np.arange(capacity) - np.repeat(np.append(cuts[:-1], cuts[-1]), lengths)
                    ends.append(cuts.tolist())
                values = [matrix, len(part), capacity, ids.tobytes(), positions.tobytes(), ends,
                          [[p.doc_id for p in held] for held in part], [[p.number for p in held] for held in part]]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, MATRIX)], schema=MATRIX)
                matrix += 1

    if max(end_id, END_OF_TEXT[1]) >= 1 << 16 or capacity >= 1 << 16:
        raise ValueError("ids and positions must fit in 16 bits")
    return docs.select("doc_id", "text").mapInArrow(matrices, _MATRIX_SQL)
