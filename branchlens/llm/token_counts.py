"""Token counts of texts with a SentencePiece BPE vocabulary, without their ids.

A text starts as one symbol per character, or one per byte of a character
outside the vocabulary.  The best-ranked adjacent pair merges again and again;
every merge leaves one symbol less, so the count is the number of symbols at
the start minus the number of merges.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from branchlens.llm.tokens import SPACE, STRETCH, tokenizer_dir, within_stretches

_LONGEST_KEPT = 32
_MOST_KEPT = 1 << 19


class MergeCounter(dict):
    """Counts tokens.  As a dict it holds the counts of the short stretches met lately."""

    def __init__(self, model_file: str):
        super().__init__()
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        normal = {p.piece: -p.score for p in model.pieces if p.type == model.SentencePiece.NORMAL}
        normalizer = model.normalizer_spec
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
                or normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
                or not within_stretches(normal) or not normal.keys() >= set("".join(normal))):
            raise ValueError("only BPE models with byte fallback, an identity normaliser and pieces within words are supported")
        self.ranks = normal
        self.prefix = SPACE if normalizer.add_dummy_prefix else ""

    def __missing__(self, stretch: str) -> int:
        """Symbols at the start minus merges.

        A symbol is named by the place where it begins: ``end`` holds where it
        ends, which is where the next one begins, and ``before`` where the
        previous one begins.  A waiting pair is void once either part has changed.
        """
        size, ranks = len(stretch), self.ranks
        end, before = list(range(1, size + 1)), list(range(-1, size))
        pairs = [(rank, at, at + 1, at + 2) for at in range(size - 1) if (rank := ranks.get(stretch[at:at + 2])) is not None]
        heapq.heapify(pairs)
        merges = 0
        while pairs:
            _, left, middle, right = heapq.heappop(pairs)
            if end[left] != middle or end[middle] != right:
                continue
            end[left], end[middle], before[right] = right, 0, left
            merges += 1
            if left and (rank := ranks.get(stretch[before[left]:right])) is not None:
                heapq.heappush(pairs, (rank, before[left], left, right))
            if right < size and (rank := ranks.get(stretch[left:end[right]])) is not None:
                heapq.heappush(pairs, (rank, left, right, end[right]))
        count = sum(1 if c in ranks else len(c.encode("utf-8", "replace")) for c in stretch) - merges
        if size <= _LONGEST_KEPT:
            if len(self) >= _MOST_KEPT:
                self.clear()
            self[stretch] = count
        return count

    def count(self, text: str | None) -> int:
        """The number of tokens of a text; none for a null or empty one."""
        if not text:
            return 0
        return sum(map(self.__getitem__, STRETCH.findall(self.prefix + text.replace(" ", SPACE))))


@functools.cache
def merge_counter(model_file: str) -> MergeCounter:
    """One counter for all tasks of a process."""
    return MergeCounter(model_file)


def token_counts(docs: DataFrame, limit: int, model_file: str | None = None) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``
    tokens) for every row of ``docs`` (doc_id, text).

    No begin, end or other token is added, and the names of special tokens
    count as ordinary text.  A null text counts as empty: no bytes, no tokens.
    Repeated rows and null ids keep a row each; an empty table gives none.
    """
    path = model_file or os.path.join(tokenizer_dir(), "piece_bpe_32k.model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = merge_counter(path)
        for batch in batches:
            counts = pa.array([tokens.count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), n_bytes.alias("n_bytes"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
