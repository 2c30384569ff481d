"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The normaliser, the vocabulary's pieces and the byte fallback are compiled
into one transducer from characters to ids, which is composed with each text:

* the normaliser puts a space before the text and writes spaces as pieces do;
* from every place, an arc leads to the end of each piece that stands there, or
  of a character that falls back to its bytes.  States remember the last piece.
  An arc weighs nothing if the model's merges leave the two pieces side by side,
  and infinitely much if they would join or split them;
* all runs of spaces merge alike wherever they stand, so a run has one arc,
  which gives several ids.

The shortest path in the tropical semiring is then the only one of finite
weight, and it is the model's own segmentation.
"""

from __future__ import annotations

import functools
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from branchlens.llm.tokens import SPACE, STRETCH, tokenizer_dir, within_stretches

_MOST_KNOWN = 3 << 18  # about 100 MB
_MOST_PAIRS = 1 << 19


@functools.cache
def transducer(model_file: str) -> PieceTransducer:
    """One transducer for all tasks of a process."""
    return PieceTransducer(model_file)


class PieceTransducer(dict):
    """Composes a BPE model with texts.  As a dict it holds the ids, as bytes,
    of the stretches that were composed lately."""

    def __init__(self, model_file: str):
        super().__init__()
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        kinds = model.SentencePiece
        normal = [p.piece for p in model.pieces if p.type == kinds.NORMAL]
        if (model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces or not model.trainer_spec.byte_fallback
                or model.trainer_spec.model_type != model.trainer_spec.BPE or not within_stretches(normal)):
            raise ValueError("only BPE models with byte fallback, an identity normaliser and pieces within words are supported")
        self.prefix = SPACE if model.normalizer_spec.add_dummy_prefix else ""
        self.runs: dict[int, list[str]] = {}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        #: Beginnings of pieces, and whether they are pieces themselves.
        self.starts = {p[:n]: False for p in normal for n in range(1, len(p))} | dict.fromkeys(normal, True)
        self.beside: dict[tuple[str, str], bool] = {}
        back = {i: bytes([b]) for b, i in self.bytes.items()}
        self.surfaces = [back.get(i, p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"") for i, p in enumerate(model.pieces)]

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours merge again and again."""
        parts, after = list(text), list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        waiting: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (score := self.scores.get(both := parts[left] + parts[right])) is not None:
                heapq.heappush(waiting, (-score, left, right, both))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while waiting:
            _, left, right, both = heapq.heappop(waiting)
            if parts[left] and parts[right] and after[left] == right and parts[left] + parts[right] == both:
                parts[left], parts[right], after[left] = both, "", after[right]
                if after[left] < len(parts):
                    before[after[left]] = left
                offer(before[left], left)
                offer(left, after[left])
        return [p for p in parts if p]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the arc from one piece to the other has a finite weight."""
        found = self.beside.get((left, right))
        if found is None:
            if len(self.beside) >= _MOST_PAIRS:
                self.beside.clear()
            found = self.beside[left, right] = not left or self.merged(left + right) == [left, right]
        return found

    def run_of_spaces(self, size: int) -> list[str]:
        """The pieces on the arc of a run of spaces."""
        if size not in self.runs:
            self.runs[size] = self.merged(SPACE * size)
        return self.runs[size]

    def shortest_path(self, stretch: str) -> list[str]:
        """The pieces of a stretch: spaces and a word.

        The last of several spaces belongs to the word if a piece joins them, as
        merges among spaces rank last.  The search goes depth first, longest
        pieces first.  Only one path of finite weight leads to each place, so a
        place without a way on is never tried again.
        """
        spaces = len(stretch) - len(stretch.lstrip(SPACE))
        if spaces > 1:
            word = self.shortest_path(stretch[spaces - 1:]) if spaces < len(stretch) else [SPACE]
            alone = word[0] == SPACE
            return [*self.run_of_spaces(spaces - 1 + alone), *word[alone:]]
        starts, beside = self.starts, self.beside
        pieces, place, size = [], 0, len(stretch)
        closed = set()  # places from which no finite path leads to the end
        while place < size:
            ends, end = [], place + 1
            while end <= size and (whole := starts.get(stretch[place:end])) is not None:
                if whole:
                    ends.append(end)
                end += 1
            if not ends or ends[0] != place + 1:  # an unknown character falls back to its bytes
                ends.insert(0, place + 1)
            before = pieces[-1] if pieces else ""
            for end in reversed(ends):
                piece = stretch[place:end]
                if end not in closed:
                    apart = beside.get((before, piece))
                    if self.stay_apart(before, piece) if apart is None else apart:
                        pieces.append(piece)
                        place = end
                        break
            else:
                closed.add(place)
                place -= len(pieces.pop())
        return pieces

    def __missing__(self, stretch: str) -> bytes:
        ids: list[int] = []
        for piece in self.shortest_path(stretch):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
        if len(self) >= _MOST_KNOWN:
            self.clear()
        found = array("i", ids).tobytes()
        if len(stretch) <= 64:
            self[stretch] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a null or empty one."""
        if not text:
            return np.empty(0, np.int32)
        return np.frombuffer(b"".join(map(self.__getitem__, STRETCH.findall(self.prefix + text.replace(" ", SPACE)))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding put before it."""
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def encoded(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, ids, and the text decoded from them again, for every document.

    Decoding gives back the text, except that the character which stands for
    a space in pieces comes back as a space.  A null text counts as empty.
    """
    path = model_file or os.path.join(tokenizer_dir(), "piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = transducer(path)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                ids = [pieces.encode(t.as_py()) for t in part.column(1)]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array([pieces.decode(i) for i in ids], pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
