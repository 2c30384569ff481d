"""Token ids of documents with a byte-level BPE vocabulary, cut into pieces
that fit a training sequence."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

#: The vocabulary's split pattern and its only special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = ("<|endoftext|>", 50256)

#: How SentencePiece writes a space.
SPACE = "▁"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Spaces with the Latin letters or the other characters after them.
STRETCH = re.compile(f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+")


def within_stretches(pieces: Iterable[str]) -> bool:
    """Whether no piece goes beyond a stretch, so that each stretch of a text
    can be encoded, and remembered, by itself."""
    return all(map(STRETCH.fullmatch, pieces))


def tokenizer_dir(folder: str | None = None) -> str:
    """The folder of vocabulary files: the one given, or else $TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


@functools.cache
def _fast(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict([END_OF_TEXT]))


@functools.cache
def _whole(folder: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode(text: str | None, folder: str) -> np.ndarray:
    """The text's ids as ``byte_bpe_50k.json`` gives them, without added tokens."""
    try:
        return _fast(folder).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # its pattern matcher gives up on white space of about a million characters
        return np.array(_whole(folder).encode(text, add_special_tokens=False).ids, np.uint32)


def decode(ids: np.ndarray, folder: str) -> str:
    return _fast(folder).decode(list(map(int, ids)))


@dataclass(frozen=True, slots=True)
class Piece:
    doc_id: int
    number: int
    start: int
    ids: np.ndarray


def pieces(doc_id: int, ids: np.ndarray, capacity: int) -> Iterator[Piece]:
    """The document whole if it fits, or else pieces that fill a sequence each.
    What is left over comes first, so that only the first piece is shorter."""
    first = (len(ids) - 1) % capacity + 1
    cuts = [0, *range(first, len(ids) + 1, capacity)]
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        yield Piece(doc_id, number, start, ids[start:end])


def buffered_pieces(batches: Iterator[pa.RecordBatch], folder: str, capacity: int, end_id: int,
                    buffer_pieces: int) -> Iterator[list[Piece]]:
    """The pieces of all documents (doc_id, text), each document followed by
    ``end_id``, in lists of at most ``buffer_pieces``."""
    waiting: list[Piece] = []
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            for piece in pieces(doc_id.as_py(), np.append(encode(text.as_py(), folder), np.uint32(end_id)), capacity):
                waiting.append(piece)
                if len(waiting) == buffer_pieces:
                    yield waiting
                    waiting = []
    if waiting:
        yield waiting
