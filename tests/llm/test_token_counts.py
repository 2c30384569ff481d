"""Token counts against the SentencePiece library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from branchlens.llm.token_counts import MergeCounter, token_counts


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(3)
    letters = "  ▁aabcdeeinst.,\n\té日本語🎉\x00<s></s><unk><0x41>٣ﬁ"
    yield from ("", " ", "  " * 40, " " * 4097, "a" * 5000, "<s>", "a</s>b", "\r\n", "the same the same", "日本" * 3000)
    for _ in range(3000):
        yield "".join(rng.choice(letters) for _ in range(rng.randint(1, 60)))


def test_counts_equal_the_library(model_file):
    counter, library = MergeCounter(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in made_up_texts():
        assert counter.count(text) == len(library.encode(text)), text


def test_every_row_is_counted(spark, model_file):
    schema = "doc_id long, text string, n_tokens string, n_bytes int"
    rows = [(1, None, "x", 1), (1, "", None, None), (2, "é é", "x", 1), (2, "é é", "x", 1), (None, "word " * 50_000, "x", 1)]
    found = sorted(map(tuple, token_counts(spark.createDataFrame(rows, schema), limit=4096).collect()), key=str)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    short, long = len(library.encode("é é")), len(library.encode("word " * 50_000))
    assert found == sorted([(1, 0, 0, False), (1, 0, 0, False), (2, 5, short, False), (2, 5, short, False), (None, 250_000, long, True)], key=str)
    assert token_counts(spark.createDataFrame([], schema), limit=1).count() == 0
