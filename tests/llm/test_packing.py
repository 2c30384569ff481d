"""Token ids, packing and the exact way back to the texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
import tokenizers

from branchlens.llm import bin_completion, piece_encoding, token_matrices, tokens

SCHEMA = "doc_id long, text string, ids string, length int"
TEXTS = [None, "", " ", "short", "<|endoftext|> inside", "naïve 中文 🙂\n\n  tabs\t", "word " * 700, "é" * 3000, "the same text", "the same text", "12 34.5 'll" * 40]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)


def expected_ids(text: str | None) -> list[int]:
    whole = tokenizers.Tokenizer.from_file(os.path.join(tokens.tokenizer_dir(), "byte_bpe_50k.json"))
    return whole.encode(text or "", add_special_tokens=False).ids


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(spark):
    rows = bin_completion.packed_pieces(docs(spark), capacity=64, end_id=2).collect()
    sequences: dict[int, list] = {}
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == [*expected_ids(text), 2]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert all(r["length"] == 64 for r in own[1:]) and (len(own) == 1 or len(expected_ids(text)) >= 64)
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        ends = [0]
        for offset, length in sorted(held):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert bin_completion.packed_pieces(docs(spark, [])).count() == 0


def test_matrices_give_back_every_document(spark):
    found: dict[tuple[int, int], list[int]] = {}
    for m in token_matrices.packed_matrices(docs(spark), capacity=64, rows=4).collect():
        ids, positions = (np.frombuffer(m[c], "<u2").reshape(m["n_rows"], m["width"]) for c in ("ids", "positions"))
        for row, ends, names, numbers in zip(range(m["n_rows"]), m["cumulative_lengths"], m["doc_ids"], m["pieces"]):
            for start, end, doc, piece in zip(ends, ends[1:], names, numbers):
                found[doc, piece] = ids[row, start:end].tolist()
                assert positions[row, start:end].tolist() == list(range(end - start))
            assert (ids[row, ends[-1]:] == 50256).all()
    for i, text in enumerate(TEXTS):
        own = [t for (doc, _), held in sorted(found.items()) if doc == i for t in held]
        assert own == [*expected_ids(text), 50256]
        assert tokens.decode(np.array(own[:-1]), tokens.tokenizer_dir()) == (text or "")


@pytest.mark.parametrize("lengths", [[5], [10] * 30, [6, 5, 4, 3, 2] * 9, [7, 6, 5, 5, 4, 4, 3, 2, 2, 2]])
def test_packings_are_valid_and_completion_is_never_worse(lengths):
    lengths = np.array(lengths)
    best_fit, completed = token_matrices.best_fit_decreasing(lengths, 10), bin_completion.complete_bins(lengths, 10)
    for packing in (best_fit, completed):
        assert sorted(i for group in packing for i in group) == list(range(len(lengths)))
        assert all(lengths[group].sum() <= 10 for group in packing)
    assert -(-lengths.sum() // 10) <= len(completed) <= len(best_fit)


def test_completion_beats_best_fit_where_it_can():
    lengths = np.array([6, 5, 5, 4, 3, 3, 2, 2])  # 30 tokens: three sequences of 10
    assert len(bin_completion.complete_bins(lengths, 10)) == 3
    hard = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 100 - 80])
    assert len(bin_completion.complete_bins(hard, 100)) == 2


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """For every subset of the lengths: the fewest sequences, and how full the last one is."""
    best = [(0, capacity)] + [(len(lengths) + 1, 0)] * (2 ** len(lengths) - 1)
    for subset in range(2 ** len(lengths)):
        sequences, used = best[subset]
        for i, n in enumerate(lengths):
            if not subset >> i & 1:
                best[subset | 1 << i] = min(best[subset | 1 << i], (sequences, used + n) if used + n <= capacity else (sequences + 1, n))
    return best[-1][0]


def test_searching_to_the_end_finds_the_fewest_sequences():
    rng = np.random.default_rng(7)
    for _ in range(150):
        capacity = int(rng.integers(6, 30))
        lengths = rng.integers(1, capacity + 1, rng.integers(1, 11))
        packing = bin_completion.complete_bins(lengths, capacity, tries=int(rng.integers(0, 2)), nodes=3, to_the_end=True)
        assert sorted(i for group in packing for i in group) == list(range(len(lengths)))
        assert all(lengths[group].sum() <= capacity for group in packing)
        assert len(packing) == fewest_sequences(lengths.tolist(), capacity)


def test_packing_hardly_depends_on_the_input_split(spark):
    table = docs(spark, ["word " * (i * 37 % 60) for i in range(300)])
    counts = [bin_completion.packed_pieces(table.repartition(n), capacity=64).select("sequence_id").distinct().count() for n in (1, 8, 64)]
    assert max(counts) - min(counts) <= 1


def test_piece_ids_equal_the_library_and_decode_back(spark):
    model = os.path.join(tokens.tokenizer_dir(), "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [*TEXTS, " leading", "   many   spaces    " + " " * 70, "\x00<s></s>", "unknown ⟁⟁ signs", "abcdefgh" * 2000]
    rows = {r["doc_id"]: r for r in piece_encoding.encoded(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["ids"] == library.encode(text or "") and rows[i]["decoded"] == (text or "")
