"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from branchlens.llm import letter_tree, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: dict[str, int], times: int) -> set[tuple]:
    near = {w: [v for v in words if v != w and one_edit(w, v)] for w in words}
    forms = {w: min(found, key=lambda v: (-words[v], v)) for w, found in near.items() if found}
    forms = {w: v for w, v in forms.items() if words[v] >= times * words[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


def made_up_words(n: int) -> dict[str, int]:
    """Few letters, so that many words are close, anagrams among them."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(3, 7))) for _ in range(n)}
    return {w: rng.choice([2, 3, 5, 30, 40, 400, 5000]) for w in sorted(words)} | {"z" * 3000: 2, "z" * 2999 + "y": 90, "z" * 2999: 2}


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_variants_equal_all_pairs(spark):
    words = made_up_words(700)
    table = spark.createDataFrame([(n, w, "x", 1) for w, n in words.items()] + [(5, None, "x", 1), (5, "", "x", 1)], "n long, word string, place string, size int")
    assert rows(spelling_variants.spelling_variants(table, times=10)) == expected(words, 10)


def test_many_small_trees_give_the_same(spark, monkeypatch):
    """Also trees that can't be cut, since all their words have the same letters."""
    monkeypatch.setattr(spelling_variants, "_TREE_LETTERS", 60)
    words = made_up_words(250)
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert rows(spelling_variants.spelling_variants(table, times=3)) == expected(words, 3)


def test_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts_read_whole_texts(spark):
    texts = ["Hello, HELLO hello-world wörld Wörld", None, "", "ÀBC àbc abc1abc", "hello " * 5000 + "last last", "日本hello本"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    assert dict(map(tuple, spelling_variants.word_counts(docs, shortest=4, fewest=2).collect())) == {"hello": 5004, "wörld": 2, "last": 2}
    assert dict(map(tuple, spelling_variants.word_counts(docs, shortest=1, fewest=1).collect())) == {
        "hello": 5004, "world": 1, "wörld": 2, "last": 2, "Àbc": 1, "àbc": 1, "abc": 2}


def test_distance_never_exceeds_the_reach_for_one_edit():
    words = list(made_up_words(300))
    places = letter_tree.letter_counts(words)
    apart = np.bitwise_count(places[:, None] ^ places)
    assert all(apart[i, j] <= letter_tree.reach(len(words[i]) != len(words[j])) for i in range(len(words)) for j in range(i) if one_edit(words[i], words[j]))
    assert Counter(len(leaf.rows) for leaf in letter_tree.leaves(letter_tree.build(places, np.arange(len(words)), 16)))[0] == 0
