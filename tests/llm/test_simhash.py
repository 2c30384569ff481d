"""Fingerprints by their definition, and groups against all pairs."""

from __future__ import annotations

import random

import xxhash

from branchlens.llm import simhash
from branchlens.operators.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, fp int"


def by_definition(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def texts() -> list[str | None]:
    rng = random.Random(4)
    words = [f"wörd{i}" for i in range(300)]
    found: list[str | None] = [None, "", " \n\t", "One", "one", "Two words", "a b c d", "a b c d e", "É É é é É", "x " * 5000]
    for _ in range(25):
        text = [rng.choice(words) for _ in range(200)]
        found.append(" ".join(text))
        for _ in range(3):
            text[rng.randrange(200)] = rng.choice(words)
            found.append(" ".join(text).upper() if rng.random() < 0.2 else "\n".join(text))
    return found


def test_fingerprints_follow_the_definition():
    for text in texts():
        assert simhash.fingerprint(text) == by_definition(text)


def test_groups_equal_all_pairs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame([*rows, (None, "left out", "x", 1)], SCHEMA)).collect()}
    prints = [by_definition(t) for _, t, _, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    assert [(found[i]["fingerprint"], found[i]["component_id"]) for i in range(len(rows))] == [(f"{p:016x}", g) for p, g in zip(prints, group)]
    assert len(set(group)) < len(rows)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "same text here now", "x", 1), (3, "same text here now", "y", 2), (3, "same text here now", "y", 2), (None, None, None, None)], SCHEMA)
    for most_sent in (100, 0):
        kept = simhash.one_per_group(docs, most_sent=most_sent)
        assert kept.columns == docs.columns
        assert sorted(kept.collect(), key=str) == sorted([(3, "same text here now", "y", 2), (None, None, None, None)], key=str)
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in (200, 201, 202)}
