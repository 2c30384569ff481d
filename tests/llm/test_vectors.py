"""Vector search and vector near-duplicates against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from branchlens.llm import topk, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, id string, v int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(11)
    base = rng.normal(size=(150, 8))
    base[40:60] = base[40] + rng.normal(scale=0.02, size=(20, 8))  # a close group
    base[60:70] = base[60]  # copies
    return base.astype(np.float32)


def frame(spark, vectors, more=()):
    rows = [(i, [float(x) for x in v], 0, "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *more], SCHEMA)


ODD = [(900, None, 0, None, None), (901, [1.0, None], 0, None, 1), (902, [float("nan")] * 8, 0, None, 1),
       (903, [float("inf")] * 8, None, None, 1), (None, [1.0] * 8, 0, None, 1), (3, None, 0, None, 1)]


def test_best_scores_equal_brute_force_with_ties_to_smaller_ids(spark, vectors):
    found = topk.top_matches(frame(spark, vectors, ODD), "id % 10 = 0", k=5, scale=16, query_block=4, shard_rows=40).collect()
    whole = np.floor(16 * vectors.astype(float)).astype(int)
    expected = set()
    for q in range(0, 150, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(150), -scores)) if i != q][:5]
        expected |= {(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_few_or_no_vectors(spark, vectors):
    assert topk.top_matches(frame(spark, vectors[:3]), "id = 0").count() == 2
    assert topk.top_matches(frame(spark, vectors[:1]), "id = 0").count() == 0
    assert topk.top_matches(frame(spark, []), "id = 0").count() == 0
    assert vector_dedup.near_duplicates(frame(spark, [])).count() == 0


def test_every_link_is_found_across_cells_and_tiles(spark, vectors):
    zero = (800, [0.0] * 8, 0, "x", 1)
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicates(frame(spark, vectors, [*ODD[:4], zero]), threshold=0.8, tile_rows=16).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.8
    np.fill_diagonal(near, False)
    group = np.arange(150)
    for _ in range(150):
        group = np.array([min([group[i], *group[near[i]]]) for i in range(150)])
    for i in range(150):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (near[i].sum(), group[i], group[i] == i)
    for i in (800, 900, 901, 902, 903):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
