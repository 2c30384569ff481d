"""Whitening against numpy's own eigenvalues, and the eigenvalue search on hard cases."""

from __future__ import annotations

import numpy as np
import pytest

from branchlens.llm.spectrum import eigenvalues_above, leading_eigenpairs
from branchlens.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, component string, n int"
ODD = [(900, None, "x", 1), (901, [1.0, None], "x", 1), (902, [float("nan")] * 5, None, None), (903, [float("inf")] * 5, "x", 1), (904, [], "x", 1)]


def rotated(values) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    return turn @ np.diag(np.array(values, float)) @ turn.T


@pytest.mark.parametrize("values", [[3.0], [5, 5, 5, 4, 4, 1, 1, 1], [7] * 12, [5, 5 - 1e-13, 5 - 1e-12, 4, 1, 1], [1e9, 1, 1e-3, 0, 0], list(2.0 ** -np.arange(20))])
def test_leading_eigenpairs(values):
    matrix = rotated(values)
    found, vectors = leading_eigenpairs(matrix, 5)
    positive = [v for v in sorted(values, reverse=True) if v > 0][:5]
    assert np.allclose(found, positive, rtol=0, atol=1e-13 * max(values) * len(values)) and len(found) == len(positive)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(values))


def test_counts_of_eigenvalues_above_a_shift():
    matrix = rotated([4, 3, 2, -1, -5])
    assert [eigenvalues_above(matrix, s) for s in (5, 3.5, 2.5, 0, -2, -6)] == [0, 1, 2, 3, 4, 5]
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1  # no pivot on the diagonal
    assert eigenvalues_above(np.zeros((3, 3)), 0) == 0


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, [float(c) for c in v], "x", 1) for i, v in enumerate(vectors)] + [(7, [float(c) for c in vectors[7]], "y", 2)]
    found = whitened(spark.createDataFrame(rows + ODD, SCHEMA).repartition(7), components=3, scale=1024, offset=100_000).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[7]]).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    white = (x - sums / n) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(found) == 3 * n and (found["n"] == n).all()
    for i in range(300):
        part = found[found["vec_id"] == i].sort_values("component")
        assert len(part) == (6 if i == 7 else 3)
        assert (part["deviation"] == ((n * x[i] - sums) ** 2).sum()).all()
        assert np.allclose(np.abs(part["whitened"]), np.repeat(np.abs(white[i]), len(part) // 3), atol=1e-9)
    shares = found.groupby("component")["explained"].agg(["min", "max"])
    assert np.allclose(shares["min"], values[::-1][:3] / values.sum(), rtol=1e-9) and (shares["min"] == shares["max"]).all()
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], ODD, [(1, [1.0, 2.0], "x", 1)], [(i, [1.0, 2.0], "x", 1) for i in range(4)]):
        assert whitened(spark.createDataFrame(rows, SCHEMA), components=2, scale=1024).count() == 0
    line = whitened(spark.createDataFrame([(i, [float(i), 2.0], "x", 1) for i in range(4)], SCHEMA), components=2, scale=1024)
    assert {r["component"] for r in line.collect()} == {1}
    with pytest.raises(Exception, match="differ in length"):
        whitened(spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [1.0], "x", 1)], SCHEMA).coalesce(1), components=2, scale=1024)


def test_distances_beyond_64_bits_are_null(spark):
    rows = [(1, [1e9], "x", 1), (2, [-1e9], "x", 1), (3, [0.0], "x", 1)]
    assert {r["vec_id"]: r["deviation"] for r in whitened(spark.createDataFrame(rows, SCHEMA), components=1, scale=1024).collect()} == {1: None, 2: None, 3: 0}
