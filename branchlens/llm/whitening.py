"""Whitening of embedding vectors: projections on their leading principal
components, each scaled to unit variance.

Entries are taken in whole steps, so that counts and sums are exact whatever
the partitioning.  The vectors stay in Spark: tasks reduce them to sums and
products per dimension, and only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.spectrum import leading_eigenpairs
from branchlens.llm.vectors import usable


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the sums ``sums``; the components' variances
    (``values``, falling) and directions (``vectors``, unit rows), and the
    variance of all dimensions together (``total``)."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """One row per vector, one column per component."""
        return (x - self.sums / self.n) @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of ``n * x`` from the sums; None beyond 64 bits."""
        apart = self.n * x - self.sums
        safe = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
        return [value if ok else None for value, ok in zip((apart * apart).sum(axis=1).tolist(), safe.tolist())]


def stepped(vectors: DataFrame, key: str, vector: str, scale: int, offset: int) -> DataFrame:
    """(id, x): every usable vector, its entries as ``floor(scale * entry) + offset``."""
    entry = lambda c: F.floor(c.cast("double") * scale) + offset
    return vectors.where(usable(F.col(vector)) & (F.size(vector) > 0)).select(
        F.col(key).cast("long").alias("id"), F.transform(vector, entry).alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch as rows."""
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes != sizes[0]).any():
        raise ValueError("the vectors differ in length")
    return column.flatten().to_numpy().reshape(len(column), -1)


def _totals(steps: DataFrame, reduce: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``reduce`` (vectors as rows to an array) summed over all vectors.  Each
    task adds up its own batches first."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = reduce(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "total"])

    cells = steps.select("x").mapInArrow(partial, f"cell long, total {kind}").groupBy("cell").agg(F.sum("total").alias("total"))
    return np.array([row["total"] for row in sorted(cells.collect())])  # one row per dimension or pair of them


def fit(steps: DataFrame, components: int) -> Whitening | None:
    """The whitening of all vectors in ``steps``; None without any."""
    counted = _totals(steps, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(counted):
        return None
    sums, n = counted[:-1], int(counted[-1])

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - sums / n
        return centred.T @ centred

    covariance = _totals(steps, products, "double").reshape(len(sums), -1) / n
    covariance = (covariance + covariance.T) / 2
    return Whitening(n, sums, *leading_eigenpairs(covariance, components), float(covariance.trace()))


def whitened(vectors: DataFrame, components: int, scale: int, offset: int = 0, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component (``component``, numbered from 1 by
    falling variance): vec_id, n (vectors fitted on), deviation (exact squared
    distance of n times the vector from the sum of all; null beyond 64 bits),
    whitened, explained (the component's share of all variance) and
    identity_error: how far the covariance of the whitened values, measured
    over all vectors, is from the identity.

    Null or empty vectors and those with null or non-finite entries are left
    out.  Repeated rows count each time, and null ids stay.  Directions
    without variance give no component, so equal vectors, one vector or an
    empty table give no rows.  Vectors of different lengths fail.
    """
    steps = stepped(vectors, key, vector, scale, offset)
    found = fit(steps, components)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if found is None or not len(found.values):
        return vectors.sparkSession.createDataFrame([], schema)
    size = len(found.values)

    def products(x: np.ndarray) -> np.ndarray:
        w = found.apply(x)  # its mean is zero
        return w.T @ w

    error = float(np.abs(_totals(steps, products, "double").reshape(size, size) / found.n - np.eye(size)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), size)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), found.n)), pa.array(found.deviations(x), pa.int64()).take(pa.array(each)),
                pa.array(found.apply(x).ravel()), pa.array(np.tile(found.values / found.total, len(x))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return steps.mapInArrow(project, schema)
