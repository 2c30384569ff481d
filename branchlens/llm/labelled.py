"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int]) -> DataFrame:
    """(doc_id, text, label) of labelled documents that aren't held out, at most
    ``most[label]`` of each label, taken in the order of a hash."""
    known = (labels.where(~held_out() & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
             .dropDuplicates(["doc_id"]).join(docs.select("doc_id").distinct(), "doc_id", "left_semi"))
    chosen = reduce(DataFrame.union, [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for value, n in most.items()])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # as many rows as ``most`` allows


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, passes: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the last for the constant (Newton's method)."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    if not len(x):
        return w
    keep = penalty * np.eye(len(w)) * len(x)
    keep[-1, -1] /= 100
    for _ in range(passes):
        p = sigmoid(x @ w)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + keep, x.T @ (p - y) + keep @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
