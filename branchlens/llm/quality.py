"""Quality of documents by a small convolutional network over bytes, in numpy.

Learned filters run over the whole text; in overlapping chunks each filter
keeps its largest response, from which the chunk gets a value, and the values
of all chunks are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.labelled import fit_logistic, held_out, sigmoid, training_sample

CHUNK = 256  # chunks start at every half of their length
WIDTH = 6
FILTERS = 16
_SPAN = 1 << 15
_FARTHEST_REPEAT = 24


def codes(text: bytes) -> np.ndarray:
    """Each byte as a number up to 255, plus 256 where four bytes repeat what
    stands shortly before; a filter alone can't compare bytes with each other."""
    data = np.frombuffer(text.ljust(WIDTH, b"\0"), np.uint8)
    four = data[:-3] | data[1:-2].astype(np.uint32) << 8 | data[2:-1].astype(np.uint32) << 16 | data[3:].astype(np.uint32) << 24
    repeats = np.zeros(len(data), bool)
    for back in range(2, min(_FARTHEST_REPEAT, len(four) - 1) + 1):
        repeats[back:len(four)] |= four[back:] == four[:-back]
    return data + 256 * repeats.astype(np.int16)


@dataclass
class Network:
    """``filters`` holds a weight for each place in a filter, code and filter."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    combine: np.ndarray

    def responses(self, coded: np.ndarray) -> np.ndarray:
        n = coded.shape[-1] - WIDTH + 1
        total = np.take(self.filters[0], coded[..., :n], axis=0)
        for place in range(1, WIDTH):
            total += np.take(self.filters[place], coded[..., place:place + n], axis=0)
        return total + self.bias

    def chunk_values(self, text: bytes) -> np.ndarray:
        """The value of every chunk of the text, computed in spans of bounded size."""
        coded, half, halves = codes(text), CHUNK // 2, []
        for at in range(0, len(coded) - WIDTH + 1, _SPAN):
            found = self.responses(coded[at:at + _SPAN + WIDTH - 1])
            halves.append(np.maximum.reduceat(found, np.arange(0, len(found), half), axis=0))
        pooled = np.maximum(np.concatenate(halves), 0)
        if len(pooled) > 1:
            pooled = np.maximum(pooled[1:], pooled[:-1])
        return pooled @ self.out[:-1] + self.out[-1]

    def score(self, text: str | None) -> float:
        return float(sigmoid(combined(self.chunk_values((text or "").encode("utf-8", "replace"))) @ self.combine[:-1] + self.combine[-1]))


def combined(values: np.ndarray) -> np.ndarray:
    """What the probability follows from: the mean, least and largest chunk value."""
    return np.clip([values.mean(), values.min(), values.max()], -20, 20)


def fit(texts: list[list[bytes]], labels: np.ndarray, steps: int = 400, batch: int = 256, rate: float = 0.03, seed: int = 3) -> Network:
    """A network fitted to chunks of labelled documents by Adam.

    Only the place of a filter's largest response gets a gradient.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (WIDTH, 512, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  np.append(rng.normal(0, 0.3, FILTERS), 0).astype(np.float32), np.array([1.0, 0, 0, 0]))
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if not len(owner) or len(set(labels.tolist())) < 2:
        net.out[:] = 0
        net.combine = np.array([0, 0, 0, 40.0 * (labels.mean() - 0.5) if len(labels) else 0.0])
        return net
    chunks = [codes(c) for t in texts for c in t]
    sizes = np.array([len(c) for c in chunks])
    coded = np.zeros((len(chunks), CHUNK), np.int16)
    for i, c in enumerate(chunks):
        coded[i, :len(c)] = c
    target = labels[owner]
    by_label = [np.flatnonzero(target == v) for v in (0, 1)]
    params = [net.filters, net.bias, net.out]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(r, batch // 2) for r in by_label])
        found = net.responses(coded[rows])
        found[np.arange(found.shape[1])[None, :] > (sizes[rows] - WIDTH)[:, None]] = -np.inf
        best = found.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(found, best[:, None], 1)[:, 0], 0)
        error = (sigmoid(pooled @ net.out[:-1] + net.out[-1]) - target[rows]).astype(np.float32) / batch
        back = error[:, None] * net.out[:-1] * (pooled > 0)
        change = np.zeros_like(net.filters)
        for place in range(WIDTH):
            seen = coded[rows[:, None], best + place].astype(np.int64)
            change[place] = np.bincount((seen * FILTERS + np.arange(FILTERS)).ravel(), back.ravel(), 512 * FILTERS).reshape(512, FILTERS)
        for p, g, (m, v) in zip(params, (change, back.sum(0), np.append(error @ pooled, error.sum())), moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    net.combine = fit_logistic(np.array([combined(np.concatenate([net.chunk_values(c) for c in t])) for t in texts]), labels)
    return net


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = 3000, label: str = "quality") -> Network:
    """Fits a network to the whole texts of at most ``sample_docs`` labelled
    documents, half of each label."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [(t or "").encode("utf-8", "replace") for t in rows["text"]]
            ends = [max(0, len(t) - CHUNK) for t in texts]  # where the last chunk starts
            chunks = [[t[at:at + CHUNK] for at in (*range(0, end, CHUNK), end)] for t, end in zip(texts, ends)]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "label": rows["label"], "chunks": chunks})

    half = sample_docs // 2
    sample = (training_sample(docs, labels, label, {0: half, 1: half})
              .mapInPandas(cut, "doc_id long, label int, chunks array<binary>").toPandas().sort_values("doc_id"))
    return fit([list(map(bytes, c)) for c in sample["chunks"]], sample["label"].to_numpy(int))


def with_quality(docs: DataFrame, network: Network, to: str = "score") -> DataFrame:
    """Adds the probability that a document is of good quality, from its whole
    text.  Null and empty texts get the score of a text without content."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([network.score(t) for t in texts], dtype=float)

    return docs.withColumn(to, scores("text"))


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (score >= ``least``) for every row
    of ``docs``; learns from the rows that aren't held out."""
    scored = with_quality(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
