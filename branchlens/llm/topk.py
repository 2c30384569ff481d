"""Exact top-k search by inner product with MaxScore.

Each vector component is a term and each term has a posting list with the
component's value in every vector of a shard.  From the smallest and largest
value of a posting list follows what a term can add to a score at most.  Only
the essential terms' lists are traversed whole; the others are looked up for
the candidates that can still reach the best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.vectors import distinct_vectors, usable

_QUERIES_AT_ONCE = 64
_PROBED_AT_ONCE = 8


def max_score(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, ids: np.ndarray,
              k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, scores) of each query's best k in a shard, best first and
    ties by smaller id, leaving out the vector of the query's own id."""
    order = np.argsort(ids, kind="stable")
    ids, postings = ids[order], np.ascontiguousarray(shard[order].T)
    least, most = postings.min(axis=1), postings.max(axis=1)
    probe = slice(0, min(len(ids), max(512, 8 * k)))
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        batch, names = queries[at:at + _QUERIES_AT_ONCE], query_ids[at:at + _QUERIES_AT_ONCE]
        own = names[:, None] == ids[None, :]
        low, high = np.minimum(batch * least, batch * most), np.maximum(batch * least, batch * most)
        by_range = np.argsort(-(high - low).sum(axis=0), kind="stable")
        # What the terms from the i-th on can add at most.
        rest = np.c_[np.cumsum(high[:, by_range[::-1]], axis=1)[:, ::-1], np.zeros(len(batch), high.dtype)]
        first = np.where(own[:, probe], np.iinfo(np.int64).min / 4, batch @ postings[:, probe])
        enough = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(batch), -np.inf)
        # A vector with the least values in the terms before i can't reach the
        # best k through the others: those before i are essential.
        lowest = np.c_[np.zeros(len(batch), low.dtype), np.cumsum(low[:, by_range], axis=1)]
        essential = int(np.argmax((lowest + rest < enough[:, None]).all(axis=0))) or len(by_range)
        partial = batch[:, by_range[:essential]] @ postings[by_range[:essential]]
        competitive = (partial + rest[:, essential, None] >= enough[:, None]) & ~own
        for q in range(len(batch)):
            alive = np.flatnonzero(competitive[q])
            scores = partial[q, alive]
            for i in range(essential, len(by_range), _PROBED_AT_ONCE):
                terms = by_range[i:i + _PROBED_AT_ONCE]
                scores = scores + batch[q, terms] @ postings[terms[:, None], alive]
                still = scores + rest[q, i + len(terms)] >= enough[q]
                alive, scores = alive[still], scores[still]
            best = np.lexsort((ids[alive], -scores))[:k]
            yield int(names[q]), ids[alive[best]], scores[best]


def top_matches(table: DataFrame, is_query: str, k: int = 5, scale: int = 256, query_block: int = 2048,
                shard_rows: int = 1 << 14, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``is_query`` is an SQL condition on the row's ``id``.  Components become
    whole numbers, floor(scale * x), so that scores are exact; they must fit
    in a long.  Returns query_id, rank (from 1), vec_id, score; ties go to the
    smaller vec_id.  A query with fewer than k others gets all of them.

    Vectors that are null or hold null or non-finite components take no part;
    a shorter vector counts as having zeros at its end.  Repeated rows count
    once, and of several vectors under one id the best match counts.

    Queries are dealt into blocks and vectors into shards of bounded size;
    each pair of block and shard is one group, and the shards' best k are
    merged by query.
    """
    spark = table.sparkSession
    rows = (distinct_vectors(table, key, vector).where(usable(F.col("v")))
            .select("id", F.transform("v", lambda x: F.floor(x.cast("double") * scale)).alias("terms"),
                    F.expr(is_query).alias("is_query")))
    n, n_queries, width = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("terms"))).first()
    shards, blocks, width = -(-n // shard_rows) or 1, -(-n_queries // query_block) or 1, width or 0
    rows = rows.withColumn("terms", F.concat("terms", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("terms"))))

    def dealt(number: int, salt: int) -> F.Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(number)).cast("int")

    def every(number: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    asked = rows.where("is_query").select("id", "terms", F.lit(True).alias("asks"), dealt(blocks, 1).alias("block"), every(shards).alias("shard"))
    held = rows.select("id", "terms", F.lit(False).alias("asks"), every(blocks).alias("block"), dealt(shards, 2).alias("shard"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        if asks.all() or not asks.any() or not width:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        terms, ids = np.stack(group["terms"].to_numpy()), group["id"].to_numpy()
        # Doubles hold these sums exactly, and multiply faster than longs.
        if float(np.abs(terms[asks]).max()) * float(np.abs(terms).max()) * width < 2 ** 52:
            terms = terms.astype(np.float64)
        found = list(max_score(terms[asks], ids[asks], terms[~asks], ids[~asks], k))
        return pd.DataFrame({"query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
                             "vec_id": np.concatenate([i for _, i, _ in found]),
                             "score": np.concatenate([s for _, _, s in found]).astype(np.int64)})

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    found = (asked.union(held).repartition(tasks, "block", "shard").groupBy("block", "shard")
             .applyInPandas(search, "query_id long, vec_id long, score long")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
