"""Near-duplicate embedding vectors: spherical k-means cells, blocked cosine
products within each cell, and one representative per group."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.components import LocalGroups
from branchlens.llm.vectors import distinct_vectors, usable
from branchlens.operators.components import connected_components
from branchlens.session import cut_lineage

_ROWS_AT_ONCE = 512


def spherical_means(sample: np.ndarray, cells: int, passes: int = 8, seed: int = 7) -> np.ndarray:
    """Unit-length centres of the cells, fitted to unit-length vectors."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(passes):
        home = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicates(table: DataFrame, threshold: float = 0.95, sample_rows: int = 20_000, most_cells: int = 2048,
                    tile_rows: int = 1 << 12, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links every pair of vectors with a cosine of at least ``threshold``.

    Returns one row per vector: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable over links, its own
    included) and kept (vec_id = component_id).  Vectors that are null, zero,
    or hold null or non-finite components link with nothing; vectors of
    different lengths don't link with each other.  Repeated rows count once.

    The centres of the cells are fitted to at most ``sample_rows`` vectors;
    every vector is then assigned.  A vector belongs to its nearest centre's
    cell and also visits each cell whose border lies within half the largest
    distance of a linked pair.  Of two linked vectors on both sides of a
    border, at least one is that close to it, so no pair is missed.  Equal
    vectors are merged before, and large cells are cut into tiles.
    """
    spark = table.sparkSession
    rows = cut_lineage(distinct_vectors(table, key, vector).withColumn(
        "links", usable(F.col("v")) & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False))))
    classes = (rows.where("links").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    classes = cut_lineage(classes)
    widths = [r["w"] for r in classes.select(F.size("v").alias("w")).distinct().collect()]  # the lengths that vectors have
    parts = [_links(classes.where(F.size("v") == w), threshold, sample_rows, most_cells, tile_rows) for w in widths]
    if parts:
        found = parts[0]
        for more in parts[1:]:
            found = found.union(more)
        found = cut_lineage(found)
    else:
        found = spark.createDataFrame([], "a long, b long, n long")
    counts = found.where("n is not null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("n is null").select("a", "b")).withColumnRenamed("node", "id")
    merged = (classes.join(counts, "id", "left").join(groups, "id", "left")
              .select(F.col("v").alias("class"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    linked = rows.where("links").join(merged, F.col("v") == F.col("class")).select("id", "n_links", "component_id")
    alone = rows.where("not links").select("id", F.lit(0).cast("long"), F.col("id"))
    return linked.union(alone).select(F.col("id").alias("vec_id"), "n_links", "component_id",
                                      (F.col("id") == F.col("component_id")).alias("kept"))


def _links(classes: DataFrame, threshold: float, sample_rows: int, most_cells: int, tile_rows: int) -> DataFrame:
    """(a, null, n): vector a has n more links; (a, b, null): a and b are in one group."""
    spark = classes.sparkSession
    total = classes.count()
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toPandas()["v"]
    centres = spherical_means(_unit(sample), min(most_cells, max(1, round(math.sqrt(total) / 2))))
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) / 2 + 1e-9

    @F.pandas_udf("array<int>")
    def cells_of(vectors: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(vectors), 4096):
            near = _unit(vectors[at:at + 4096]) @ centres.T
            home = np.argmax(near, axis=1)
            best = near[np.arange(len(near)), home]
            visits = best[:, None] - near <= reach * apart[home]
            visits[np.arange(len(near)), home] = False
            found += [np.r_[h, np.flatnonzero(v)].astype(np.int32) for h, v in zip(home, visits)]
        return pd.Series(found)

    placed = cut_lineage(classes.withColumn("cells", cells_of("v")))
    members = placed.withColumn("cell", F.explode("cells")).withColumn("at_home", F.col("cell") == F.get("cells", F.lit(0)))
    sizes = members.groupBy("cell").agg(  # one row per cell, most_cells at most
        F.ceil(F.count_if("at_home") / tile_rows).cast("int").alias("home_tiles"),
        F.ceil(F.count("*") / (2 * tile_rows)).cast("int").alias("tiles"))
    members = members.join(F.broadcast(sizes), "cell").where("home_tiles > 0")

    def tile(salt: int, number: str) -> F.Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.col(number)).cast("int")

    def every(number: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    own = members.where("at_home").select("cell", tile(1, "home_tiles").alias("i"), every("tiles").alias("j"), F.lit(True).alias("own"), "id", "v", "copies", "cells")
    others = members.select("cell", every("home_tiles").alias("i"), tile(2, "tiles").alias("j"), F.lit(False).alias("own"), "id", "v", "copies",
                            F.slice("cells", 1, 1).alias("cells"))  # only its home is needed

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        x, y = group[group["own"]], group[~group["own"]]
        if not len(x) or not len(y):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        cell, x_ids, y_ids = group["cell"].iloc[0], x["id"].to_numpy(), y["id"].to_numpy()
        ids, place = np.unique(np.r_[x_ids, y_ids], return_inverse=True)
        x_place, y_place = place[:len(x)], place[len(x):]
        groups, counts = LocalGroups(ids), np.zeros(len(ids), np.int64)
        a, b = _unit(x["v"]), _unit(y["v"])
        x_copies, y_copies = x["copies"].to_numpy(), y["copies"].to_numpy()
        y_home = np.array([c[0] for c in y["cells"]])
        visits = np.zeros((len(x), len(centres)), bool)
        for r, c in enumerate(x["cells"]):
            visits[r, c] = True
        for at in range(0, len(x), _ROWS_AT_ONCE):
            part = slice(at, at + _ROWS_AT_ONCE)
            hits = (a[part] @ b.T >= threshold) & (x_ids[part, None] != y_ids[None, :])
            if not hits.any():
                continue
            np.add.at(counts, x_place[part], hits @ y_copies)
            # A visitor counts a link here only if the other doesn't visit the
            # visitor's own cell, where the link would count again.
            np.add.at(counts, y_place, x_copies[part] @ (hits & (y_home != cell) & ~visits[part][:, y_home]))
            for r in np.flatnonzero(hits.any(axis=1)):
                groups.link(int(x_place[at + r]), y_place[hits[r]])
        some = counts > 0
        left, right = groups.links()
        return pd.DataFrame({"a": np.r_[ids[some], left], "b": pd.array([None] * some.sum() + right.tolist(), "Int64"),
                             "n": pd.array(counts[some].tolist() + [None] * len(left), "Int64")})

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return own.union(others).repartition(tasks, "cell", "i", "j").groupBy("cell", "i", "j").applyInPandas(compare, "a long, b long, n long")
