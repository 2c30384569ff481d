"""Connected components of a table of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.session import cut_lineage


def _towards_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Links every neighbour of a node to the smallest node around it.

    ``keep_larger`` moves only the neighbours larger than the node, otherwise
    only the smaller ones and the node itself.  The minimum is combined before
    the shuffle and joined back, so that a node with very many neighbours is
    spread over several tasks.
    """
    if keep_larger:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = sides.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a") if keep_larger else F.lit(True)).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not keep_larger:
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is
    its smallest node.

    Alternates the two star operations of Kiveris et al. (Connected Components
    in MapReduce and Beyond, 2014) until the links are stars around the
    smallest nodes.  Every pass is written to the shared checkpoint folder.
    No links give no rows.
    """
    links = cut_lineage(links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        links = cut_lineage(_towards_smallest(_towards_smallest(links, keep_larger=True), keep_larger=False))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b"), F.col("b")).distinct()))
