"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits: each bit takes the majority over the XXH64 hashes
of the text's word shingles.  Texts whose fingerprints differ in few bits are
linked; the comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.components import LocalGroups
from branchlens.operators.components import connected_components
from branchlens.session import cut_lineage

SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, words: int = 4) -> int:
    """The 64-bit fingerprint of a text, as an unsigned number.

    A-Z count as a-z; words are runs of anything but ASCII white space.  A
    text with fewer than ``words`` words is one shingle; one without words
    (null, empty, blank) has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = np.r_[0, ends[:-1]]
    width = min(words, len(parts))
    total = len(parts) - width + 1
    ends = ends[width - 1:] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _SHINGLES_AT_ONCE):
        spans = zip(starts[at:at + _SHINGLES_AT_ONCE].tolist(), ends[at:at + _SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def with_fingerprint(docs: DataFrame, words: int = 4, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint as a long holding the same 64 bits."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(to, prints(F.col(text)))


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first row of a, first row of b, hits) for blocks of the tile pair.

    Both tiles are ordered by the bits set in the upper half.  The numbers of
    set bits in both halves together can't differ by more than the radius, so
    only that stretch of ``b`` is compared.
    """
    high = np.uint64(32)
    bits = [np.bitwise_count(x >> high).astype(int) for x in (a, b)]
    low = [np.bitwise_count(x).astype(int) - h for x, h in zip((a, b), bits)]
    for h in np.unique(bits[0]):
        first, last = np.searchsorted(bits[0], [h, h + 1])
        rest = low[0][first:last]
        near = (np.abs(bits[1] - h) + np.maximum(0, np.maximum(rest.min() - low[1], low[1] - rest.max()))) <= radius
        if not near.any():
            continue
        start, end = np.flatnonzero(near)[[0, -1]] + [0, 1]
        step = max(1, _PAIRS_AT_ONCE // (end - start))
        for i in range(first, last, step):
            differing = np.bitwise_count(a[i:min(i + step, last), None] ^ b[None, start:end])
            hits = differing <= radius
            if hits.any():
                yield i, start, hits


def near_groups(prints: DataFrame, radius: int = 4, tile_rows: int = 1 << 17,
                fingerprint: str = "fingerprint", item: str = "doc_id") -> DataFrame:
    """(fingerprint, component_id) for every distinct fingerprint.

    Fingerprints at ``radius`` or fewer differing bits are linked, and
    ``component_id`` is the smallest item reachable over links.  Equal
    fingerprints are merged first.  The rest is cut into tiles of about
    ``tile_rows`` fingerprints with the same number of set bits; tile pairs
    whose numbers differ by more than the radius can't hold a link and are
    skipped, every other pair is compared whole in one task.
    """
    spark = prints.sparkSession
    classes = cut_lineage(prints.groupBy(F.col(fingerprint).alias("fp")).agg(F.min(item).alias("id"))
                          .withColumn("ones", F.bit_count("fp").cast("int")))
    sizes = {r["ones"]: r["count"] for r in classes.groupBy("ones").count().collect()}  # at most 65 rows
    tiles_of = F.array(*[F.lit(-(-sizes.get(n, 0) // tile_rows)) for n in range(65)])
    tiles = (classes.withColumn("tile", F.pmod(F.xxhash64("fp"), F.get(tiles_of, F.col("ones"))).cast("int"))
             .groupBy("ones", "tile").agg(F.collect_list("fp").alias("fps"), F.collect_list("id").alias("ids")))

    def partners(first: int, last: int) -> F.Column:
        return F.flatten(F.transform(
            F.sequence(F.greatest(F.lit(0), F.col("ones") + first), F.least(F.lit(64), F.col("ones") + last)),
            lambda n: F.transform(F.filter(F.sequence(F.lit(0), F.get(tiles_of, n)), lambda t: t < F.get(tiles_of, n)),
                                  lambda t: F.struct(n.alias("ones"), t.cast("int").alias("tile")))))

    own = F.struct("ones", "tile")
    left = tiles.withColumn("other", F.explode(partners(0, radius))).where(F.col("other") >= own).select(own.alias("x"), F.col("other").alias("y"), F.lit(0).alias("side"), "fps", "ids")
    right = tiles.withColumn("other", F.explode(partners(-radius, 0))).where(F.col("other") < own).select(F.col("other").alias("x"), own.alias("y"), F.lit(1).alias("side"), "fps", "ids")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for fps, ids in zip(*(rows.sort_values("side")[c] for c in ("fps", "ids"))):
            fps, ids = np.asarray(fps, np.int64).view(np.uint64), np.asarray(ids, np.int64)
            order = np.argsort(np.bitwise_count(fps >> np.uint64(32)), kind="stable")
            sides.append((fps[order], ids[order]))
        (a, a_ids), (b, b_ids) = sides[0], sides[-1]
        groups = LocalGroups(a_ids if len(sides) == 1 else np.r_[a_ids, b_ids])
        places = np.arange(len(b)) + (0 if len(sides) == 1 else len(a))
        for i, start, hits in _near(a, b, radius):
            groups.link_matrix(hits, i, places[start:])
        return pd.DataFrame(dict(zip("ab", groups.links())))

    # The comparison is heavy for its few bytes, so the number of partitions is stated.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    links = left.union(right).repartition(tasks, "x", "y").groupBy("x", "y").applyInPandas(compare, "a long, b long")
    found = connected_components(links)
    return (classes.join(found, classes["id"] == found["node"], "left")
            .select(F.col("fp").alias(fingerprint), F.coalesce("component", "id").alias("component_id")))


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  Repeated rows give repeated rows of the result;
    rows without a doc_id are left out, as they can't be named.  An empty
    table gives an empty result.
    """
    prints = cut_lineage(with_fingerprint(docs.where("doc_id is not null").select("doc_id", "text"), words).select("doc_id", "fingerprint"))
    groups = near_groups(prints, radius)
    return (prints.join(groups, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame, words: int = 4, radius: int = 4, most_sent: int = 1 << 23) -> DataFrame:
    """The documents that stand for their group of near-duplicates: those with
    the smallest doc_id.  Of rows that repeat a kept doc_id one stays, and rows
    without a doc_id stay, as they belong to no group.

    The decision is made on ids alone.  Texts then pass by without a shuffle
    while the ids that lose something are at most ``most_sent``, which every
    task gets; beyond that they are joined by shuffle."""
    marks = cut_lineage(near_duplicates(docs, words, radius).groupBy("doc_id")
                        .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept"), (F.count("*") > 1).alias("repeated"))
                        .where("repeated or not kept"))
    sent, repeated = marks.agg(F.count("*"), F.count_if("kept")).first()
    send = F.broadcast if sent <= most_sent else lambda ids: ids
    single = docs.join(send(marks.select("doc_id")), "doc_id", "left_anti")
    if repeated:
        single = single.unionByName(docs.join(send(marks.where("kept").select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return single.select(docs.columns)
