"""Groups of spelling variants: rare words that differ by one letter from a
much more frequent one.

Words are counted, laid into k-d trees by their letter counts (one set of trees
per length), and every word searches the trees of the lengths it could reach
with one edit.  Large trees are cut into cells that tasks search apart.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.letter_tree import Node, build, code_points, in_range, leaves, letter_counts, one_edit, reach, reached
from branchlens.session import cut_lineage

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
LETTERS = "A-Za-zÀ-ÿ"
_MOST_WAITING = 1 << 18
#: Letters of the words that one tree holds.  Memory and time of a task follow from it.
_TREE_LETTERS = 1 << 21
#: Tasks that share the words which search one tree; each builds the tree.
_SEARCHERS = 4
_LEAF = 128


def word_counts(docs: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """(word, n): words of at least ``shortest`` letters that occur at least
    ``fewest`` times in the whole ``text`` column.

    A word is an unbroken run of Latin letters, A-Z taken as a-z.  Tasks add up
    their own words before the shuffle."""
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        words = "\n".join(counts).encode().translate(LOWER).decode().split("\n") if counts else []
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(run.findall(text.as_py() or ""))
                if len(counts) > _MOST_WAITING:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


_TREE = ["size", "cell", "tile", "searcher"]


class WordIndex:
    """The words of one length, searched by words of about that length."""

    def __init__(self, words: pd.DataFrame):
        words = words.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)  # a smaller number is a better form
        self.words, self.n = words["word"].to_numpy(), words["n"].to_numpy()
        self.letters = code_points(list(self.words)).reshape(len(words), -1)
        self.places = words["place"].to_numpy().view(np.uint64)
        self.tree = build(self.places, np.arange(len(words)), _LEAF)

    def near(self, asked: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """For every word in ``asked`` (all of one length): how many words are
        one edit away, and the number of the best; a number past the last if none is."""
        letters = code_points(list(asked["word"])).reshape(len(asked), -1)
        found, best = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.words))
        size, own_size = letters.shape[1], self.letters.shape[1]
        places = asked["place"].to_numpy().view(np.uint64)
        for rows, to in in_range(self.tree, self.places, places, np.arange(len(asked)), reach(size != own_size), max(1, (1 << 23) // size)):
            pair = letters[rows], self.letters[to]
            right = one_edit(*(pair if size <= own_size else pair[::-1]))
            np.add.at(found, rows[right], 1)
            np.minimum.at(best, rows[right], to[right])
        return found, best


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Searches tree after tree.  Rows come sorted by tree, and each tree's
    own words before those that ask, so only one tree is held at a time.

    Every word asks its own tree, so that results without near words are
    needed only from words of the tree's length."""
    at, own, index = None, [], None
    for batch in batches:
        for key, part in batch.groupby(_TREE, sort=False):
            if key != at:
                at, own, index = key, [], None
            if not part["asks"].all():
                own.append(part[~part["asks"]])
            for length, asked in part[part["asks"]].groupby(part["word"].str.len()):
                if own:
                    index = index or WordIndex(pd.concat(own))
                    found, best = index.near(asked)
                    some = np.flatnonzero(found)
                    forms, counts = np.full(len(asked), None, object), np.full(len(asked), None, object)
                    forms[some], counts[some] = index.words[best[some]], index.n[best[some]]
                    result = asked[["word", "n"]].assign(n_near=found, form=forms, form_n=counts)
                    yield result if length == key[0] else result.iloc[some]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n) for every row of ``words`` (word, n; no
    word twice): how many other words are one inserted, deleted or replaced
    letter away, and the most frequent of them, ties to the smaller word.
    Null and empty words are left out."""
    place = F.pandas_udf(lambda w: pd.Series(letter_counts(list(w)).view(np.int64)), "long")
    words = cut_lineage(words.where(F.length("word") > 0).select("word", "n", F.length("word").alias("size")).withColumn("place", place("word")))
    total, largest = words.groupBy("size").agg(F.count("*").alias("n"), F.sum("size").alias("letters")).agg(F.sum("n"), F.max("letters")).first()
    cells = math.ceil((largest or 0) / _TREE_LETTERS)
    # the sample only decides where trees are cut, which changes no result
    sample = np.empty(0, np.uint64)
    if cells > 1:
        sample = np.array([r["place"] for r in words.select("place").sample(min(1.0, 200 * cells / total), 7).collect()], np.int64).view(np.uint64)
    cuts = build(sample, np.arange(len(sample)), math.ceil(len(sample) / cells)) if len(sample) else Node(np.uint64(0), np.uint64(0))
    for number, leaf in enumerate(leaves(cuts)):
        leaf.rows = np.array([number])

    def cells_within(distance: int):
        def find(places: pd.Series) -> pd.Series:
            found = [[] for _ in places]
            for leaf, rows in reached(cuts, places.to_numpy().view(np.uint64), np.arange(len(places)), distance):
                for row in rows:
                    found[row].append(int(leaf.rows[0]))
            return pd.Series(found)
        return F.pandas_udf(find, "array<int>")

    own = words.withColumn("cell", cells_within(0)("place")[0])
    # one row per tree that got too large, so at most one per _TREE_LETTERS letters
    letters = own.groupBy("size", "cell").agg(F.sum("size").alias("letters")).where(F.col("letters") > 2 * _TREE_LETTERS)
    tiles = {(r["size"], r["cell"]): math.ceil(r["letters"] / _TREE_LETTERS) for r in letters.collect()}
    parts = F.lit(1)
    for (size, cell), n in tiles.items():
        parts = F.when((F.col("size") == size) & (F.col("cell") == cell), n).otherwise(parts)

    columns = [*_TREE, "asks", "word", "n", "place"]
    kept = (own.withColumn("tile", F.pmod(F.xxhash64("word"), parts).cast("int"))
            .withColumn("searcher", F.explode(F.sequence(F.lit(0), F.lit(_SEARCHERS - 1)))).withColumn("asks", F.lit(False)))
    same = words.withColumn("cell", F.explode(cells_within(reach(False))("place")))
    other = (words.withColumn("cell", F.explode(cells_within(reach(True))("place")))
             .withColumn("size", F.explode(F.array(F.col("size") - 1, F.col("size") + 1))))
    asking = (same.unionByName(other).withColumn("tile", F.explode(F.sequence(F.lit(0), parts - 1)))
              .withColumn("searcher", F.pmod(F.xxhash64("word", "size"), F.lit(_SEARCHERS)).cast("int")).withColumn("asks", F.lit(True)))
    found = (kept.select(columns).unionByName(asking.select(columns)).repartition(*_TREE).sortWithinPartitions(*_TREE, "asks")
             .mapInPandas(_search, "word string, n long, n_near long, form string, form_n long"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form")))
    return (found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for every row of ``words`` (word, n).

    ``form`` is the most frequent word one letter away, if it is at least
    ``times`` as frequent, and else null, as ``form_n``.  ``root`` is where the
    forms lead to in the end: the word itself if it has none.  Null and empty
    words are left out; an empty table gives no rows.
    """
    real = F.col("form_n") >= times * F.col("n")
    near = cut_lineage(near_words(words).select("word", "n", "n_near", F.when(real, F.col("form")).alias("form"), F.when(real, F.col("form_n")).alias("form_n")))
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # every form is ``times`` as frequent as its word, which bounds the steps to the root; each pass doubles those taken
    longest = math.log(near.agg(F.max("n")).first()[0] or 1, times)
    for _ in range(math.ceil(math.log2(max(1, longest)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
