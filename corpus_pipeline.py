"""Cleans a corpus and packs it into training sequences, one stage after another.

Every stage takes (spark, docs, folder), where ``docs`` has the columns of
``documents`` and ``folder`` holds the corpus tables, and decides on the whole
text of all documents that the stages before it kept.  Its result is written
as Parquet in the run's own folder and read again for the next stage, so that
a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.llm import bin_completion, quality, secrets, simhash, toxicity
from branchlens.llm.columns import unused_name
from branchlens.llm.queries import table
from branchlens.session import run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not."""
    grammar = toxicity.train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    score = unused_name(docs, "toxicity")
    return toxicity.with_toxicity(docs, grammar, score).where(F.col(score) < 0.5).select(docs.columns)


def without_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents whose probability of good quality is below 0.3."""
    network = quality.train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    score = unused_name(docs, "quality")
    return quality.with_quality(docs, network, score).where(F.col(score) >= 0.3).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return simhash.one_per_group(docs, words=4, radius=4)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces passwords, keys and tokens by their kind."""
    return secrets.without_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids and their places in sequences of 1024."""
    return bin_completion.packed_pieces(docs, capacity=1024, end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("quality classifier", without_poor),
    ("near-duplicates", without_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns what the last one gives."""
    docs, to = table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{to}/{number}")
        docs = spark.read.parquet(f"{to}/{number}")
    return docs
