"""The operators of this package applied to a folder of corpus tables
(``documents``, ``labels``, ``embeddings``), with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.llm import (bin_completion, licenses, piece_encoding, quality, secrets, simhash, token_counts, token_matrices, topk, toxicity,
                            vector_dedup, whitening)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word SimHash fingerprints differ in at most 4 bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=4, radius=4)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every 50th vector with all others."""
    return topk.top_matches(table(spark, folder, "embeddings"), "id % 50 = 0", k=5, scale=256)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embedding vectors with a cosine of at least 0.95."""
    return vector_dedup.near_duplicates(table(spark, folder, "embeddings"), threshold=0.95)


def token_id_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed matrices of token ids."""
    return token_matrices.packed_matrices(table(spark, folder, "documents"), capacity=1024)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a
    checksum of its ids."""
    packed = bin_completion.packed_pieces(table(spark, folder, "documents"), capacity=1024, end_id=2)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def licenses_named(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    return licenses.license_scan(table(spark, folder, "documents"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets that each document holds, by place."""
    return secrets.secret_scan(table(spark, folder, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), least=0.3)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), least=0.5)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded with a SentencePiece vocabulary, and decoded again."""
    return piece_encoding.encoded(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding vector on the eight leading components, in steps of 1/1024."""
    return whitening.whitened(table(spark, folder, "embeddings"), components=8, scale=1024, offset=100_000)


def tokens_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether they are more than 4096."""
    return token_counts.token_counts(table(spark, folder, "documents"), limit=4096)
