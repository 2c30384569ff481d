"""A typed snapshot of every source table for one run.

All sources are validated against their declared schemas before anything
is written, so a mismatch in any table leaves no snapshot behind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.session import path_join, run_concurrently, run_dir
from branchlens.sources.schemas import ALL_SOURCES
from branchlens.sources.tables import load_sources


def source_snapshot(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                    tables: tuple[str, ...] = ALL_SOURCES) -> DataFrame:
    """Validates and lands every source under ``output_dir/<table>``;
    returns one row per table with the number of rows landed."""
    src = load_sources(spark, source_dir, tables)
    out = output_dir or run_dir(spark, "snapshot")
    run_concurrently(*[
        (lambda t=t: src[t].write.mode("overwrite").parquet(path_join(out, t))) for t in tables])
    counts = [spark.read.parquet(path_join(out, t)).agg(F.count("*").alias("rows"))
              .select(F.lit(t.lower()).alias("table_name"), "rows") for t in tables]
    return reduce(DataFrame.unionByName, counts)
