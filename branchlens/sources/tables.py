"""Reading the source tables with their declared schemas.

Stored Parquet is the default; the same validation applies to tables read
over JDBC and to the directory delivered as a JSON array.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchlens.session import path_join
from branchlens.sources.schemas import (ALL_SOURCES, DIMENSION_ROW_BOUNDS,
                                        SOURCE_SCHEMAS)


class SchemaMismatchError(ValueError):
    """A source lacks a declared column or stores it with another type."""

    def __init__(self, table: str, column: str, problem: str):
        super().__init__(f"source table {table!r}, column {column!r}: {problem}")
        self.table = table
        self.column = column


def validate_schema(table: str, found: StructType, declared: StructType) -> None:
    """Raise SchemaMismatchError naming the first declared column that is
    missing from ``found`` or has another type there."""
    by_name = {f.name.lower(): f for f in found.fields}
    for want in declared.fields:
        got = by_name.get(want.name.lower())
        if got is None:
            raise SchemaMismatchError(table, want.name, "missing")
        if got.dataType != want.dataType:
            raise SchemaMismatchError(
                table, want.name,
                f"stored as {got.dataType.simpleString()}, declared {want.dataType.simpleString()}")


def conform(table: str, df: DataFrame) -> DataFrame:
    """Validate a frame against the table's declared schema and keep exactly
    the declared columns, in declared order."""
    declared = SOURCE_SCHEMAS[table]
    validate_schema(table, df.schema, declared)
    by_name = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{by_name[f.name.lower()]}`").alias(f.name) for f in declared.fields])


def read_parquet_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read ``<base>/<table>.parquet`` (a file or a folder of part files)."""
    df = spark.read.parquet(path_join(base, f"{table}.parquet"))
    return conform(table, df)


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, dbtable: str | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read one relational source over JDBC, in parallel when a numeric
    partition column and its bounds are given, then validate it."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return conform(table, reader.load())


def read_directory_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the mailing directory delivered as one JSON array of objects.

    Ids are read as text whatever their JSON type, so that malformed ones
    survive to be reported; the type code is read as text and parsed with
    ``try_cast`` so that a bad value becomes NULL instead of failing the run.
    Unknown members are ignored and absent ones are NULL.  A document that is
    cut off, is no array or goes on after it fails the run, and so do several
    documents.  The directory has one object per branch, so one task parses the
    whole document.
    """
    members = ("id", "branch_name", "branch_email", "branch_type")
    strict = {"mode": "FAILFAST"}
    # an empty file has no row, but must fail like any other broken document
    document = spark.read.text(path, wholetext=True).agg(F.count("*").alias("documents"), F.coalesce(F.first("value"), F.lit("")).alias("value")).select(
        "documents", F.ltrim(F.regexp_replace("value", "^\\ufeff?\\s+|^\\ufeff", "")).alias("json"))
    # the parser stops at the end of a value; as the only member of an object and
    # the only element of an array, the text can't hold more than one
    row = "array<struct<" + ",".join(f"{m}:string" for m in members) + ">>"
    parsed = F.from_json(F.concat(F.lit('{"directory":'), "json", F.lit("}")), f"directory {row}", strict)["directory"]
    elements = F.size(F.from_json(F.concat(F.lit("["), "json", F.lit("]")), "array<string>", strict))
    broken = F.raise_error(F.lit("the branch directory is not a single JSON array"))
    checked = (F.when((F.col("documents") > 1) | ~F.col("json").startswith("["), broken).when(elements == 1, parsed).otherwise(broken))
    return document.select(F.inline(checked)).select(*members[:3], F.col("branch_type").try_cast("int").alias("branch_type"))


@dataclass
class SourceTables:
    """The validated source tables of one run.

    ``dim(name)`` returns a dimension table marked for broadcast once its row
    count has been checked against its bound (``DIMENSION_ROW_BOUNDS``); a
    larger one is returned unmarked and joined by shuffle.  All dimensions
    are checked together, once.
    """

    frames: dict[str, DataFrame]
    row_counts: dict[str, int] = field(default_factory=dict)
    _dims: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]

    def __contains__(self, name: str) -> bool:
        return name in self.frames

    def dim(self, name: str) -> DataFrame:
        if name not in self._dims:
            self._check_dimensions()
        return self._dims[name]

    def _check_dimensions(self) -> None:
        """Counts the rows of every loaded dimension in one job (Parquet
        answers from its footers) and marks those within their bound for
        broadcast."""
        names = [n for n in self.frames if n in DIMENSION_ROW_BOUNDS and n not in self._dims]
        if not names:
            return
        missing = [n for n in names if n not in self.row_counts]
        if missing:
            tagged = reduce(DataFrame.unionByName,
                            [self.frames[n].select(F.lit(n).alias("table")) for n in missing])
            self.row_counts.update(dict(tagged.groupBy("table").count().collect()))
        found = self.row_counts
        for n in names:
            small = found.get(n, 0) <= DIMENSION_ROW_BOUNDS[n]
            self._dims[n] = F.broadcast(self.frames[n]) if small else self.frames[n]

    def is_small(self, name: str) -> bool:
        """Whether a dimension passed its size check."""
        return self.dim(name) is not self.frames[name]

    def replace(self, **frames: DataFrame) -> "SourceTables":
        merged = dict(self.frames)
        merged.update(frames)
        kept = {n: c for n, c in self.row_counts.items() if n not in frames}
        return SourceTables(merged, kept)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.frames.values())).sparkSession


def load_sources(spark: SparkSession, base: str, tables: tuple[str, ...] = ALL_SOURCES) -> SourceTables:
    """Read and validate the named source tables stored as Parquet under
    ``base``.  Footers are read concurrently; a mismatch in any table stops
    the load."""
    def load(table: str):
        df = read_parquet_table(spark, base, table)
        # dimensions are counted while the other footers are read
        return df, (df.count() if table in DIMENSION_ROW_BOUNDS else None)

    with ThreadPoolExecutor(max_workers=min(len(tables), 10) or 1) as pool:
        loaded = list(pool.map(load, tables))
    counts = {t: n for t, (_, n) in zip(tables, loaded) if n is not None}
    return SourceTables({t: df for t, (df, _) in zip(tables, loaded)}, counts)
