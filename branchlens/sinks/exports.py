"""Export jobs: the per-branch CSV files of the summary and the progress,
written for every branch with activity and read back from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from branchlens.operators import activity as act_ops
from branchlens.operators import progress as prog_ops
from branchlens.operators import summary as sum_ops
from branchlens.params import ReportParams
from branchlens.session import path_join, run_dir
from branchlens.sinks.csv import CSV_OPTIONS, write_progress_csv, write_summary_csv
from branchlens.sources.schemas import DIMENSION_ROW_BOUNDS, RELATIONAL_SOURCES
from branchlens.sources.tables import load_sources

VISIT_TABLES = ("lessons_followup", "users_new", "lessons_mapping", "branch", "branch_types",
                "tracks", "track_name")


def read_branch_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads a per-branch CSV export back, all values as text, with the
    branch id from the folder name.  The unnamed first column is ``_c0``.  An
    export without branches has no rows."""
    schema = StructType([StructField(c, StringType()) for c in ("_c0", *columns[1:])] + [StructField("branch_id", IntegerType())])
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def summary_csv_export(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Writes every branch's summary CSV and returns the rows read back."""
    p = params or ReportParams()
    src = load_sources(spark, source_dir, VISIT_TABLES)
    out = output_dir or path_join(run_dir(spark, "summary_csv"), "csv")
    columns = write_summary_csv(sum_ops.branch_summary(act_ops.build_activity(src, p, with_roles=False), p), out, p)
    return read_branch_csv(spark, out, columns)


def progress_csv_export(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Writes every branch's progress CSV and returns the rows read back."""
    p = params or ReportParams()
    src = load_sources(spark, source_dir, RELATIONAL_SOURCES)
    bound = DIMENSION_ROW_BOUNDS["branch"] if src.is_small("branch") else None
    progress = prog_ops.learner_progress(act_ops.build_activity(src, p), p, max_branches=bound)
    out = output_dir or path_join(run_dir(spark, "progress_csv"), "csv")
    columns = write_progress_csv(progress, out, p)
    return read_branch_csv(spark, out, columns)
