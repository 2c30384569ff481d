"""Study sessions kept current as visits arrive.

The table behind the stream holds stretches of study.  Visits of a learner that
fall within the same pause-long piece of the clock always belong to one session,
so at most one stretch is kept for each piece, however many visits there are.  A
batch is reduced to its stretches, and those of all batches are merged when the
table is read: a late visit extends the stretch next to it, or joins two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from branchlens.operators.activity import eligible_users, visit_days
from branchlens.operators.sessions import SESSION_GAP, joined_parts
from branchlens.params import ReportParams
from branchlens.session import run_dir
from branchlens.sources.tables import SourceTables, load_sources
from branchlens.streaming.activity_stream import STATIC_TABLES, run_to_table, stored_visits_glob, visit_stream
from branchlens.streaming.changelog import dealt_by

STRETCHES = StructType([StructField(c, LongType()) for c in ("user_id", "started_at", "ended_at")])


def merged_stretches(stretches: DataFrame, gap: int) -> DataFrame:
    """Stretches of a learner made one where they begin in the same piece of the
    clock: such beginnings are at most ``gap`` seconds apart."""
    piece = F.floor(F.col("started_at") / (gap + 1)).alias("_piece")
    return (stretches.groupBy("user_id", piece)
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")).drop("_piece"))


def session_stretches(visits: DataFrame, src: SourceTables, params: ReportParams, gap: int) -> DataFrame:
    """The stretches of study in a batch of visits."""
    counted = visit_days(src, params, date_range=False, visits=visits)
    return merged_stretches(counted.select("user_id", F.col("visited_at").alias("started_at"), F.col("visited_at").alias("ended_at")), gap)


def run_study_sessions(spark: SparkSession, visits_path: str, src: SourceTables, params: ReportParams, out: str,
                       *, gap: int = SESSION_GAP, max_files_per_trigger: int | None = None) -> DataFrame:
    """Processes the visit files under ``visits_path`` that the checkpoint in
    ``out`` hasn't seen, and returns all sessions so far: user_id, branch_id,
    started_at and ended_at (epoch seconds).  Runs into the same ``out`` have the
    same ``gap``."""
    # by learner at once, as sessions are joined within a learner
    stretches = run_to_table(visit_stream(spark, visits_path, max_files_per_trigger), out,
                             lambda rows: merged_stretches(dealt_by(rows, "user_id"), gap), STRETCHES,
                             reduce=lambda visits: session_stretches(visits, src, params, gap))
    return (joined_parts(stretches, ["user_id"], gap).join(eligible_users(src, params).select("user_id", "branch_id"), "user_id")
            .select("user_id", "branch_id", "started_at", "ended_at"))


def streaming_study_sessions(spark: SparkSession, source_dir: str, params: ReportParams | None = None,
                             output_dir: str | None = None) -> DataFrame:
    """Study sessions over all stored visits, kept by a streaming query."""
    src = load_sources(spark, source_dir, STATIC_TABLES)
    return run_study_sessions(spark, stored_visits_glob(source_dir), src, params or ReportParams(),
                              output_dir or run_dir(spark, "streaming_study_sessions"))
