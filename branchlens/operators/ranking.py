"""Row positions within a group, without gathering the group into one task.

``Window.partitionBy(group).orderBy(...)`` sends a whole group to one task,
which stalls when one group (a very large branch) holds a large share of the
rows.  Here the rows are range-partitioned on (group, order), so a large
group spans many balanced partitions; each partition numbers its rows, and a
small table of per-partition group sizes gives every partition's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.session import cut_lineage


def index_within(df: DataFrame, group_cols: list[str], order_cols: list[str],
                 index_col: str = "row_index", *, num_partitions: int | None = None,
                 max_groups: int | None = None) -> DataFrame:
    """Adds ``index_col``: the 0-based position of each row within its group
    in ``order_cols`` order.  (group, order) must identify a row.

    ``max_groups`` bounds the number of groups; with it the offsets table
    (at most partitions + groups rows) is broadcast, otherwise the planner
    chooses the join.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    # Positions depend on the partitioning, so fix it once; both uses below
    # then read the same rows, also after a lost executor.
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_part", *group_cols).agg(F.count("*").alias("_n"),
                                                     F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *group_cols, "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if max_groups is not None:
        offsets = F.broadcast(offsets)
    return (ranged.join(offsets, ["_part", *group_cols], "inner")
            .withColumn(index_col, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("int"))
            .drop("_part", "_pos", "_first", "_offset"))
