"""What changed between two snapshots of one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key whose row was added, changed or removed: the keys,
    ``change``, and ``columns``, the names of the columns that differ (NULL for
    added and removed rows).  Both snapshots have the same columns and no key
    twice; a value and NULL differ, two NULLs don't."""
    values = [c for c in new.columns if c not in keys]

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct(*values).alias(name))

    same_key = reduce(lambda a, b: a & b, [F.col(f"old_{k}") == F.col(f"new_{k}") for k in keys])
    both = side(old, "old").join(side(new, "new"), same_key, "full")
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    return (both.select(*[F.coalesce(f"new_{k}", f"old_{k}").alias(k) for k in keys], change.alias("change"),
                        F.when(change == "changed", differing).alias("columns"))
            .where("change is not null"))
