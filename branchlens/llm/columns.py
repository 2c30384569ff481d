"""Names of columns that operators add to tables with columns of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
