"""How alike two names are, whatever their word order, case and spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def letter_pairs(name: str) -> Column:
    """The distinct pairs of neighbouring characters within the name's words,
    sorted.  White space of any script separates words."""
    words = F.filter(F.split(F.lower(name), r"[\p{IsWhite_Space}]+"), lambda w: F.length(w) > 1)
    pairs = F.transform(words, lambda w: F.transform(F.sequence(F.lit(1), F.length(w) - 1), lambda i: F.substring(w, i, 2)))
    return F.array_sort(F.array_distinct(F.flatten(pairs)))
