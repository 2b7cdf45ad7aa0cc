"""Small helpers shared by the query plans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_row(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row (a union, no join)."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.agg(*[F.max(c).alias(c) for c in columns])
