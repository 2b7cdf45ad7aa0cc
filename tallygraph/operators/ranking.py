"""Top-k cuts and rank labelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_ranked(ranks: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (a TakeOrderedAndProject: per-task top-k, then a merge)."""
    return ranks.orderBy(*order).limit(k)


def one_title_per_id(named: DataFrame, title: str = "title") -> DataFrame:
    """``id, title``: the smallest (binary) title of each id."""
    return named.groupBy("id").agg(F.min(title).alias("title"))


def attach_ranks(vertices: DataFrame, ranks: DataFrame) -> DataFrame:
    """``vertices`` with ``rank`` (left join on ``id``); a vertex without a rank gets 0.0."""
    return vertices.join(ranks.select("id", "rank"), "id", "left").withColumn("rank", F.coalesce("rank", F.lit(0.0)))


def label_ranks(titles: DataFrame, ranks: DataFrame) -> DataFrame:
    """``id, title, rank`` for ids that have both a title and a rank (inner join on ``id``)."""
    return ranks.select("id", "rank").join(titles.select("id", "title"), "id").select("id", "title", "rank")


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, salt_column: str, buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a ``place`` column (1..k).

    Two phases so that one huge group is not sorted by one task: rows are first ranked
    within ``(group, hash(salt_column) mod buckets)`` and only each bucket's first ``k``
    survive; the final ranking per group then sees at most ``k * buckets`` rows.
    ``order`` must be a total order (end it with a unique column) for a stable result.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_column), F.lit(buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_p", F.row_number().over(first)).where(F.col("_p") <= k).drop("_p", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    placed = candidates.withColumn("place", F.row_number().over(final)).where(F.col("place") <= k)
    return placed.withColumn("place", F.col("place").cast("int"))
