"""Plain-text sinks.

Every sink uses Spark's default ``errorifexists`` save mode, so writing into an existing
output folder fails instead of overwriting it.  Count files are written as many part
files in ascending key order (a range-partitioned sort, no single-task bottleneck);
top-k reports are bounded by k and are written as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.operators.text import sort_counts


def _as_text(value) -> F.Column:
    return F.coalesce(value.cast("string"), F.lit("null"))


def write_counts(counts: DataFrame, path: str, key: str | None = None, count: str = "cnt") -> None:
    """``key<TAB>count`` lines in ascending UTF-8 byte order of the key."""
    key = key or counts.columns[0]
    (
        sort_counts(counts, key)
        .select(F.concat_ws("\t", F.col(key), F.col(count).cast("string")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_vertices(titles: DataFrame, path: str, title: str = "title") -> None:
    """One title per line, without ids."""
    titles.select(F.col(title).alias("value")).write.mode("errorifexists").text(path)


def write_edges(edges: DataFrame, path: str) -> None:
    """``src<TAB>dst`` lines; repeated edges stay repeated."""
    edges.select(F.concat_ws("\t", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def write_quarantine(lines: DataFrame, path: str) -> None:
    """``file<TAB>line number<TAB>line`` of lines that cannot be read."""
    lines.select(F.concat_ws("\t", "file", F.col("line_no").cast("string"), "line").alias("value")).write.text(path)


def write_ranking(ranked: DataFrame, path: str, title: str = "title", rank: str = "rank") -> None:
    """``(title,rank)`` lines in rank order (descending), one file."""
    line = F.concat(F.lit("("), _as_text(F.col(title)), F.lit(","), F.col(rank).cast("string"), F.lit(")"))
    _write_ordered(ranked, line, path, rank, title)


def write_ranking_rank_first(ranked: DataFrame, path: str, title: str = "title", rank: str = "rank") -> None:
    """``(rank,title)`` lines in rank order; a missing title prints as ``null``."""
    line = F.concat(F.lit("("), F.col(rank).cast("string"), F.lit(","), _as_text(F.col(title)), F.lit(")"))
    _write_ordered(ranked, line, path, rank, title)


def write_directory_report(ranked: DataFrame, path: str) -> None:
    """``NAME<TAB> Country: C<TAB> Website: W<TAB> Weights:RANK`` lines in rank order."""
    line = F.concat(
        _as_text(F.col("name")),
        F.lit("\t Country: "),
        _as_text(F.col("country")),
        F.lit("\t Website: "),
        _as_text(F.col("website")),
        F.lit("\t Weights:"),
        F.col("rank").cast("string"),
    )
    _write_ordered(ranked, line, path, "rank", "name")


def _write_ordered(ranked: DataFrame, line, path: str, rank: str, tie: str) -> None:
    (
        ranked.select(line.alias("value"), F.col(rank).alias("_rank"), F.col(tie).alias("_tie"))
        .coalesce(1)
        .sortWithinPartitions(F.desc("_rank"), F.asc_nulls_first("_tie"))
        .select("value")
        .write.mode("errorifexists")
        .text(path)
    )
