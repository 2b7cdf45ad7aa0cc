"""Word, pair and vocabulary counting over a text column.

All operators take a DataFrame with a text column and return a DataFrame; they add no
Python to the plan.  Counting is ``groupBy().count()``, which Spark runs as a partial
(map-side) aggregate, a hash shuffle of at most one row per key and partition, and a
final aggregate, so a word that is 5% (or a third) of all tokens costs one row per map
task in the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygraph.functions.tokens import line_values, pair_array, raw_token_array, strip_apostrophes

def raw_tokens(df: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per raw token (trimmed, apostrophes kept): ``keep`` columns + ``word``."""
    return df.select(*(keep or []), F.explode(raw_token_array(text)).alias("word"))


def word_tokens(df: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per word (raw token without leading/trailing apostrophes): ``keep`` + ``word``."""
    return raw_tokens(df, text, keep).withColumn("word", strip_apostrophes("word"))


def word_pairs(df: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per non-overlapping word pair of each line: ``keep`` + ``pair``.

    A text value is first cut into lines, so no pair crosses a line break.
    """
    lines = df.select(*(keep or []), F.explode(line_values(text)).alias("_line"))
    return lines.select(*(keep or []), F.explode(pair_array("_line")).alias("pair"))


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """``word, cnt``: occurrences of every distinct word."""
    return word_tokens(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def pair_count(df: DataFrame, text: str = "line") -> DataFrame:
    """``pair, cnt``: occurrences of every distinct non-overlapping pair."""
    return word_pairs(df, text).groupBy("pair").agg(F.count(F.lit(1)).alias("cnt"))


def build_vocabulary(patterns: DataFrame, text: str = "line") -> DataFrame:
    """``word, cnt``: raw-token counts of a pattern text (apostrophes kept)."""
    return raw_tokens(patterns, text).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def vocabulary(patterns: DataFrame, text: str = "line") -> DataFrame:
    """``word``: the distinct raw tokens of a pattern text."""
    return raw_tokens(patterns, text).select("word").distinct()


def keep_vocabulary(words: DataFrame, vocab: DataFrame) -> DataFrame:
    """Rows of ``words`` whose ``word`` is in ``vocab`` (exact match), as a semi-join."""
    return words.join(vocab.select("word").distinct(), "word", "left_semi")


def vocabulary_count(
    corpus: DataFrame, patterns: DataFrame, text: str = "line", pattern_text: str = "line"
) -> DataFrame:
    """``word, cnt``: corpus counts of the vocabulary words that occur at least once.

    Words are counted before they meet the vocabulary, so the join sees one row per word.
    """
    return keep_vocabulary(word_count(corpus, text), vocabulary(patterns, pattern_text))


def sort_counts(counts: DataFrame, key: str) -> DataFrame:
    """Counts in ascending UTF-8 byte order of the key (a range-partitioned sort)."""
    return counts.orderBy(key)


def top_counts(counts: DataFrame, key: str, k: int = 100, count: str = "cnt") -> DataFrame:
    """The ``k`` highest counts, descending, ties by key ascending: ``place, key, count``.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps its own top
    ``k`` and only those reach the final merge.
    """
    top = counts.orderBy(F.desc(count), F.asc(key)).limit(k)
    # only the k surviving rows reach this unpartitioned window
    place = F.row_number().over(Window.orderBy(F.desc(count), F.asc(key)))
    return top.select(place.cast("int").alias("place"), key, count)


def heavy_hitters(counts: DataFrame, must_share: float, may_share: float, count: str = "cnt") -> DataFrame:
    """Rows whose count reaches the midpoint of two shares of the total count.

    Every key with at least ``must_share`` of the total is kept and none below
    ``may_share``.  The counts come from a partial aggregate, so the shuffle holds at most
    one row per key and task; the total is a scalar subquery evaluated once.
    """
    total = counts.agg(F.sum(count)).scalar()
    return counts.where(F.col(count) >= total * F.lit((must_share + may_share) / 2))
