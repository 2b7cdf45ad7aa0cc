"""Words that follow each other more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.tokens import line_values, word_array

MIN_SCORE = 10.83  # a higher score has a chance of less than 1 in 1,000 for independent words


def neighbour_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """``first, second, cnt``: how often each word is followed by each other word within a line."""
    words = lines.select(F.explode(line_values(text)).alias("line")).select(word_array("line").alias("w")).where(F.size("w") > 1)
    both = F.arrays_zip(F.expr("slice(w, 1, size(w) - 1)").alias("first"), F.expr("slice(w, 2, size(w) - 1)").alias("second"))
    return words.select(F.inline(both)).groupBy("first", "second").agg(F.count("*").alias("cnt"))


def log_likelihood(cnt: Column, first: Column, second: Column, total: Column) -> Column:
    """Log-likelihood ratio of a pair seen ``cnt`` times whose words start and end ``first`` and ``second`` of ``total`` pairs."""
    cells = [
        (cnt, first * second),
        (first - cnt, first * (total - second)),
        (second - cnt, (total - first) * second),
        (total - first - second + cnt, (total - first) * (total - second)),
    ]
    terms = [F.when(seen > 0, seen * F.log(seen / (product / total))).otherwise(0.0) for seen, product in cells]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def collocations(pairs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``first, second, cnt, score`` of the pairs seen more often than expected, scored at least ``min_score``.

    ``pairs`` (``first, second, cnt``) is read three times, so it should be stored.  The totals have
    one row per word; a word with very many partners is a large group of rows on the other side only,
    which adaptive execution splits.
    """
    starts = pairs.groupBy("first").agg(F.sum("cnt").cast("double").alias("a"))
    ends = pairs.groupBy("second").agg(F.sum("cnt").cast("double").alias("b"))
    total = pairs.agg(F.sum("cnt").cast("double")).scalar()
    joined = pairs.join(starts, "first").join(ends, "second").withColumn("n", total)
    seen = F.col("cnt").cast("double")
    scored = joined.where(seen > F.col("a") * F.col("b") / F.col("n"))
    scored = scored.withColumn("score", log_likelihood(seen, F.col("a"), F.col("b"), F.col("n")))
    return scored.where(F.col("score") >= min_score).select("first", "second", "cnt", "score")
