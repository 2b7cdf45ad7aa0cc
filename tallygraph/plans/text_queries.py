"""Word statistics over the ``corpus_lines`` and ``pattern_lines`` tables.

``corpus_lines`` holds delivered lines: a ``line_id`` may be delivered more than once,
and such copies are identical rows.  Queries that count "the corpus as delivered" use
every row; queries that count each line once deduplicate on ``line_id`` first, removing
copies inside each task before the shuffle so that a line delivered very many times costs
one shuffled row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.tokens import line_values, pair_array_of_words, word_array
from tallygraph.operators import text as T
from tallygraph.operators.collocations import MIN_SCORE, collocations, neighbour_counts
from tallygraph.operators.concordance import concordance, numbered_lines
from tallygraph.operators.ranking import top_k_per_group
from tallygraph.plans.combine import single_row
from tallygraph.session import reliable_checkpoint
from tallygraph.sources.tables import read_table
from tallygraph.sources.text_files import parse_count_lines

LATE_AFTER_MICROS = 2 * 3600 * 1_000_000
# Relative standard deviation of the HyperLogLog++ sketches (about 16K registers each).
DISTINCT_SKETCH_RSD = 0.01
# Shares of all words that decide which words a heavy-hitter report must / may contain.
HEAVY_MUST_SHARE = 0.001
HEAVY_MAY_SHARE = 0.0005


def corpus(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    """The corpus; a scan with fewer splits than cores is spread before tokenising.

    Queries that de-duplicate lines first pass ``spread=False``: their shuffle already
    spreads the rows.
    """
    return read_table(spark, folder, "corpus_lines", spread=spread)


def patterns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pattern_lines")


def distinct_lines(corpus_df: DataFrame, *extra: str) -> DataFrame:
    """One row per ``line_id`` (copies are identical rows).

    ``distinct`` removes copies inside each task before the shuffle, so a line delivered
    a huge number of times costs at most one shuffled row per task.
    """
    cols = ["line_id", "line", *extra]
    return corpus_df.select(*cols).distinct()


# --- counts over the corpus as delivered -------------------------------------------------


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word in every delivered line: ``word, cnt``."""
    return T.word_count(corpus(spark, folder).select("line"))


def pair_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every non-overlapping word pair: ``pair, cnt``."""
    return T.pair_count(corpus(spark, folder).select("line"))


def vocabulary_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus counts of the pattern vocabulary's words: ``word, cnt``."""
    return T.vocabulary_count(corpus(spark, folder).select("line"), patterns(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent words: ``place, word, cnt``."""
    return T.top_counts(word_count_job(spark, folder), "word", 100)


def top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent pairs: ``place, pair, cnt``."""
    return T.top_counts(pair_count_job(spark, folder), "pair", 100)


def word_count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per source file: ``source, word, cnt``."""
    words = T.word_tokens(corpus(spark, folder), keep=["source"])
    return words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("cnt"))


def source_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty words that set each source apart: ``source, place, word, cnt, n_sources, score``.

    A word's count in the source is weighted by the logarithm of all sources over those that hold it.
    """
    counts = reliable_checkpoint(word_count_by_source(spark, folder))
    sources = counts.agg(F.count_distinct("source")).scalar()
    spread = counts.groupBy("word").agg(F.count("*").alias("n_sources"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("cnt") * F.log(sources / F.col("n_sources")), 6))
    top = top_k_per_group(scored, ["source"], [F.desc("score"), F.asc("word")], 20, salt_column="word")
    return top.select("source", "place", "word", "cnt", "n_sources", "score")


def saved_vocabulary_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus counts of the words of a saved count file: ``word, cnt``."""
    return T.keep_vocabulary(word_count_job(spark, folder), parse_count_lines(read_table(spark, folder, "saved_counts")))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that follow each other more often than chance explains: ``first, second, cnt, score``."""
    lines = distinct_lines(corpus(spark, folder, spread=False))
    return collocations(reliable_checkpoint(neighbour_counts(lines)))


def concordance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every place of a vocabulary word in its source, with the five words before and after it."""
    lines = distinct_lines(corpus(spark, folder, spread=False), "source", "line_no")
    numbered = reliable_checkpoint(numbered_lines(lines))
    return concordance(numbered, T.vocabulary(patterns(spark, folder)))


def source_text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: rows, distinct line ids, null lines, words, distinct words, pairs."""
    rows = corpus(spark, folder).select("source", "line_id", "line")
    per_id = rows.groupBy("source", "line_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("line").isNull()).alias("nulls")
    )
    row_stats = per_id.groupBy("source").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_line_ids"), F.sum("nulls").alias("n_null")
    )
    # one tokenising pass: each line's words, with the line's pair count carried on its
    # first word so that one aggregate per (source, word) yields words and pairs together
    lines = rows.select("source", F.explode(line_values("line")).alias("l")).select(
        "source", word_array("l").alias("w")
    )
    words = lines.select(
        "source", F.floor(F.size("w") / 2).alias("np"), F.posexplode("w").alias("pos", "word")
    )
    per_word = words.groupBy("source", "word").agg(
        F.count(F.lit(1)).alias("c"), F.sum(F.when(F.col("pos") == 0, F.col("np"))).alias("p")
    )
    word_stats = per_word.groupBy("source").agg(
        F.sum("c").alias("n_words"), F.count(F.lit(1)).alias("n_distinct_words"), F.sum("p").alias("n_pairs")
    )
    return (
        row_stats.join(word_stats, "source", "left")
        .select(
            "source",
            "n_rows",
            "n_line_ids",
            "n_null",
            F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
            F.coalesce("n_distinct_words", F.lit(0)).cast("bigint").alias("n_distinct_words"),
            F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        )
    )


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row: rows, distinct line ids, null lines, words, distinct words, pairs, distinct pairs.

    Words and pairs come from one tokenising pass: each line's word array and the pairs
    cut from it are concatenated and exploded with their positions (a position below the
    word count marks a word), so one aggregate counts both kinds of key.
    """
    rows = corpus(spark, folder).select("line_id", "line")
    row_stats = (
        rows.groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("line").isNull()).alias("nulls"))
        .agg(
            F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_line_ids"), F.sum("nulls").alias("n_null_lines")
        )
    )
    lines = rows.select(F.explode(line_values("line")).alias("l")).select(word_array("l").alias("w"))
    keyed = lines.select(
        F.size("w").alias("nw"), F.posexplode(F.concat("w", pair_array_of_words("w"))).alias("pos", "key")
    ).select((F.col("pos") < F.col("nw")).alias("is_word"), "key")
    per_key = keyed.groupBy("is_word", "key").agg(F.count(F.lit(1)).alias("c"))
    totals = per_key.groupBy("is_word").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d"))
    words = totals.where("is_word").select(F.col("n").alias("n_words"), F.col("d").alias("n_distinct_words"))
    pairs = totals.where("not is_word").select(F.col("n").alias("n_pairs"), F.col("d").alias("n_distinct_pairs"))
    cols = ["n_rows", "n_line_ids", "n_null_lines", "n_words", "n_distinct_words", "n_pairs", "n_distinct_pairs"]
    out = single_row([row_stats, words, pairs], cols)
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# --- counts with each line_id once --------------------------------------------------------


def deduplicated_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with redelivered copies of a line counted once: ``word, cnt``."""
    return T.word_count(distinct_lines(corpus(spark, folder, spread=False)))


def word_line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: distinct lines containing it and its occurrences in them.

    Each distinct line emits every word occurrence (counted in ``cnt``) and each of its
    distinct words once (counted in ``n_lines``); one partial aggregate sums both.
    """
    words = distinct_lines(corpus(spark, folder, spread=False)).select(word_array("line").alias("w"))
    occurrences = words.select(F.explode("w").alias("word"), F.lit(0).alias("line"), F.lit(1).alias("occ"))
    presence = words.select(F.explode(F.array_distinct("w")).alias("word"), F.lit(1).alias("line"), F.lit(0).alias("occ"))
    return occurrences.unionByName(presence).groupBy("word").agg(
        F.sum("line").cast("bigint").alias("n_lines"), F.sum("occ").cast("bigint").alias("cnt")
    )


def repeated_line_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts delivered under two or more line ids."""
    rows = corpus(spark, folder, spread=False).select("line_id", "source", "line").where(F.col("line").isNotNull())
    has_word = F.col("line").rlike(r"[^\x00-\x20]")  # at least one raw token
    per_source = (
        rows.where(has_word)
        .distinct()
        .groupBy("line", "source")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first"))
    )
    per_line = per_source.groupBy("line").agg(
        F.sum("n").alias("n_line_ids"), F.min("first").alias("first_line_id"), F.count(F.lit(1)).alias("n_sources")
    )
    return per_line.where(F.col("n_line_ids") >= 2).select(
        "line", F.col("n_line_ids").cast("bigint"), "first_line_id", "n_sources"
    )


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines that arrived more than two hours after they were written."""
    rows = corpus(spark, folder, spread=False)
    delay = F.unix_micros("arrived_at") - F.unix_micros("written_at")
    late = rows.where(delay > LATE_AFTER_MICROS).select(
        "line_id",
        "source",
        "line_no",
        "written_at",
        "arrived_at",
        F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )
    return late.distinct()


# --- vocabulary ------------------------------------------------------------------------------


def pattern_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-token counts of the pattern text (apostrophes kept): ``word, cnt``.

    This is the side output of the vocabulary count: the vocabulary with its multiplicity.
    """
    return T.build_vocabulary(patterns(spark, folder))


def unmatched_vocabulary_words(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary tokens that equal no corpus word: ``word, n_in_patterns``."""
    vocab = T.build_vocabulary(patterns(spark, folder))
    matched = vocabulary_count_job(spark, folder).select("word")
    return vocab.join(matched, "word", "left_anti").select("word", F.col("cnt").alias("n_in_patterns"))


def vocabulary_coverage_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: words, vocabulary words, and their share."""
    rows = corpus(spark, folder).select("source", "line")
    vocab = T.vocabulary(patterns(spark, folder)).withColumn("in_vocab", F.lit(True))
    counts = T.word_tokens(rows, keep=["source"]).groupBy("source", "word").agg(F.count(F.lit(1)).alias("cnt"))
    per_source = counts.join(vocab, "word", "left").groupBy("source").agg(
        F.sum("cnt").alias("n_words"), F.sum(F.when(F.col("in_vocab"), F.col("cnt"))).alias("n_vocab_words")
    )
    sources = rows.select("source").distinct()
    out = sources.join(per_source, "source", "left").select(
        "source",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("n_vocab_words", F.lit(0)).cast("bigint").alias("n_vocab_words"),
    )
    share = F.when(F.col("n_words") > 0, F.col("n_vocab_words") / F.col("n_words"))
    return out.withColumn("vocab_share", share.cast("double"))


# --- sketches ---------------------------------------------------------------------------------


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct words, and the exact word total."""
    words = T.word_tokens(corpus(spark, folder).select("line"))
    return words.agg(
        F.approx_count_distinct("word", DISTINCT_SKETCH_RSD).cast("double").alias("est_distinct_words"),
        F.count(F.lit(1)).alias("n_words"),
    )


def approx_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct pairs, and the exact pair total."""
    pairs = T.word_pairs(corpus(spark, folder).select("line"))
    return pairs.agg(
        F.approx_count_distinct("pair", DISTINCT_SKETCH_RSD).cast("double").alias("est_distinct_pairs"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words (at least ~0.1% of all words) with their counts."""
    hot = T.heavy_hitters(word_count_job(spark, folder), HEAVY_MUST_SHARE, HEAVY_MAY_SHARE)
    return hot.select("word", F.col("cnt").cast("double").alias("est_cnt"))



# --- equivalent SQL (DuckDB) for the queries whose result plain SQL states -----------------
# Words and pairs are re-derived with RE2 and list lambdas; the tables are views by name.

RAW_TOKEN_SQL = r"'[^\x00-\x20](?:[^\t\n\x0B\f\r ]*[^\x00-\x20])?'"
WORDS_OF_SQL = "list_transform(regexp_extract_all({text}, " + RAW_TOKEN_SQL + "), lambda x: trim(x, ''''))"
PAIRS_OF_SQL = (
    "list_transform(range(0, len({w}) // 2), lambda i: {w}[2 * i + 1] || ' ' || {w}[2 * i + 2])"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({WORDS_OF_SQL.format(text="line")}) AS word FROM corpus_lines)
GROUP BY word
"""

PAIR_COUNT_SQL = f"""
WITH lines AS (SELECT unnest(regexp_split_to_array(line, '\\r\\n|\\r|\\n')) AS l FROM corpus_lines),
     words AS (SELECT {WORDS_OF_SQL.format(text="l")} AS w FROM lines)
SELECT pair, count(*)::BIGINT AS cnt
FROM (SELECT unnest({PAIRS_OF_SQL.format(w="w")}) AS pair FROM words)
GROUP BY pair
"""

VOCABULARY_COUNT_SQL = f"""
WITH vocab AS (SELECT DISTINCT unnest(regexp_extract_all(line, {RAW_TOKEN_SQL})) AS word FROM pattern_lines),
     words AS (SELECT unnest({WORDS_OF_SQL.format(text="line")}) AS word FROM corpus_lines)
SELECT word, count(*)::BIGINT AS cnt FROM words WHERE word IN (SELECT word FROM vocab) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY cnt DESC, word))::INTEGER AS place, word, cnt
FROM ({WORD_COUNT_SQL}) ORDER BY cnt DESC, word LIMIT 100
"""

TOP_PAIRS_SQL = f"""
SELECT (row_number() OVER (ORDER BY cnt DESC, pair))::INTEGER AS place, pair, cnt
FROM ({PAIR_COUNT_SQL}) ORDER BY cnt DESC, pair LIMIT 100
"""

WORD_COUNT_BY_SOURCE_SQL = f"""
SELECT source, word, count(*)::BIGINT AS cnt
FROM (SELECT source, unnest({WORDS_OF_SQL.format(text="line")}) AS word FROM corpus_lines)
GROUP BY source, word
"""

SOURCE_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_SOURCE_SQL}), w AS (SELECT word, count(*) AS n_sources FROM c GROUP BY word),
     s AS (SELECT source, word, cnt, n_sources, round(cnt * ln((SELECT count(DISTINCT source) FROM c) / n_sources), 6) AS score
           FROM c JOIN w USING (word))
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY score DESC, word))::INTEGER AS place, word, cnt, n_sources, score
FROM s QUALIFY place <= 20
"""

SAVED_VOCABULARY_COUNT_SQL = rf"""
SELECT word, cnt FROM ({WORD_COUNT_SQL}) WHERE word IN (
  SELECT regexp_extract(regexp_replace(line, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), '\A[^ \t\n\x0B\f\r]*') FROM saved_counts)
"""

DEDUPLICATED_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({WORDS_OF_SQL.format(text="line")}) AS word
      FROM (SELECT DISTINCT line_id, line FROM corpus_lines))
GROUP BY word
"""

COLLOCATIONS_SQL = f"""
WITH lines AS (SELECT unnest(regexp_split_to_array(line, '\\r\\n|\\r|\\n')) AS l FROM (SELECT DISTINCT line_id, line FROM corpus_lines)),
     words AS (SELECT {WORDS_OF_SQL.format(text="l")} AS w FROM lines),
     pairs AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM words WHERE len(w) > 1),
     counts AS (SELECT first, second, count(*)::BIGINT AS cnt FROM pairs GROUP BY ALL),
     sums AS (SELECT first, second, cnt, cnt::DOUBLE AS o, (sum(cnt) OVER (PARTITION BY first))::DOUBLE AS a,
                     (sum(cnt) OVER (PARTITION BY second))::DOUBLE AS b, (sum(cnt) OVER ())::DOUBLE AS n FROM counts),
     cells AS (SELECT *, [[o, a * b / n], [a - o, a * (n - b) / n], [b - o, (n - a) * b / n],
                          [n - a - b + o, (n - a) * (n - b) / n]] AS c FROM sums WHERE o > a * b / n)
SELECT first, second, cnt, 2 * list_sum([CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END FOR x IN c]) AS score
FROM cells WHERE score >= {MIN_SCORE}
"""

CONCORDANCE_SQL = f"""
WITH lines AS (SELECT DISTINCT source, line_no, line_id, line FROM corpus_lines),
     words AS (SELECT source, line_no, line_id, {WORDS_OF_SQL.format(text="line")} AS w FROM lines),
     places AS (SELECT source, line_no, line_id, unnest(w) AS word, unnest(range(len(w))) AS i FROM words),
     texts AS (SELECT source, line_id, word, row_number() OVER t AS position,
                      array_to_string(array_agg(word) OVER (t ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), ' ') AS before,
                      array_to_string(array_agg(word) OVER (t ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), ' ') AS after
               FROM places WINDOW t AS (PARTITION BY source ORDER BY line_no, line_id, i))
SELECT source, position, line_id, word, coalesce(before, '') AS before, coalesce(after, '') AS after
FROM texts WHERE word IN (SELECT unnest(regexp_extract_all(line, {RAW_TOKEN_SQL})) FROM pattern_lines)
"""

WORD_LINE_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT line_id)::BIGINT AS n_lines, count(*)::BIGINT AS cnt
FROM (SELECT line_id, unnest({WORDS_OF_SQL.format(text="line")}) AS word
      FROM (SELECT DISTINCT line_id, line FROM corpus_lines))
GROUP BY word
"""

SOURCE_TEXT_STATS_SQL = f"""
WITH r AS (SELECT source, count(*)::BIGINT AS n_rows, count(DISTINCT line_id)::BIGINT AS n_line_ids,
                  count(*) FILTER (WHERE line IS NULL)::BIGINT AS n_null
           FROM corpus_lines GROUP BY source),
     w AS (SELECT source, count(word)::BIGINT AS n_words, count(DISTINCT word)::BIGINT AS n_distinct_words
           FROM (SELECT source, unnest({WORDS_OF_SQL.format(text="line")}) AS word FROM corpus_lines) GROUP BY source),
     lines AS (SELECT source, unnest(regexp_split_to_array(line, '\\r\\n|\\r|\\n')) AS l FROM corpus_lines),
     p AS (SELECT source, sum(len({WORDS_OF_SQL.format(text="l")}) // 2)::BIGINT AS n_pairs FROM lines GROUP BY source)
SELECT r.source, n_rows, n_line_ids, n_null, coalesce(n_words, 0)::BIGINT AS n_words,
       coalesce(n_distinct_words, 0)::BIGINT AS n_distinct_words, coalesce(n_pairs, 0)::BIGINT AS n_pairs
FROM r LEFT JOIN w USING (source) LEFT JOIN p USING (source)
"""

CORPUS_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM corpus_lines)::BIGINT AS n_rows,
       (SELECT count(DISTINCT line_id) FROM corpus_lines)::BIGINT AS n_line_ids,
       (SELECT count(*) FROM corpus_lines WHERE line IS NULL)::BIGINT AS n_null_lines,
       (SELECT coalesce(sum(cnt), 0) FROM ({WORD_COUNT_SQL}))::BIGINT AS n_words,
       (SELECT count(*) FROM ({WORD_COUNT_SQL}))::BIGINT AS n_distinct_words,
       (SELECT coalesce(sum(cnt), 0) FROM ({PAIR_COUNT_SQL}))::BIGINT AS n_pairs,
       (SELECT count(*) FROM ({PAIR_COUNT_SQL}))::BIGINT AS n_distinct_pairs
"""

REPEATED_LINE_TEXTS_SQL = f"""
SELECT line, count(DISTINCT line_id)::BIGINT AS n_line_ids, min(line_id) AS first_line_id,
       count(DISTINCT source)::BIGINT AS n_sources
FROM corpus_lines
WHERE line IS NOT NULL AND len(regexp_extract_all(line, {RAW_TOKEN_SQL})) > 0
GROUP BY line HAVING count(DISTINCT line_id) >= 2
"""

LATE_LINES_SQL = """
SELECT DISTINCT line_id, source, line_no, written_at, arrived_at,
       ((epoch_us(arrived_at) - epoch_us(written_at)) // 1000000)::BIGINT AS delay_seconds
FROM corpus_lines WHERE epoch_us(arrived_at) - epoch_us(written_at) > 7200000000
"""

PATTERN_TOKEN_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, {RAW_TOKEN_SQL})) AS word FROM pattern_lines)
GROUP BY word
"""

UNMATCHED_VOCABULARY_WORDS_SQL = f"""
WITH vocab AS (SELECT unnest(regexp_extract_all(line, {RAW_TOKEN_SQL})) AS word FROM pattern_lines),
     words AS (SELECT DISTINCT unnest({WORDS_OF_SQL.format(text="line")}) AS word FROM corpus_lines)
SELECT word, count(*)::BIGINT AS n_in_patterns FROM vocab WHERE word NOT IN (SELECT word FROM words) GROUP BY word
"""

VOCABULARY_COVERAGE_BY_SOURCE_SQL = f"""
WITH vocab AS (SELECT DISTINCT unnest(regexp_extract_all(line, {RAW_TOKEN_SQL})) AS word FROM pattern_lines),
     words AS (SELECT source, unnest({WORDS_OF_SQL.format(text="line")}) AS word FROM corpus_lines),
     s AS (SELECT DISTINCT source FROM corpus_lines),
     c AS (SELECT source, count(*)::BIGINT AS n_words,
                  count(*) FILTER (WHERE word IN (SELECT word FROM vocab))::BIGINT AS n_vocab_words
           FROM words GROUP BY source)
SELECT s.source, coalesce(n_words, 0)::BIGINT AS n_words, coalesce(n_vocab_words, 0)::BIGINT AS n_vocab_words,
       CASE WHEN coalesce(n_words, 0) > 0 THEN n_vocab_words::DOUBLE / n_words END AS vocab_share
FROM s LEFT JOIN c USING (source)
"""
