"""Streaming and incremental queries run to completion over a folder of input tables.

Each call streams the whole table (file source, ``availableNow`` trigger) into fresh
output and checkpoint folders under the session's checkpoint folder, waits for the
stream to finish, and returns the resulting output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygraph.operators import text as T
from tallygraph.plans.text_queries import DEDUPLICATED_WORD_COUNT_SQL, LATE_LINES_SQL, RAW_TOKEN_SQL, WORDS_OF_SQL
from tallygraph.session import fresh_subdir
from tallygraph.sources.tables import read_table
from tallygraph.streaming import incremental as I
from tallygraph.streaming import link_history
from tallygraph.streaming import link_streams as LS
from tallygraph.streaming import word_streams as WS
from tallygraph.streaming.changelog import read_latest


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts, each delivered line_id counted once."""
    out = fresh_subdir(spark, "streaming_word_count")
    stream = WS.corpus_stream(spark, folder)
    _run([WS.start_changelog(WS.running_word_counts(stream), f"{out}/counts", f"{out}/checkpoints/counts")])
    return read_latest(spark, f"{out}/counts", ["word"], "word string, cnt bigint")


def streaming_vocabulary_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of the pattern vocabulary's words over distinct line ids."""
    out = fresh_subdir(spark, "streaming_vocabulary_count")
    vocab = T.vocabulary(read_table(spark, folder, "pattern_lines"))
    stream = WS.corpus_stream(spark, folder)
    counts = WS.running_vocabulary_counts(stream, vocab)
    _run([WS.start_changelog(counts, f"{out}/counts", f"{out}/checkpoints/counts")])
    return read_latest(spark, f"{out}/counts", ["word"], "word string, cnt bigint")


def streaming_hourly_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per UTC hour of writing; late lines go to their own table."""
    out = fresh_subdir(spark, "streaming_hourly_word_count")
    counts = WS.hourly_word_counts(WS.corpus_stream(spark, folder))
    late = WS.late_line_stream(WS.corpus_stream(spark, folder))
    _run(
        [
            WS.start_changelog(counts, f"{out}/counts", f"{out}/checkpoints/counts"),
            WS.start_append(late, f"{out}/late_lines", f"{out}/checkpoints/late_lines"),
        ]
    )
    return read_latest(spark, f"{out}/counts", ["window_start", "word"], "window_start timestamp, word string, cnt bigint")


def streaming_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The late-line table the hourly stream writes beside its counts."""
    out = fresh_subdir(spark, "streaming_late_lines")
    late = WS.late_line_stream(WS.corpus_stream(spark, folder))
    _run([WS.start_append(late, f"{out}/late_lines", f"{out}/checkpoints/late_lines")])
    cols = ["line_id", "source", "line_no", "written_at", "arrived_at", "delay_seconds"]
    return spark.read.parquet(f"{out}/late_lines").select(*cols)


def streaming_malformed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the streaming link extraction: revisions with malformed bodies."""
    out = fresh_subdir(spark, "streaming_malformed_articles")
    malformed = LS.malformed_stream(LS.article_stream(spark, folder))
    _run([WS.start_append(malformed, f"{out}/quarantine", f"{out}/checkpoints/quarantine")])
    return spark.read.parquet(f"{out}/quarantine").select("article_id", "revised_at", "title", "body")


def streaming_link_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each distinct arriving article revision; malformed bodies quarantined."""
    out = fresh_subdir(spark, "streaming_link_extraction")
    links = LS.link_stream(LS.article_stream(spark, folder))
    malformed = LS.malformed_stream(LS.article_stream(spark, folder))
    _run(
        [
            WS.start_append(links, f"{out}/links", f"{out}/checkpoints/links"),
            WS.start_append(malformed, f"{out}/quarantine", f"{out}/checkpoints/quarantine"),
        ]
    )
    return spark.read.parquet(f"{out}/links").select("article_id", "revised_at", "title", "position", "target")


def latest_article_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The current-articles table after upserting the dump."""
    root = fresh_subdir(spark, "current_articles")
    I.apply_revisions(spark, root, read_table(spark, folder, "articles"))
    return I.read_revisions(spark, root)


def current_links(spark: SparkSession, folder: str) -> DataFrame:
    """The link table of each article's newest revision, maintained by the same upsert."""
    root = fresh_subdir(spark, "current_articles")
    I.apply_revisions(spark, root, read_table(spark, folder, "articles"))
    return I.read_links(spark, root)


def link_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each article linked to each page, after loading the dump."""
    root = fresh_subdir(spark, "link_history")
    link_history.add_revisions(spark, root, read_table(spark, folder, "articles", spread=True))
    return link_history.read_periods(spark, root)


def incremental_word_count_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The word count table after merging every daily batch of arriving lines."""
    root = fresh_subdir(spark, "daily_word_counts")
    I.merge_daily_batches(spark, root, read_table(spark, folder, "corpus_lines"))
    return I.read_word_counts(spark, root)


# --- equivalent SQL (DuckDB) --------------------------------------------------------------------

STREAMING_WORD_COUNT_SQL = DEDUPLICATED_WORD_COUNT_SQL

STREAMING_LATE_LINES_SQL = LATE_LINES_SQL

STREAMING_VOCABULARY_COUNT_SQL = f"""
WITH vocab AS (SELECT DISTINCT unnest(regexp_extract_all(line, {RAW_TOKEN_SQL})) AS word FROM pattern_lines),
     words AS (SELECT unnest({WORDS_OF_SQL.format(text="line")}) AS word
               FROM (SELECT DISTINCT line_id, line FROM corpus_lines))
SELECT word, count(*)::BIGINT AS cnt FROM words WHERE word IN (SELECT word FROM vocab) GROUP BY word
"""

STREAMING_HOURLY_WORD_COUNT_SQL = f"""
WITH d AS (SELECT DISTINCT line_id, line, written_at, arrived_at FROM corpus_lines
           WHERE epoch_us(arrived_at) - epoch_us(written_at) <= 7200000000)
SELECT window_start, word, count(*)::BIGINT AS cnt
FROM (SELECT date_trunc('hour', written_at) AS window_start, unnest({WORDS_OF_SQL.format(text="line")}) AS word FROM d)
GROUP BY window_start, word
"""

LATEST_ARTICLE_REVISIONS_SQL = """
SELECT DISTINCT article_id, title, revised_at, body FROM articles a
WHERE revised_at = (SELECT max(revised_at) FROM articles b WHERE b.article_id = a.article_id)
"""

INCREMENTAL_WORD_COUNT_MERGE_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt, min(day) AS first_day, max(day) AS last_day
FROM (SELECT CAST(arrived_at AS DATE) AS day, unnest({WORDS_OF_SQL.format(text="line")}) AS word
      FROM (SELECT DISTINCT line_id, line, arrived_at FROM corpus_lines))
GROUP BY word
"""
