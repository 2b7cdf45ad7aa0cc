"""Tables maintained by repeated loads: article upserts, current links, daily word counts.

Without a transactional table format, each table is a sequence of immutable snapshots
``version=000001, version=000002, ...``.  A load writes all parts of the next snapshot below
one new attempt folder, and the success marker of the last part publishes them together.  A
load that stops half-way publishes nothing and is simply run again; nothing is ever deleted,
reused or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.operators import links as L
from tallygraph.operators import text as T
from tallygraph.session import completed_attempts, reliable_checkpoint

REVISION_COLUMNS = ["article_id", "title", "revised_at", "body"]
REVISION_SCHEMA = "article_id bigint, title string, revised_at timestamp, body string"
LINK_SCHEMA = "article_id bigint, position int, title string, target string"
COUNT_SCHEMA = "word string, cnt bigint, first_day date, last_day date"
# Id sets (changed articles, a batch's line ids) up to this size are broadcast.
BROADCAST_ID_ROWS = 5_000_000


def _version_path(root: str, k: int) -> str:
    return f"{root}/version={k:06d}"


def _versions(spark: SparkSession, root: str, last: str) -> list[str]:
    """Complete snapshots in order; ``last`` is the part that is written last."""
    return [path for _, path in sorted(completed_attempts(spark, root, last).items())]


def _read(spark: SparkSession, versions: list[str], part: str, schema: str) -> DataFrame:
    """A part of the newest snapshot."""
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{versions[-1]}/{part}")


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The current-articles table: newest revision per ``article_id``."""
    return _read(spark, _versions(spark, root, "links/"), "revisions", REVISION_SCHEMA)


def read_links(spark: SparkSession, root: str) -> DataFrame:
    """The link table of each article's newest revision."""
    return _read(spark, _versions(spark, root, "links/"), "links", LINK_SCHEMA)


def newest_per_article(rows: DataFrame) -> DataFrame:
    """One row per ``article_id``: the greatest ``revised_at`` (rows tied on it are copies).

    An aggregate rather than a window: it combines within each task before the shuffle,
    so an article with a huge number of rows still sends one row per task.
    """
    newest = F.max(F.struct("revised_at", "title", "body")).alias("n")
    return rows.groupBy("article_id").agg(newest).select("article_id", "n.title", "n.revised_at", "n.body")


def apply_revisions(spark: SparkSession, root: str, updates: DataFrame) -> int:
    """Upsert article rows into the current-articles table and refresh the link table.

    A newer revision replaces the stored row of its article and all of that article's
    link rows; an older or equal revision changes nothing, so loading the same rows again
    leaves both tables as they are (and writes no new version).  Returns the current
    version number.

    Only the stored ``(article_id, revised_at)`` columns meet the updates in a join; the
    stored rows are then copied minus the changed articles (a broadcast anti-join when
    the changed set is small), so a small load never shuffles the large table, and only
    changed articles are parsed.
    """
    versions = _versions(spark, root, "links/")
    old = _read(spark, versions, "revisions", REVISION_SCHEMA)
    incoming = newest_per_article(updates.select(*REVISION_COLUMNS))
    stored = old.select("article_id", F.col("revised_at").alias("_stored"))
    changed = (
        incoming.join(stored, "article_id", "left")
        .where(F.col("_stored").isNull() | (F.col("revised_at") > F.col("_stored")))
        .drop("_stored")
    )
    changed = reliable_checkpoint(changed)
    n_changed = changed.count()
    if n_changed == 0:
        return len(versions)
    ids = changed.select("article_id")
    ids = F.broadcast(ids) if n_changed <= BROADCAST_ID_ROWS else ids

    attempt = f"{_version_path(root, len(versions) + 1)}/{uuid.uuid4().hex}"
    kept = old.join(ids, "article_id", "left_anti")
    kept.unionByName(changed.select(*REVISION_COLUMNS)).write.parquet(f"{attempt}/revisions")

    kept_links = _read(spark, versions, "links", LINK_SCHEMA).join(ids, "article_id", "left_anti")
    fresh_links = L.link_rows(L.parsed_articles(changed), keep=["article_id", "title"])
    links = kept_links.unionByName(fresh_links.select("article_id", "position", "title", "target"))
    links.write.parquet(f"{attempt}/links")  # publishes both parts
    return len(versions) + 1


# --- daily word-count merge ---------------------------------------------------------------


def merged_days(spark: SparkSession, root: str) -> DataFrame:
    """``day`` of every batch merged into the current snapshot."""
    return _read(spark, _versions(spark, root, "counts/"), "days", "day date")


def read_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The persisted ``word, cnt, first_day, last_day`` table."""
    return _read(spark, _versions(spark, root, "counts/"), "counts", COUNT_SCHEMA)


def merge_daily_batches(
    spark: SparkSession, root: str, lines: DataFrame, max_days: int | None = None, days_per_version: int = 366
) -> int:
    """Merge the pending daily batches of ``lines`` (corpus_lines rows) into the count table.

    A batch is one UTC date of ``arrived_at``; batches merge in date order, each counting
    the words of its ``line_id`` values not applied before.  So applying a batch again changes
    nothing, and lines that reach an already merged day later are counted by the next run.
    Up to ``days_per_version`` days are merged and published together, and a stopped run
    resumes at the first day not published.  Returns the number of days merged (at most
    ``max_days``, default all).
    """
    merged = 0
    while max_days is None or merged < max_days:
        limit = days_per_version if max_days is None else min(days_per_version, max_days - merged)
        n_days = _merge_next_days(spark, root, lines, limit)
        merged += n_days
        if n_days < limit:
            break
    return merged


def _merge_next_days(spark: SparkSession, root: str, lines: DataFrame, limit: int) -> int:
    versions = _versions(spark, root, "counts/")
    done_days = _read(spark, versions, "days", "day date")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    # a line_id counts in the first batch that delivers it
    new_ids = reliable_checkpoint(lines.groupBy("line_id").agg(F.min(day).alias("day")))
    small = new_ids.count() <= BROADCAST_ID_ROWS
    if versions:
        applied = spark.read.schema("line_id bigint").parquet(*[f"{v}/applied" for v in versions])
        if small:
            # a daily increment: scan the applied history against the broadcast batch ids
            # instead of shuffling the whole history
            applied = F.broadcast(applied.join(F.broadcast(new_ids.select("line_id")), "line_id", "left_semi").distinct())
        new_ids = reliable_checkpoint(new_ids.join(applied, "line_id", "left_anti"))
    pending = reliable_checkpoint(new_ids.select("day").distinct().orderBy("day").limit(limit))
    n_days = pending.count()
    if n_days == 0:
        return 0
    new_ids = new_ids.join(F.broadcast(pending), "day", "left_semi").select("line_id", "day")
    chosen = F.broadcast(new_ids) if small else new_ids
    rows = lines.select("line_id", "line", day.alias("day"))
    new_lines = rows.join(chosen, ["line_id", "day"], "left_semi").distinct()
    delta = (
        T.word_tokens(new_lines, keep=["day"])
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    old = _read(spark, versions, "counts", COUNT_SCHEMA)
    merged = old.join(delta, "word", "full").select(
        "word",
        (F.coalesce(old.cnt, F.lit(0)) + F.coalesce(delta.cnt, F.lit(0))).alias("cnt"),
        F.least(old.first_day, delta.first_day).alias("first_day"),
        F.greatest(old.last_day, delta.last_day).alias("last_day"),
    )
    # the counts are written last: their success marker publishes all three parts at once
    attempt = f"{_version_path(root, len(versions) + 1)}/{uuid.uuid4().hex}"
    new_ids.select("line_id").write.parquet(f"{attempt}/applied")
    done_days.unionByName(pending).distinct().write.parquet(f"{attempt}/days")
    merged.write.parquet(f"{attempt}/counts")
    return n_days
