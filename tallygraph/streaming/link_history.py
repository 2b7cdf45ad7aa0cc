"""The periods in which each article linked to each page, kept up to date by repeated loads.

A revision is in force from its time to that of the article's next revision.  The table keeps the
pages of every revision seen, and from them the longest runs of successive revisions that link to
a page.  Loads may bring revisions in any order; only articles with new revisions are worked out
again.  Snapshots are published as in :mod:`tallygraph.streaming.incremental`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.functions.page_id import page_id
from tallygraph.operators.links import REVISION_KEY, parsed_articles
from tallygraph.session import completed_attempts, reliable_checkpoint

PAGES_SCHEMA = "article_id bigint, revised_at timestamp, pages array<bigint>"
PERIODS_SCHEMA = "article_id bigint, id bigint, valid_from timestamp, valid_to timestamp"


def revision_pages(articles: DataFrame) -> DataFrame:
    """``article_id, revised_at, pages``: the distinct page ids that each revision links to, copies merged."""
    parsed = parsed_articles(articles).select(*REVISION_KEY, F.explode_outer(F.array_distinct("targets")).alias("target"))
    return parsed.withColumn("id", page_id("target")).groupBy(*REVISION_KEY).agg(F.collect_set("id").alias("pages"))


def link_periods(revisions: DataFrame) -> DataFrame:
    """``article_id, id, valid_from, valid_to`` of the longest runs of revisions that link to a page.

    ``revisions`` has ``article_id, revised_at, pages``, each revision once.
    """
    in_order = Window.partitionBy("article_id").orderBy("revised_at")
    times = revisions.select(*REVISION_KEY)
    times = times.withColumn("place", F.row_number().over(in_order)).withColumn("until", F.lead("revised_at").over(in_order))
    links = revisions.select(*REVISION_KEY, F.explode("pages").alias("id")).join(times, REVISION_KEY)
    # successive revisions have the same difference between their place among all and among the linking ones
    linking = Window.partitionBy("article_id", "id").orderBy("revised_at")
    runs = links.withColumn("run", F.col("place") - F.row_number().over(linking)).groupBy("article_id", "id", "run")
    periods = runs.agg(F.min("revised_at").alias("valid_from"), F.max_by("until", "place").alias("valid_to"))
    return periods.select("article_id", "id", "valid_from", "valid_to")


def _snapshots(spark: SparkSession, root: str) -> list[str]:
    return [path for _, path in sorted(completed_attempts(spark, root, "periods/").items())]


def read_periods(spark: SparkSession, root: str) -> DataFrame:
    """The stored periods: ``article_id, id, valid_from, valid_to`` (null while the link lasts)."""
    snapshots = _snapshots(spark, root)
    if not snapshots:
        return spark.createDataFrame([], PERIODS_SCHEMA)
    return spark.read.schema(PERIODS_SCHEMA).parquet(f"{snapshots[-1]}/periods")


def links_at(periods: DataFrame, moment) -> DataFrame:
    """``article_id, id``: the links in force at ``moment``."""
    at = F.lit(moment)
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("article_id", "id")


def add_revisions(spark: SparkSession, root: str, articles: DataFrame) -> int:
    """Merge article revisions into the periods below ``root``; returns the number of new revisions.

    Revisions that are stored already change nothing, and are not parsed again.
    """
    snapshots = _snapshots(spark, root)
    stored = spark.createDataFrame([], PAGES_SCHEMA)
    if snapshots:
        stored = spark.read.schema(PAGES_SCHEMA).parquet(*[f"{s}/revisions" for s in snapshots])
    fresh = articles.join(stored.select(*REVISION_KEY), REVISION_KEY, "left_anti") if snapshots else articles
    fresh = reliable_checkpoint(revision_pages(fresh))
    n_fresh = fresh.count()
    if n_fresh == 0:
        return 0
    changed = fresh.select("article_id").distinct()
    history = stored.join(changed, "article_id", "left_semi").unionByName(fresh)
    kept = read_periods(spark, root).join(changed, "article_id", "left_anti")
    # the periods are written last: their success marker publishes both parts
    attempt = f"{root}/version={len(snapshots) + 1:06d}/{uuid.uuid4().hex}"
    fresh.write.parquet(f"{attempt}/revisions")
    kept.unionByName(link_periods(history)).write.parquet(f"{attempt}/periods")
    return n_fresh
