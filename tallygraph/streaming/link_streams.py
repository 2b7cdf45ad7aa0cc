"""Streaming link extraction from arriving article revisions.

Each distinct ``(article_id, revised_at)`` is processed once (copies are dropped with
de-duplication state); malformed bodies go to a quarantine table and link rows are
appended to a link table, both through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.xml_links import STATUS_MALFORMED
from tallygraph.operators import links as L
from tallygraph.sources.tables import BATCH_BYTES


def article_stream(spark: SparkSession, folder: str, table_file: str = "articles.parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """File-source stream over ``table_file`` in ``folder``: a file, a folder of part files, or a pattern.

    Files are taken oldest first, about ``batch_bytes`` at a time, and always at least one.
    """
    schema = "article_id bigint, title string, revised_at timestamp, body string"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{folder.rstrip('/')}/{table_file}*")
    )


def distinct_revisions(articles: DataFrame) -> DataFrame:
    return articles.dropDuplicates(L.REVISION_KEY)


def link_stream(articles: DataFrame) -> DataFrame:
    """``article_id, revised_at, title, position, target`` for each distinct revision."""
    parsed = L.parsed_articles(distinct_revisions(articles))
    return L.link_rows(parsed, keep=["article_id", "revised_at", "title"])


def malformed_stream(articles: DataFrame) -> DataFrame:
    """``article_id, revised_at, title, body`` of distinct revisions with malformed XML.

    Copies parse alike, so only malformed revisions are shuffled and remembered.
    """
    parsed = L.parsed_articles(articles, keep_body=True).where(F.col("status") == STATUS_MALFORMED)
    return distinct_revisions(parsed.select("article_id", "revised_at", "title", "body"))
