"""Link extraction from the article dump and the page-id graph built from it.

``parsed_articles`` runs the XML parse once per article row (one Python UDF call)
and keeps the result as ``status`` and ``targets`` columns; every link operator starts
from it.  Identical copies of an article row parse identically, so "distinct revision"
results are obtained by de-duplicating the small link rows, never the large bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.page_id import page_id
from tallygraph.functions.xml_links import STATUS_MALFORMED, parse_links

REVISION_KEY = ["article_id", "revised_at"]


def parsed_articles(articles: DataFrame, keep_body: bool = False) -> DataFrame:
    """Article rows with ``status`` (ok / missing / malformed) and ``targets`` (array)."""
    cols = [c for c in articles.columns if c != "body" or keep_body]
    parsed = articles.select(*cols, parse_links(F.col("body")).alias("_parsed"))
    return parsed.select(*cols, F.col("_parsed.status").alias("status"), F.col("_parsed.targets").alias("targets"))


def ensure_parsed(articles: DataFrame) -> DataFrame:
    """``articles`` with ``status`` and ``targets``; already parsed input is returned as is.

    Lets a query parse once (and checkpoint) and hand the result to several operators.
    """
    return articles if "targets" in articles.columns else parsed_articles(articles)


def drop_self_links(parsed: DataFrame, title: str = "title") -> DataFrame:
    """Remove targets exactly equal to the row's title (raw string comparison)."""
    return parsed.withColumn("targets", F.filter("targets", lambda t: t != F.col(title)))


def link_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per link occurrence: ``keep`` + ``position`` (1-based) + ``target``."""
    exploded = parsed.select(*keep, F.posexplode("targets").alias("_pos", "target"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "target")


def article_links(articles: DataFrame) -> DataFrame:
    """Links of every distinct article revision, self-links and repeats kept.

    Columns: article_id, revised_at, title, position, target.
    """
    links = link_rows(parsed_articles(articles), keep=["article_id", "revised_at", "title"])
    # copies of a revision give identical link rows; deduplicate those small rows
    return links.distinct()


def parse_status(articles: DataFrame) -> DataFrame:
    """Per distinct revision: status, number of links and of distinct targets."""
    parsed = parsed_articles(articles).select(
        "article_id",
        "revised_at",
        "title",
        "status",
        F.size("targets").cast("bigint").alias("n_links"),
        F.size(F.array_distinct("targets")).cast("bigint").alias("n_distinct_targets"),
    )
    return parsed.distinct()


def malformed_articles(articles: DataFrame) -> DataFrame:
    """Distinct revisions whose body is present but not well-formed XML, with the body."""
    parsed = parsed_articles(articles, keep_body=True)
    return (
        parsed.where(F.col("status") == STATUS_MALFORMED)
        .select("article_id", "revised_at", "title", "body")
        .distinct()
    )


def weighted_edges(articles: DataFrame, drop_self: bool = False) -> DataFrame:
    """One page-id edge per link occurrence of every article row (copies included).

    ``weight`` is 1 / (links on that row).  With ``drop_self`` exact self-links are removed
    first (the export graph); without it they are kept (the full graph).
    """
    parsed = ensure_parsed(articles).select("title", "targets")
    if drop_self:
        parsed = drop_self_links(parsed)
    parsed = parsed.where(F.size("targets") > 0).withColumn("weight", (1.0 / F.size("targets")).cast("double"))
    # the source id is hashed once per article row, the target id once per link
    per_row = parsed.select(page_id("title").alias("src"), "weight", "targets")
    rows = per_row.select("src", "weight", F.explode("targets").alias("target"))
    return rows.select("src", page_id("target").alias("dst"), "weight")


def assign_ids(df: DataFrame, column: str, id_column: str = "id") -> DataFrame:
    """Add the page id of ``column``: names differing only in case or spaces share an id."""
    return df.withColumn(id_column, page_id(column))


def distinct_titles(articles: DataFrame) -> DataFrame:
    """``title``: every distinct raw article title, articles without links included."""
    return articles.select("title").distinct()


def title_names(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct names: every article title and every link target (exact strings)."""
    titles = articles.select(F.col("title").alias("name"))
    targets = links.select(F.col("target").alias("name"))
    return titles.unionByName(targets).distinct()
