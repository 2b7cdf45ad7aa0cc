"""Link and title reports over the ``articles`` table (an XML article dump).

``articles`` may hold older revisions of an article (same id, earlier ``revised_at``) and
exact copies of a row.  Reports over "distinct revisions" deduplicate the extracted link
rows; the graph jobs count every row as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.functions.page_id import normalize_name, page_id
from tallygraph.operators import links as L
from tallygraph.operators.text import heavy_hitters
from tallygraph.plans.text_queries import DISTINCT_SKETCH_RSD, HEAVY_MAY_SHARE, HEAVY_MUST_SHARE
from tallygraph.sources.tables import read_table


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "articles", spread=True)


def article_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every link of every distinct article revision."""
    return L.article_links(articles(spark, folder))


def article_parse_status(spark: SparkSession, folder: str) -> DataFrame:
    """ok / missing / malformed per distinct revision, with link counts."""
    return L.parse_status(articles(spark, folder))


def malformed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions whose body is present but not well-formed XML."""
    return L.malformed_articles(articles(spark, folder))


def _non_self_links(spark: SparkSession, folder: str) -> DataFrame:
    return article_links(spark, folder).where(F.col("target") != F.col("title"))


def top_linked_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 targets with the most links (exact self-links excluded)."""
    per_target = _non_self_links(spark, folder).groupBy("target").agg(
        F.count(F.lit(1)).alias("in_links"), F.count_distinct("article_id").alias("n_linking_articles")
    )
    top = per_target.orderBy(F.desc("in_links"), F.asc("target")).limit(100)
    place = F.row_number().over(Window.orderBy(F.desc("in_links"), F.asc("target")))
    return top.select(place.cast("int").alias("place"), "target", "in_links", "n_linking_articles")


def approx_top_linked_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets with at least ~0.1% of all (non-self) links, with their link counts."""
    per_target = _non_self_links(spark, folder).groupBy("target").agg(F.count(F.lit(1)).alias("cnt"))
    hot = heavy_hitters(per_target, HEAVY_MUST_SHARE, HEAVY_MAY_SHARE)
    return hot.select("target", F.col("cnt").cast("double").alias("est_in_links"))


def approx_distinct_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct targets, and the exact link count."""
    return article_links(spark, folder).agg(
        F.approx_count_distinct("target", DISTINCT_SKETCH_RSD).cast("double").alias("est_distinct_targets"),
        F.count(F.lit(1)).alias("n_links"),
    )


def link_degree_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per name (title or target): out-links, in-links, and article ids with that title.

    One pass over the link rows: every link emits its title end and its target end, and a
    single aggregate per name sums both (self-links count as neither).
    """
    arts = articles(spark, folder)
    links = article_links(spark, folder)
    counted = (F.col("target") != F.col("title")).cast("bigint")
    ends = links.select(
        F.explode(
            F.array(
                F.struct(F.col("title").alias("name"), counted.alias("o"), F.lit(0).cast("bigint").alias("i")),
                F.struct(F.col("target").alias("name"), F.lit(0).cast("bigint").alias("o"), counted.alias("i")),
            )
        ).alias("e")
    )
    per_name = ends.groupBy(F.col("e.name").alias("name")).agg(F.sum("e.o").alias("out_links"), F.sum("e.i").alias("in_links"))
    n_articles = (
        arts.select(F.col("title").alias("name"), "article_id")
        .distinct()
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )
    return per_name.join(n_articles, "name", "full").select(
        "name",
        F.coalesce("out_links", F.lit(0)).cast("bigint").alias("out_links"),
        F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
        F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles"),
    )


def title_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct title and link target with its page id."""
    names = L.title_names(articles(spark, folder), article_links(spark, folder))
    return names.select("name", page_id("name").alias("id"))


def title_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Normal forms spelled in two or more raw ways: norm, n_spellings, spellings, id."""
    names = L.title_names(articles(spark, folder), article_links(spark, folder))
    groups = names.withColumn("norm", normalize_name("name")).groupBy("norm").agg(
        F.count(F.lit(1)).alias("n_spellings"), F.array_sort(F.collect_list("name")).alias("spellings")
    )
    multi = groups.where(F.col("n_spellings") >= 2)
    return multi.select("norm", "n_spellings", "spellings", page_id("norm").alias("id"))


def id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Page ids shared by two or more distinct normalised names (true hash collisions)."""
    names = L.title_names(articles(spark, folder), article_links(spark, folder))
    norms = names.select(normalize_name("name").alias("norm")).distinct().withColumn("id", page_id("norm"))
    groups = norms.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("norm")).alias("names")
    )
    return groups.where(F.col("n_names") >= 2)


def duplicate_article_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles carried by two or more distinct article ids."""
    pairs = articles(spark, folder).select("title", "article_id").distinct()
    groups = pairs.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("article_id")).alias("article_ids")
    )
    return groups.where(F.col("n_ids") >= 2)


def missing_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets whose page id matches no article title's page id."""
    arts = articles(spark, folder)
    title_id = arts.select(page_id("title").alias("id")).distinct()
    per_target = article_links(spark, folder).groupBy("target").agg(
        F.count(F.lit(1)).alias("in_links"), F.count_distinct("article_id").alias("n_linking_articles")
    )
    with_id = per_target.withColumn("id", page_id("target"))
    return with_id.join(title_id, "id", "left_anti").select("target", "in_links", "n_linking_articles")


def orphan_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose page id receives no link from a different page id."""
    arts = articles(spark, folder)
    links = article_links(spark, folder).select(page_id("title").alias("src"), page_id("target").alias("dst"))
    linked = links.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("id")).distinct()
    titles = arts.groupBy("title").agg(F.min("article_id").alias("article_id")).withColumn("id", page_id("title"))
    return titles.join(linked, "id", "left_anti").select("title", "article_id", "id")


def self_link_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions that link to themselves exactly or through a case/space variant."""
    links = article_links(spark, folder)
    exact = F.col("target") == F.col("title")
    variant = ~exact & (page_id("target") == page_id("title"))
    per_rev = links.groupBy("article_id", "revised_at", "title").agg(
        F.count_if(exact).alias("n_exact_self"), F.count_if(variant).alias("n_variant_self")
    )
    return per_rev.where((F.col("n_exact_self") > 0) | (F.col("n_variant_self") > 0))


def weighted_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Page-id edges of every article row's links, weighted 1 / links on the row."""
    return L.weighted_edges(articles(spark, folder))


def export_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page-id edges of the export graph: exact self-links dropped, repeats kept."""
    return L.weighted_edges(articles(spark, folder), drop_self=True).select("src", "dst")
