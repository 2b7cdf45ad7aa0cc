"""Which vertices of a directed graph reach each other, and which lie before or behind the largest such group.

Everything rests on one step, :func:`spread`: labels travel along the edges until no vertex
receives a greater one.  It takes as many rounds as the longest shortest path it follows, and every
round is one join of the edges with the vertices that changed, and one sum over the vertices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.session import fresh_subdir, write_attempt


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_attempt(df, fresh_subdir(spark, "reachability")))


def spread(edges: DataFrame, start: DataFrame) -> DataFrame:
    """``id, label``: the greatest label of ``start`` (``id, label``) that reaches each vertex along ``edges``."""
    known = _stored(start.select("id", "label", F.lit(True).alias("changed")))
    while not known.where("changed").isEmpty():
        moved = edges.join(known.where("changed").select(F.col("id").alias("src"), "label"), "src")
        labels = known.select("id", "label", F.col("label").alias("old"))
        labels = labels.unionByName(moved.select(F.col("dst").alias("id"), "label"), allowMissingColumns=True)
        best = labels.groupBy("id").agg(F.max("label").alias("label"), F.max("old").alias("old"))
        known = _stored(best.select("id", "label", (F.col("old").isNull() | (F.col("label") > F.col("old"))).alias("changed")))
    return known.select("id", "label")


def reverse(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _without_ends(edges: DataFrame) -> DataFrame:
    """``edges`` that leave a vertex with in-edges and enter one with out-edges; no other edge is part of a cycle."""
    entered, left = edges.select(F.col("dst").alias("src")), edges.select(F.col("src").alias("dst"))
    return edges.join(entered.distinct(), "src", "left_semi").join(left.distinct(), "dst", "left_semi").select("src", "dst")


def strong_groups(edges: DataFrame) -> DataFrame:
    """``id, group_id`` of the vertices that reach another vertex which also reaches them.

    ``group_id`` is the smallest id of the group.  A vertex without a row is alone in its group.

    Every vertex first gets the greatest vertex that reaches it, by number of links.  The vertices that
    reach their greatest one in turn are its group.  The rest is treated again, without the edges
    between vertices of different greatest ones.  The largest group is usually found at once.
    """
    edges = _stored(edges.where("src <> dst").select("src", "dst").distinct())
    found = []
    while True:
        edges = _stored(_without_ends(_without_ends(edges)))
        if edges.isEmpty():
            break
        ends = edges.select(F.inline(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("o")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("o")))))
        links = F.least(F.sum("o"), F.sum(1 - F.col("o")))
        greatest = spread(edges, ends.groupBy("id").agg(links.alias("links")).select("id", F.struct("links", "id").alias("label")))
        sources = greatest.select(F.col("id").alias("src"), "label")
        targets = greatest.select(F.col("id").alias("dst"), "label")
        edges = _stored(edges.join(sources, "src").join(targets, ["dst", "label"]).select("src", "dst"))
        group = spread(reverse(edges), greatest.where("id = label.id"))
        found.append(group.select("id", F.col("label.id").alias("root")))
        done = group.select("id")
        edges = edges.join(done.withColumnRenamed("id", "src"), "src", "left_anti")
        edges = edges.join(done.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst")
    if not found:
        return edges.select(F.col("src").alias("id"), F.col("src").alias("group_id"))
    members = reduce(DataFrame.unionByName, found)
    return members.join(members.groupBy("root").agg(F.min("id").alias("group_id")), "root").select("id", "group_id")


def core_parts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, group_id, group_size, part`` of every vertex (``id``) and edge endpoint.

    The core is the largest group of vertices that reach each other (ties: the smallest ``group_id``).
    ``part`` is ``core``, ``in`` (reaches the core), ``out`` (is reached from it) or ``other``.
    """
    edges = _stored(edges.select("src", "dst").distinct())
    ids = vertices.select("id").unionByName(edges.select(F.explode(F.array("src", "dst")).alias("id"))).distinct()
    groups = ids.join(strong_groups(edges), "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    groups = _stored(groups.join(sizes, "group_id"))
    core = groups.select("group_size", "group_id").orderBy(F.desc("group_size"), "group_id").limit(1)
    members = _stored(groups.join(core.select("group_id"), "group_id", "left_semi").select("id", F.lit(1).alias("label")))
    behind = spread(edges, members).withColumnRenamed("label", "behind")
    ahead = spread(reverse(edges), members).withColumnRenamed("label", "ahead")
    both = groups.join(behind, "id", "left").join(ahead, "id", "left")
    part = F.when(F.col("ahead").isNotNull() & F.col("behind").isNotNull(), "core")
    part = part.when(F.col("ahead").isNotNull(), "in").when(F.col("behind").isNotNull(), "out").otherwise("other")
    return both.select("id", "group_id", "group_size", part.alias("part"))
