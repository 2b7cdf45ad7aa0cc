"""Small building blocks: graph assembly, rank labelling, ids and ordering."""

from __future__ import annotations

from tallygraph.operators import graph as G
from tallygraph.operators import links as L
from tallygraph.operators import ranking as R
from tallygraph.operators import text as T


def test_build_graph_adds_unnamed_endpoints_and_keeps_smallest_title(spark):
    vertices = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "id bigint, title string")
    edges = spark.createDataFrame([(1, 3), (3, 2)], "src bigint, dst bigint")
    got = {r.id: r.title for r in G.build_graph(vertices, edges).collect()}
    assert got == {1: "a", 2: "c", 3: None}
    assert sorted(r.id for r in G.graph_from_edges(edges).collect()) == [1, 2, 3]


def test_attach_and_label_ranks(spark):
    vertices = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, title string")
    ranks = spark.createDataFrame([(1, 0.5), (3, 0.9)], "id bigint, rank double")
    assert sorted(tuple(r) for r in R.attach_ranks(vertices, ranks).collect()) == [(1, "a", 0.5), (2, "b", 0.0)]
    assert [tuple(r) for r in R.label_ranks(vertices, ranks).collect()] == [(1, "a", 0.5)]


def test_assign_ids_distinct_titles_and_sorted_counts(spark):
    arts = spark.createDataFrame([("Gamma Ray",), ("gammaray",), ("Gamma Ray",)], "title string")
    ids = {r.title: r.id for r in L.assign_ids(arts, "title").collect()}
    assert ids == {"Gamma Ray": -1761374429, "gammaray": -1761374429}
    assert sorted(r.title for r in L.distinct_titles(arts).collect()) == ["Gamma Ray", "gammaray"]
    counts = spark.createDataFrame([("é", 1), ("Z", 2), ("a", 3), ("", 4)], "word string, cnt bigint")
    assert [r.word for r in T.sort_counts(counts, "word").collect()] == ["", "Z", "a", "é"]
