"""The three rankings on one small article dump that separates them."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tallygraph.operators import graph as G
from tallygraph.plans import graph_queries as GQ


def body(*targets, close=True):
    inner = "".join(f"<link><target>{t}</target></link>" for t in targets)
    return f"<a>{inner}" + ("</a>" if close else "")


# a made-up dump for the test; "Broken" has a deliberately malformed body
ARTICLES = [
    ("Alpha", body("Beta", "Gamma Ray", "Beta", "Alpha")),
    ("Beta", body("gamma ray", "Ghost")),
    ("Gamma Ray", body("Alpha", "GammaRay")),
    ("Source", body("Alpha")),
    ("Island", "\\N"),
    ("Broken", body("Alpha", close=False)),
]


@pytest.fixture(scope="module")
def arts(spark):
    return spark.createDataFrame(ARTICLES, "title string, body string")


def close(got: dict, want: dict):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9), k


def test_join_ranking(arts):
    got = {r.title: r.rank for r in GQ.rank_by_title_joins(arts, 2).collect()}
    close(got, {"Alpha": 0.3341666667, "Beta": 0.9575, "Gamma Ray": 0.55375, "gamma ray": 0.4545833333,
                "GammaRay": 0.3341666667, "Ghost": 0.4545833333})


def test_full_graph_ranking(arts):
    ranks = GQ.rank_full_graph(arts, 2).join(GQ.title_ids(arts), "id", "left")
    got = {r.title: r.rank for r in ranks.collect()}
    close(got, {"Alpha": 0.4882734375, "Beta": 0.308578125, "Gamma Ray": 0.4516171875, None: 0.24084375,
                "Source": 0.15, "Island": 0.15, "Broken": 0.15})


def test_edge_list_ranking(arts):
    ranks = GQ.rank_edge_list(GQ.export_edges(arts), 2).join(GQ.title_ids(arts), "id")
    got = {r.title: r.rank for r in ranks.collect()}
    close(got, {"Alpha": 0.4135, "Beta": 0.343375, "Gamma Ray": 0.4825625, "Source": 0.15})


def small_edges(spark):
    pairs = [(1, 2), (1, 3), (1, 2), (2, 3), (2, 4), (3, 1), (3, 3), (5, 1)]
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_normalised_ranking(spark):
    ranks, _, _ = G.static_ranks(small_edges(spark), rounds=2, initial_rank=1.0, normalize=True)
    got = {r.id: r.rank for r in ranks.collect()}
    close(got, {1: 1.0860002199, 2: 1.2636093698, 3: 1.8525239195, 4: 0.5999120202, 5: 0.1979544705})


def test_hot_sources_give_the_same_ranks(spark):
    edges = small_edges(spark)
    plain = {r.id: r.rank for r in G.static_ranks(edges, rounds=5, kind="plain")[0].collect()}
    split = {r.id: r.rank for r in G.static_ranks(edges, rounds=5, min_hot_out_edges=1, partitions=4, kind="hot")[0].collect()}
    close(split, plain)


def test_resume_continues_from_the_last_round(spark):
    edges = small_edges(spark)
    graph = G.prepare_graph(edges, edges.select(F.col("src").alias("id")))
    state = G.state_folder(spark, f"resume-{uuid.uuid4().hex}", graph, {"n": 1})
    start = graph.vertices.select("id", F.lit(0.15).alias("rank"))
    G.propagate(graph, start, 3, state)
    assert G.last_completed_round(spark, state, 10) == 3
    resumed, ran = G.propagate(graph, start, 6, state)
    fresh, _, _ = G.static_ranks(edges, rounds=6, kind="fresh")
    assert ran == 6
    close({r.id: r.rank for r in resumed.collect()}, {r.id: r.rank for r in fresh.collect()})


def test_a_half_written_round_does_not_stop_the_next_run(spark):
    edges = small_edges(spark)
    graph = G.prepare_graph(edges, edges.select(F.col("src").alias("id")))
    state = G.state_folder(spark, f"stopped-{uuid.uuid4().hex}", graph, {"n": 1})
    start = graph.vertices.select("id", F.lit(0.15).alias("rank"))
    G.propagate(graph, start, 2, state)
    # the third round was stopped: a folder with part of the rows and no success marker
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        half = start.limit(1).select("id", "rank", F.lit(9.0).alias("change"), F.lit(1.0).alias("degree"))
        half.write.parquet(f"{state}/round=0003/stopped")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert G.last_completed_round(spark, state, 10) == 2
    resumed, _ = G.propagate(graph, start, 5, state)
    fresh, _, _ = G.static_ranks(edges, rounds=5, kind="unbroken")
    close({r.id: r.rank for r in resumed.collect()}, {r.id: r.rank for r in fresh.collect()})


def test_refresh_after_new_edges_reaches_the_same_ranks(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    refreshed = GQ.incremental_pagerank_refresh(spark, folder).collect()
    added, _ = GQ.parse_edge_lines(GQ.read_table(spark, folder, "edge_batches"))
    edges = GQ.saved_edge_rows(spark, folder).select("src", "dst").union(added.select("src", "dst"))
    scratch, _, _ = G.static_ranks(edges, rounds=200, tolerance=1e-6, kind="scratch")
    want = {r.id: r.rank for r in scratch.collect()}
    assert {r.id for r in refreshed} == set(want)
    assert all(r.rank == pytest.approx(want[r.id], rel=1e-4) for r in refreshed)


def test_every_unscaled_rank_is_at_least_the_reset(spark):
    ranks, _, _ = G.static_ranks(small_edges(spark), rounds=3)
    assert ranks.agg(F.min("rank")).first()[0] >= 0.15 - 1e-12


def test_hot_sources_in_the_receivers_only_ranking(spark):
    rows = [("hub", t, 0.25) for t in ["a", "b", "c", "d"]] + [("a", "hub", 1.0), ("b", "a", 0.5), ("b", "hub", 0.5)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight double")
    start = spark.createDataFrame([("hub", 1.0), ("a", 1.0), ("b", 2.0)], "id string, rank double")
    plain, _ = G.receiver_ranks(edges, start, rounds=4, kind=f"plain-{uuid.uuid4().hex}")
    split, _ = G.receiver_ranks(edges, start, rounds=4, partitions=3, min_hot_out_edges=1, kind=f"hot-{uuid.uuid4().hex}")
    close({r.id: r.rank for r in split.collect()}, {r.id: r.rank for r in plain.collect()})
