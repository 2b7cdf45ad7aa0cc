"""Article-graph rankings checked against plain-Python rank loops over the same rows."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tallygraph.functions.xml_links import extract_targets
from tallygraph.plans import graph_queries as G
from test_page_id import scalar_hash

ROUNDS = 10


def pid(name):
    return scalar_hash(name.lower().replace(" ", ""))


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(r.title, extract_targets(r.body)[1]) for r in G._articles(spark, folder).collect()]
    return folder, rows


def static(edges, vertices, rounds=ROUNDS, weights=None):
    out = defaultdict(float)
    for (s, _d), w in zip(edges, weights or [None] * len(edges)):
        out[s] += 1.0
    ranks = {v: 0.15 for v in vertices}
    for _ in range(rounds):
        acc = defaultdict(float)
        for (s, d), w in zip(edges, weights or [None] * len(edges)):
            acc[d] += ranks[s] * (w if w is not None else 1.0 / out[s])
        ranks = {v: 0.15 + 0.85 * acc.get(v, 0.0) for v in vertices}
    return ranks


def close(got, want):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12), k


def test_full_graph_ranks(spark, sample):
    folder, rows = sample
    edges = [(pid(t), pid(x)) for t, ts in rows for x in ts]
    vertices = {pid(t) for t, _ in rows} | {e for pair in edges for e in pair}
    close({r.id: r.rank for r in G.full_graph_ranks(spark, folder).collect()}, static(edges, vertices))


def test_weighted_ranks(spark, sample):
    folder, rows = sample
    edges, weights = [], []
    for t, ts in rows:
        for x in ts:
            edges.append((pid(t), pid(x)))
            weights.append(1.0 / len(ts))
    vertices = {pid(t) for t, _ in rows} | {e for pair in edges for e in pair}
    close({r.id: r.rank for r in G.weighted_pagerank(spark, folder).collect()}, static(edges, vertices, weights=weights))


def test_export_ranks_and_job(spark, sample):
    folder, rows = sample
    edges = [(pid(t), pid(x)) for t, ts in rows for x in ts if x != t]
    vertices = {e for pair in edges for e in pair}
    want = static(edges, vertices)
    titles = {}
    for t, _ in rows:
        titles[pid(t)] = min(titles.get(pid(t), t), t, key=lambda s: s.encode())
    labelled = sorted(((titles[i], i, r) for i, r in want.items() if i in titles), key=lambda x: (-x[2], x[0].encode(), x[1]))
    top = [(r.title, r.id) for r in G.export_and_rank_job(spark, folder).collect()]
    assert top[:90] == [(t, i) for t, i, _ in labelled[:90]]


def test_join_ranks(spark, sample):
    folder, rows = sample
    ranks = defaultdict(float)
    for t, _ in rows:
        ranks[t] += 1.0
    for _ in range(ROUNDS):
        acc = defaultdict(float)
        for t, ts in rows:
            kept = [x for x in ts if x != t]
            if kept and t in ranks:
                for x in kept:
                    acc[x] += ranks[t] / len(kept)
        ranks = {k: 0.15 + 0.85 * v for k, v in acc.items()}
    close({r.title: r.rank for r in G.join_pagerank_ranks(spark, folder).collect()}, ranks)


def test_method_comparison_lines_up_the_three_rankings(spark, sample):
    folder, rows = sample
    join = {r.title: r.rank for r in G.join_pagerank_ranks(spark, folder).collect()}
    graph = {r.id: r.rank for r in G.full_graph_ranks(spark, folder).collect()}
    arts = G._articles(spark, folder)
    export = {r.id: r.rank for r in G.rank_edge_list(G.export_edges(arts), ROUNDS, kind="export").collect()}
    got = {r.title: (r.join_rank, r.graph_rank, r.export_rank) for r in G.pagerank_method_comparison(spark, folder).collect()}
    assert set(got) == {t for t, _ in rows}
    for title, (j, g, e) in got.items():
        assert j == pytest.approx(join.get(title)) if title in join else j is None
        assert g == pytest.approx(graph[pid(title)])
        assert e == pytest.approx(export[pid(title)]) if pid(title) in export else e is None


@pytest.fixture(scope="module")
def saved_edges(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return folder, [(r.src, r.dst) for r in G.saved_edge_rows(spark, folder).collect()]


def trace(edges, rounds, tolerance=None):
    out = defaultdict(float)
    for s, _ in edges:
        out[s] += 1.0
    vertices = {v for e in edges for v in e}
    ranks = {v: 0.15 for v in vertices}
    steps = []
    for _ in range(rounds):
        acc = defaultdict(float)
        for s, d in edges:
            acc[d] += ranks[s] / out[s]
        new = {v: 0.15 + 0.85 * acc.get(v, 0.0) for v in vertices}
        change = max(abs(new[v] - ranks[v]) for v in vertices)
        ranks = new
        steps.append((sum(ranks.values()), change, len(vertices)))
        if tolerance is not None and change < tolerance:
            break
    return ranks, steps


def test_convergence_trace(spark, saved_edges):
    folder, edges = saved_edges
    _, steps = trace(edges, ROUNDS)
    got = sorted((r["round"], r.rank_sum, r.max_change, r.n_vertices) for r in G.pagerank_convergence_trace(spark, folder).collect())
    assert [g[0] for g in got] == list(range(1, ROUNDS + 1))
    for (_, s, c, n), (ws, wc, wn) in zip(got, steps):
        assert s == pytest.approx(ws, rel=1e-9) and c == pytest.approx(wc, rel=1e-9) and n == wn


def test_until_converged(spark, saved_edges):
    folder, edges = saved_edges
    want, steps = trace(edges, 200, tolerance=1e-6)
    rows = G.pagerank_until_converged(spark, folder).collect()
    assert {r.id for r in rows} == set(want)
    for r in rows:
        assert r.rank == pytest.approx(want[r.id], rel=1e-4)
    assert abs(rows[0].rounds - len(steps)) <= 1
