"""Link reports checked against brute-force pandas versions built from the link rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tallygraph.plans import graph_queries as G
from tallygraph.plans import link_queries as LQ
from test_page_id import scalar_hash


def pid(name: str) -> int:
    return scalar_hash(name.lower().replace(" ", ""))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such sample folder")
    arts = pd.DataFrame([r.asDict() for r in LQ.articles(spark, folder).collect()])
    links = pd.DataFrame([r.asDict() for r in LQ.article_links(spark, folder).collect()])
    return folder, arts, links


def rows(df, cols):
    return sorted(tuple(r) for r in df[cols].itertuples(index=False, name=None))


def got(spark, fn, folder, cols):
    return sorted(tuple(r[c] for c in cols) for r in fn(spark, folder).collect())


def test_article_links_positions_are_dense(case):
    _, _, links = case
    for _, grp in links.groupby(["article_id", "revised_at"]):
        assert sorted(grp["position"]) == list(range(1, len(grp) + 1))


def test_link_degree_stats(spark, case):
    folder, arts, links = case
    ns = links[links.target != links.title]
    out_l = ns.groupby("title").size()
    in_l = ns.groupby("target").size()
    n_art = arts.drop_duplicates(["title", "article_id"]).groupby("title").size()
    names = set(arts.title) | set(links.target)
    want = sorted((n, int(out_l.get(n, 0)), int(in_l.get(n, 0)), int(n_art.get(n, 0))) for n in names)
    assert got(spark, LQ.link_degree_stats, folder, ["name", "out_links", "in_links", "n_articles"]) == want


def test_top_linked_targets(spark, case):
    folder, _, links = case
    ns = links[links.target != links.title]
    agg = ns.groupby("target").agg(in_links=("target", "size"), n=("article_id", "nunique")).reset_index()
    agg["key"] = agg.target.map(lambda t: t.encode("utf-8"))
    agg = agg.sort_values(["in_links", "key"], ascending=[False, True]).head(100)
    want = [(i + 1, t, int(a), int(b)) for i, (t, a, b) in enumerate(agg[["target", "in_links", "n"]].itertuples(index=False))]
    res = sorted(tuple(r) for r in LQ.top_linked_targets(spark, folder).collect())
    assert res == want


def test_missing_link_targets(spark, case):
    folder, arts, links = case
    title_ids = {pid(t) for t in arts.title}
    miss = links[~links.target.map(pid).isin(title_ids)]
    agg = miss.groupby("target").agg(a=("target", "size"), b=("article_id", "nunique")).reset_index()
    want = sorted((t, int(a), int(b)) for t, a, b in agg.itertuples(index=False))
    assert got(spark, LQ.missing_link_targets, folder, ["target", "in_links", "n_linking_articles"]) == want


def test_orphan_articles(spark, case):
    folder, arts, links = case
    src, dst = links.title.map(pid), links.target.map(pid)
    linked = set(dst[src != dst])
    first = arts.groupby("title").article_id.min()
    want = sorted((t, int(a), pid(t)) for t, a in first.items() if pid(t) not in linked)
    assert got(spark, LQ.orphan_articles, folder, ["title", "article_id", "id"]) == want


def test_self_link_report(spark, case):
    folder, _, links = case
    exact = links.target == links.title
    variant = ~exact & (links.target.map(pid) == links.title.map(pid))
    df = links.assign(e=exact.astype(int), v=variant.astype(int))
    agg = df.groupby(["article_id", "revised_at", "title"]).agg(e=("e", "sum"), v=("v", "sum")).reset_index()
    agg = agg[(agg.e > 0) | (agg.v > 0)]
    want = sorted((a, r.to_pydatetime().replace(tzinfo=None), t, int(e), int(v)) for a, r, t, e, v in agg.itertuples(index=False))
    res = sorted((a, r.replace(tzinfo=None), t, e, v) for a, r, t, e, v in LQ.self_link_report(spark, folder).collect())
    assert res == want


def test_title_ids_variants_and_collisions(spark, case):
    folder, arts, links = case
    names = set(arts.title) | set(links.target)
    assert got(spark, LQ.title_ids, folder, ["name", "id"]) == sorted((n, pid(n)) for n in names)
    norms = {}
    for n in names:
        norms.setdefault(n.lower().replace(" ", ""), []).append(n)
    want_groups = sorted((k, len(v), tuple(sorted(v, key=lambda x: x.encode())), pid(k)) for k, v in norms.items() if len(v) >= 2)
    res = sorted((r.norm, r.n_spellings, tuple(r.spellings), r.id) for r in LQ.title_variant_groups(spark, folder).collect())
    assert res == want_groups
    by_id = {}
    for k in norms:
        by_id.setdefault(pid(k), []).append(k)
    want_coll = sorted((i, len(v), tuple(sorted(v, key=lambda x: x.encode()))) for i, v in by_id.items() if len(v) >= 2)
    assert sorted((r.id, r.n_names, tuple(r.names)) for r in LQ.id_collisions(spark, folder).collect()) == want_coll


def test_duplicate_titles_and_weighted_edges(spark, case):
    folder, arts, _ = case
    ids = arts.drop_duplicates(["title", "article_id"]).groupby("title").article_id.apply(sorted)
    want = sorted((t, len(v), tuple(v)) for t, v in ids.items() if len(v) >= 2)
    assert sorted((r.title, r.n_ids, tuple(r.article_ids)) for r in LQ.duplicate_article_titles(spark, folder).collect()) == want
    edges = LQ.weighted_edges(spark, folder)
    sums = edges.groupBy("src").count().count()
    assert sums > 0
    assert LQ.export_graph_job(spark, folder).count() <= edges.count()


def test_full_graph_vertices_cover_titles_and_endpoints(spark, case):
    folder, arts, _ = case
    vertices = {r.id: (r.title, r.n_rows) for r in G.full_graph_vertices(spark, folder).collect()}
    for title, n in arts.groupby("title").size().items():
        assert vertices[pid(title)][1] >= n
    edges = LQ.weighted_edges(spark, folder).collect()
    assert {e.src for e in edges} | {e.dst for e in edges} <= set(vertices)


def test_parse_status_and_malformed(spark, case):
    from tallygraph.functions.xml_links import extract_targets

    folder, arts, _ = case
    distinct = arts.drop_duplicates(["article_id", "revised_at"])
    want_status, want_bad = [], []
    for r in distinct.itertuples(index=False):
        body = None if pd.isna(r.body) else r.body
        status, targets = extract_targets(body)
        ts = r.revised_at.to_pydatetime().replace(tzinfo=None)
        want_status.append((r.article_id, ts, r.title, status, len(targets), len(set(targets))))
        if status == "malformed":
            want_bad.append((r.article_id, ts, r.title, body))
    res = sorted((a, t.replace(tzinfo=None), ti, s, n, d) for a, t, ti, s, n, d in LQ.article_parse_status(spark, folder).collect())
    assert res == sorted(want_status)
    bad = sorted((a, t.replace(tzinfo=None), ti, b) for a, t, ti, b in LQ.malformed_articles(spark, folder).collect())
    assert bad == sorted(want_bad)


def test_current_links_follow_the_newest_revision(spark, case):
    from tallygraph.functions.xml_links import extract_targets
    from tallygraph.plans import stream_queries

    folder, arts, _ = case
    newest = arts.sort_values("revised_at").groupby("article_id").tail(1)
    want = []
    for r in newest.itertuples(index=False):
        body = None if pd.isna(r.body) else r.body
        for i, t in enumerate(extract_targets(body)[1]):
            want.append((r.article_id, i + 1, r.title, t))
    res = sorted(tuple(r) for r in stream_queries.current_links(spark, folder).collect())
    assert res == sorted(want)


def test_streaming_quarantine_equals_batch_report(spark, case):
    from tallygraph.plans import stream_queries

    folder, _, _ = case
    streamed = stream_queries.streaming_malformed_articles(spark, folder)
    batch = LQ.malformed_articles(spark, folder)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_weighted_and_export_edges_as_multisets(spark, case):
    from collections import Counter

    from tallygraph.functions.xml_links import extract_targets

    folder, arts, _ = case
    weighted, export = Counter(), Counter()
    for r in arts.itertuples(index=False):
        targets = extract_targets(None if pd.isna(r.body) else r.body)[1]
        for t in targets:
            weighted[(pid(r.title), pid(t), round(1.0 / len(targets), 12))] += 1
        kept = [t for t in targets if t != r.title]
        for t in kept:
            export[(pid(r.title), pid(t))] += 1
    got_w = Counter((e.src, e.dst, round(e.weight, 12)) for e in LQ.weighted_edges(spark, folder).collect())
    got_e = Counter((e.src, e.dst) for e in LQ.export_graph_job(spark, folder).collect())
    assert got_w == weighted and got_e == export


def test_full_graph_vertices_exactly(spark, case):
    from tallygraph.functions.xml_links import extract_targets

    folder, arts, _ = case
    want = {}
    for r in arts.itertuples(index=False):
        i = pid(r.title)
        title, n = want.get(i, (None, 0))
        best = r.title if title is None or r.title.encode() < title.encode() else title
        want[i] = (best, n + 1)
        for t in extract_targets(None if pd.isna(r.body) else r.body)[1]:
            want.setdefault(pid(t), (None, 0))
    got = {r.id: (r.title, r.n_rows) for r in G.full_graph_vertices(spark, folder).collect()}
    assert got == want
