"""Periods of links, loaded in any order, against plain Python."""

from __future__ import annotations

import os
import random
from datetime import datetime

import duckdb
import pytest

from tallygraph.functions.xml_links import extract_targets
from tallygraph.plans import stream_queries
from tallygraph.streaming import link_history

from test_articles import ARTICLES, page


def plain_periods(rows: list) -> set:
    revisions = {}
    for article_id, _, revised_at, body in rows:
        revisions.setdefault(article_id, {})[revised_at] = {page(t) for t in extract_targets(body)[1]}
    found = set()
    for article_id, by_time in revisions.items():
        times, since = sorted(by_time), {}
        for t in times:
            found |= {(article_id, p, since.pop(p), t) for p in since.keys() - by_time[t]}
            since |= dict.fromkeys(by_time[t] - since.keys(), t)
        found |= {(article_id, p, start, None) for p, start in since.items()}
    return found


def periods(df) -> list:
    return [(r.article_id, r.id, r.valid_from, r.valid_to) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_match_plain_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    if not os.path.isdir(path):
        pytest.skip("no such sample")
    rows = duckdb.sql(f"SELECT article_id, title, revised_at::TIMESTAMP, body FROM '{path}/articles.parquet'").fetchall()
    got = periods(stream_queries.link_history_job(spark, path))
    assert len(got) == len(set(got)) and set(got) == plain_periods(rows)
    assert any(p[3] for p in got)
    lasting = {p[:2] for p in got if p[3] is None}
    assert lasting == {(r.article_id, page(r.target)) for r in stream_queries.current_links(spark, path).collect()}


def test_revisions_may_arrive_in_any_order(spark, tmp_path):
    # made up for the test: article 1 gains, loses and regains links; 2 and 3 have odd bodies
    def body(names: str) -> str:
        return "<a>" + "".join(f"<link><target>{n}</target></link>" for n in names) + "</a>"

    bodies = ["xy", "xX", "y", "", "xyz", "z"]
    rows = [(1, "One", datetime(2024, 1, d + 1), body(b)) for d, b in enumerate(bodies)]
    rows += [(2, "Two", datetime(2024, 1, 1), body("x")), (2, "Two", datetime(2024, 1, 2), "<a>broken"), (3, "Three", datetime(2024, 1, 1), None)]
    random.Random(5).shuffle(rows)
    root = f"{tmp_path}/history"
    for i in range(0, len(rows), 3):
        assert link_history.add_revisions(spark, root, spark.createDataFrame(rows[i : i + 3] + rows[i : i + 1], ARTICLES)) == 3
        got = periods(link_history.read_periods(spark, root))
        assert len(got) == len(set(got)) and set(got) == plain_periods(rows[: i + 3])
    assert link_history.add_revisions(spark, root, spark.createDataFrame(rows, ARTICLES)) == 0
    then = link_history.links_at(link_history.read_periods(spark, root), datetime(2024, 1, 2, 12))
    assert {tuple(r) for r in then.collect()} == {(1, page("x"))}
