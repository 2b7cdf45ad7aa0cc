"""Related pages and the search index, against plain Python on the sample articles and on made-up ones."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import pytest

from tallygraph.functions.xml_links import extract_targets
from tallygraph.operators import search_index
from tallygraph.plans import graph_queries

ARTICLES = "article_id long, title string, revised_at timestamp, body string"


def page(name: str) -> int:
    h = 0
    units = name.lower().replace(" ", "").encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + units[i] * 256 + units[i + 1]) % 2**32
    return h - 2**32 if h >= 2**31 else h


def newest(folder: str) -> dict:
    """article_id -> (title, body) of each article's newest revision, and all titles."""
    rows = duckdb.sql(f"SELECT article_id, revised_at, title, body FROM '{folder}/articles.parquet'").fetchall()
    current = {}
    for article_id, revised_at, title, body in rows:
        if article_id not in current or revised_at > current[article_id][0]:
            current[article_id] = (revised_at, title, body)
    return {k: v[1:] for k, v in current.items()}, {r[2] for r in rows}


def test_index_of_made_up_articles(spark, tmp_path):
    day = lambda d: datetime(2024, 1, d)
    rows = [
        (1, "The Fox", day(1), "<a>old words</a>"),
        (1, "The Fox", day(2), "<a>'Fox' f<b>o</b>x &amp; dog<link><target>Dog</target></link></a>"),
        (1, "The Fox", day(2), "<a>'Fox' f<b>o</b>x &amp; dog<link><target>Dog</target></link></a>"),
        (2, "Dog", day(1), "<a>ÉTÉ fox,</a>"),
        (3, "dog", day(1), "<a>broken"),
        (4, "Nothing", day(1), None),
        (5, "''", day(1), "\\N"),
    ]
    words = search_index.article_words(spark.createDataFrame(rows, ARTICLES))
    ranks = spark.createDataFrame([(page("The Fox"), 0.2), (page("dog"), 0.7), (page("nothing"), 0.15)], "id long, rank double")
    search_index.write_index(words, ranks, f"{tmp_path}/index", folders=4)
    got = {(r.word, r.article_id): (r.title, r.cnt, r["rank"]) for r in search_index.read_index(spark, f"{tmp_path}/index").collect()}
    assert got == {
        ("the", 1): ("The Fox", 1, 0.2), ("fox", 1): ("The Fox", 3, 0.2), ("&", 1): ("The Fox", 1, 0.2), ("dogdog", 1): ("The Fox", 1, 0.2),
        ("dog", 2): ("Dog", 1, 0.7), ("été", 2): ("Dog", 1, 0.7), ("fox,", 2): ("Dog", 1, 0.7), ("dog", 3): ("dog", 1, 0.7),
        ("nothing", 4): ("Nothing", 1, 0.15), ("", 5): ("''", 1, None),
    }
    assert [r.article_id for r in search_index.look_up(spark, f"{tmp_path}/index", "DOG").collect()] == [2, 3]


def test_rank_changes_cover_both_graphs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    old = {r.id: r["rank"] for r in graph_queries.saved_graph_ranks(spark, folder).collect()}
    edges = duckdb.sql(f"SELECT title, body FROM '{folder}/articles.parquet'").fetchall()
    edges = [(page(title), page(t)) for title, body in edges for t in extract_targets(body)[1] if t != title]
    out, new = Counter(a for a, _ in edges), dict.fromkeys((p for e in edges for p in e), 0.15)
    for _ in range(10):
        shares = defaultdict(float)
        for a, b in edges:
            shares[b] += new[a] / out[a]
        new = {p: 0.15 + 0.85 * shares[p] for p in new}
    names = {}
    for title in sorted(newest(folder)[1], key=lambda t: t.encode(), reverse=True):
        names[page(title)] = title
    saved = {}
    for (line,) in duckdb.sql(f"SELECT line FROM '{folder}/saved_vertices.parquet'").fetchall():
        saved[page(line)] = min(saved.get(page(line), line), line, key=lambda t: t.encode())
    rows = {r.id: r for r in graph_queries.rank_change_job(spark, folder).collect()}
    assert rows.keys() == old.keys() | new.keys() and old.keys() & new.keys() and old.keys() ^ new.keys()
    for i, r in rows.items():
        assert r.title == names.get(i, saved.get(i)) and r.old_rank == old.get(i) and r.new_rank == pytest.approx(new.get(i))
        assert r.ratio == (pytest.approx(r.new_rank / r.old_rank) if i in old and i in new else None)
