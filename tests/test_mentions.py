"""Pages named but not linked to, against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime
from xml.etree import ElementTree

import pytest
import regex

from tallygraph.functions.xml_links import STATUS_OK, extract_targets
from tallygraph.operators.mentions import unlinked_mentions

from test_articles import ARTICLES, page


def words(text: str) -> tuple:
    return tuple(regex.findall(r"[\p{L}\p{Nd}]+", text.lower()))


def stretches(body: str) -> list:
    """Words of each stretch of text between links."""
    found = [""]

    def visit(element):
        if element.tag.rsplit(":", 1)[-1] == "link":
            found.append("")
        else:
            found[-1] += element.text or ""
            for child in element:
                visit(child)
                found[-1] += child.tail or ""

    visit(ElementTree.fromstring(regex.sub(r"(</?)\w+:", r"\1", body)))
    return [words(f) for f in found]


def plain_mentions(current: dict, titles: set) -> dict:
    named = defaultdict(set)
    for t in titles:
        if words(t):
            named[words(t)].add(page(t))
    lengths, found = sorted({len(w) for w in named}), {}
    for article_id, (title, body) in current.items():
        status, targets = extract_targets(body)
        if status == STATUS_OK:
            places = defaultdict(set)
            for n, text in enumerate(stretches(body)):
                for i in range(len(text)):
                    for k in lengths:
                        for p in named.get(text[i : i + k], ()) if i + k <= len(text) else ():
                            places[p].add((n, i))
            for p in places.keys() - {page(t) for t in [title, *targets]}:
                found[article_id, p] = len(places[p])
    return found


def test_mentions_in_made_up_articles(spark):
    day = datetime(2024, 1, 1)
    texts = {
        "Fox": "<a>The red, RED fox of the north-west met a fox. Red f<b>o</b>x of the <w:link><target>x</target></w:link> north west</a>",
        "Red Fox": "<a>fox <link><target>fox</target></link> red<link/>fox</a>",
        "Red fox of the North West": "<a>redfox &amp; red&#160;fox</a>",
        "redfox": "<a>red fox of the north west",
        "!": "<a>! red fox of</a>",
        "\\N": None,
        "Of": "<a/>",
    }
    rows = [(i, t, day, body) for i, (t, body) in enumerate(texts.items())]
    got = {(r.article_id, r.id): r.n_mentions for r in unlinked_mentions(spark.createDataFrame(rows + rows[:2], ARTICLES)).collect()}
    red, long, of, fox = (page(t) for t in ("Red Fox", "Red fox of the North West", "Of", "Fox"))
    assert got == {(0, red): 2, (0, long): 1, (0, of): 2, (2, red): 2, (2, fox): 1, (4, red): 1, (4, fox): 1, (4, of): 1}


def test_texts_are_not_broadcast(spark, tmp_path):
    day = datetime(2024, 1, 1)
    rows = [(1, "A", day, "<a>one two three four</a>"), (2, "One two three four", day, "<a>A</a>")]
    spark.createDataFrame(rows, "article_id bigint, title string, revised_at timestamp, body string").write.parquet(f"{tmp_path}/articles")
    found = unlinked_mentions(spark.read.parquet(f"{tmp_path}/articles"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 2


def test_places_meet_titles_once_even_without_article_ids(spark):
    day = datetime(2024, 1, 1)
    texts = [(None, "Fox", "<a>red fox of the north west</a>"), (2, "Red Fox", "<a/>"), (3, "Red fox of the North West", None), (4, "Of", "<a>red fox of the north west</a>")]
    found = unlinked_mentions(spark.createDataFrame([(i, t, day, body) for i, t, body in texts + texts[:1]], ARTICLES))
    red, long, of, fox = (page(t) for t in ("Red Fox", "Red fox of the North West", "Of", "Fox"))
    got = {(r.article_id, r.id): r.n_mentions for r in found.collect()}
    assert got == {(None, red): 1, (None, fox): 1, (None, of): 1, (4, red): 1, (4, fox): 1, (4, long): 1}
    assert "posexplode" not in found._jdf.queryExecution().optimizedPlan().toString()
