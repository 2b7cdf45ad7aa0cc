"""Spelling variants, URL rules and source comparison on small invented rows, against plain Python or SQL."""

import random
from collections import Counter, defaultdict

import duckdb
import pytest

from tallygraph.llm import source_divergence, spelling_variants, url_rules

SOURCES = "doc_id long, text string, lang string, source string, term string, n long"


def rows_of(frame, names):
    return sorted((tuple(r[c] for c in names) for r in frame.collect()), key=repr)


def test_variants_match_brute_force(spark):
    """Short words over few letters, so that most have neighbours, some of them in long chains."""
    rng, words = random.Random(4), {}
    while len(words) < 500:
        word = "".join(rng.choices("abië", k=rng.choice([6, 6, 7, 8])))
        words[word] = 5 ** rng.randint(1, 8) + rng.randint(0, 4)
    words |= {"x" * 300: 9, "x" * 301: 90, "x" * 299 + "y": 900, "x" * 150 + "é" + "x" * 149: 5}
    near = defaultdict(set)
    letters = "abiëxyé"
    for w in words:
        edits = {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in ("", *letters) for k in (0, 1)}
        near[w] = {e for e in edits if e in words and e != w}
    form = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if words[f] >= 5 * words[w]}
    expected = []
    for w in words:
        root = w
        while root in form:
            root = form[root]
        expected.append((w, form.get(w), root, words[w], len(near[w]), words[form[w]] if w in form else None))
    found = spelling_variants.group_spellings(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert rows_of(found, found.columns) == sorted(expected, key=repr)
    assert max(len(n) for n in near.values()) > 3 and len({r[2] for r in expected}) < len(words)


def test_words_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "HELD_WORDS", 1)
    texts = [None, "", "  ", "Garden garden's GARDEN", "garden-Überall überall", "gar den", "Überall Überall" * 3]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    found = spelling_variants.count_words(docs, min_count=2)
    assert dict(found.collect()) == {"garden": 4, "Überall": 3, "ÜberallÜberall": 2}
    assert spelling_variants.spelling_variants(docs.where("false")).count() == 0


def test_longest_url_rule_wins(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("a.example.net", "/", "allow")]
    rules += [("example.net", "/en/", "block"), ("org", "/", "block"), (None, "/", "block"), ("org", None, "allow")]
    expected = {
        "http://WWW.Example.net/en/1?q=/en/x": ("www.example.net", "/en/1", "example.net/en/", "block"),
        "https://example.net/en/xy#top": ("example.net", "/en/xy", "example.net/en/x", "block"),
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "block"),
        "http://b.a.example.net/de": ("b.a.example.net", "/de", "a.example.net/", "allow"),
        "http://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.network/": ("example.network", "/", None, "allow"),
        "http://ads.example.com/net/": ("ads.example.com", "/net/", None, "block"),
        "http://org:80/": ("org:80", "/", None, "allow"),
        "http://é.org/": ("é.org", "/", "org/", "block"),
        "no scheme.net/": ("", "", None, "allow"),
        "http://" + "a." * 3000 + "net/" + "x" * 9000: ("a." * 3000 + "net", "/" + "x" * 9000, "net/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(i // 2, url, "text", 1) for i, url in enumerate([u for u in expected for _ in range(2)])] + [(None, None, "", 2)] * 3
    frame = spark.createDataFrame(pages, "page_id long, url string, path string, depth int")
    for blocks in (1, 7):
        found = url_rules.judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string"), blocks=blocks)
        assert rows_of(found, found.columns) == sorted(((i, *expected[url]) for i, url, *_ in pages), key=repr)
    assert url_rules.judge_urls(frame, spark.createDataFrame([], "host string, path string, verdict string")).where("rule is null").count() == len(pages)
    assert url_rules.judge_urls(frame.where("false"), spark.sql(url_rules.PAGE_RULES)).count() == 0


def test_page_rules_match_sql(spark, data_dir):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW pages AS FROM '{data_dir}/sf0.01/pages.parquet'")
        expected = db.sql(url_rules.PAGE_VERDICTS_SQL).fetchall()
    found = url_rules.page_verdicts(spark, f"{data_dir}/sf0.01")
    assert rows_of(found, ["page_id", "host", "path", "rule", "verdict"]) == sorted(expected, key=repr)


@pytest.mark.parametrize("held", [30, 10**6])
def test_source_distances_match_sql(spark, monkeypatch, held):
    """Invented documents of three languages; one source has no terms, one language keeps none."""
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "The", "of", "é", "naïve", "x1y"] + [f"w{'abc'[i % 3] * (i // 3 + 1)}" for i in range(12)])
    rows = [(i, " ".join(word() for _ in range(rng.randint(0, 30))), "ab"[i % 2], f"s{min(i % 7, 4)}") for i in range(240)]
    rows += [(300, None, None, None), (301, "", "a", ""), (302, "1 2", "a", None), (303, "rare", None, "s1"), (303, "rare", None, "s1"), (304, "the,of " * 4000, "b", "s0")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SOURCES)
    found = source_divergence.compare_sources(docs)
    with duckdb.connect() as db:
        db.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
        db.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", [(1000 + i, *r[1:]) for i, r in enumerate(rows)])
        expected = db.sql(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert rows_of(found, ["lang", "source", "part", "item", "value", "rank"]) == sorted(expected, key=repr)
    assert Counter(r[2] for r in expected).keys() == {"pair", "term"}
    assert source_divergence.compare_sources(docs.where("false")).count() == 0
