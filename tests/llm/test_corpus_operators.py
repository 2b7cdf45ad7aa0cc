"""Corpus operators on small invented rows, odd ones included, against plain Python."""

import collections
import hashlib
import random
import time

import pytest

import corpus_pipeline
from tallygraph.llm import language_id, license_scan, near_duplicates, page_text, phrase_index, quality, source_mix
from tallygraph.llm import suffix_dedup, vector_search, web_archive

SCHEMA = "doc_id long, text string, source string, lang string, score double"


def made_up(seed, words):
    """Invented words for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = made_up(1, 300)
    texts = [base, base, base.replace(base[700:706], " zzzz ", 1), made_up(2, 200) + base[:900], made_up(3, 40)]
    texts += [None, "", "   ", "a", "word " * 3000, made_up(4, 90) + " é" * 500]
    rows = [(i, t, None if i == 4 else f"s{i % 3}", None if i % 5 == 0 else "xx", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def check_repeats(docs):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = collections.Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    for row in suffix_dedup.remove_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = {j for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1 for j in range(i, i + 400)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert row.n_spans == sum(i - 1 not in gone for i in gone)


def test_repeated_passages_match_brute_force(docs):
    check_repeats(docs)


def test_passage_amid_many_different_texts(spark, monkeypatch):
    """Over a thousand texts share a passage; no bucket holds the runs of all of them."""
    sizes, compare = [], suffix_dedup.sorted_repeats

    def watched(samples, length):
        sizes.extend(r["count"] for r in samples.groupBy("token").count().collect())
        return compare(samples, length)

    monkeypatch.setattr(suffix_dedup, "sorted_repeats", watched)
    passage = made_up(9, 75)
    texts = [f"{made_up(1000 + i, 20)} {passage} {made_up(3000 + i, 20)}" for i in range(1200)]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert max(sizes, default=0) <= 1000


def test_repeated_passage_of_51_words_is_cut(spark):
    passage = " ".join(f"w{i:03}" for i in range(51))
    texts = [f"{made_up(70 + i, 80)}{i}{passage}{'-+'[i]}{made_up(80 + i, 80)}" for i in range(2)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = [t.replace(passage, "") for t in texts]
    got = corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in got] == [(t, len(t)) for t in left]


def test_cuts_leave_whole_characters_and_other_columns(spark):
    """Two invented Cyrillic texts share a passage; it is found byte by byte, and their first bytes agree too."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("абвгдежзиклмнопрст", k=6))
    passage, own = " ".join(word() for _ in range(60)), [" ".join(word() for _ in range(30)) for _ in range(4)]
    rows = [(1, own[0] + "а" + passage + "б" + own[1], 5, "x", 1.5), (2, own[2] + "б" + passage + "в" + own[3], 5, None, None), (3, None, None, "y", 2.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, left string, size double")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got[1].text == rows[0][1].replace(passage, "") and got[2].text == rows[1][1].replace(passage, "")
    assert got[1].n_chars == len(got[1].text) and got[1].left == "x" and got[2].size is None and tuple(got[3]) == rows[2]


def test_repeats_with_too_many_ids_to_broadcast(docs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "KNOWN_IDS", 1)
    check_repeats(docs)


def test_near_duplicates_match_brute_force(docs):
    sets = {r.doc_id: set(near_duplicates.shingle_hashes(r.text).tolist()) for r in docs.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == group


def test_short_near_duplicates_are_linked(spark):
    """Short texts beside copies without their last one or two words, and a repeated id without text."""
    rows, linked = [(0, None)], {0: 0}
    for n in range(3, 22):  # shingles of the longer text
        text = made_up(100 + n, n + 4).split()
        for cut in (1, 2):
            a, b = 100 * n + 10 * cut, 100 * n + 10 * cut + 1
            changed = [f"{w}{cut}" for w in text]
            rows += [(a, " ".join(changed)), (b, " ".join(changed[:-cut]))]
            linked |= {a: a, b: a if 100 * (n - cut) >= 85 * n else b}
    rows.append((2111, None))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.component_id for r in found.where("n_shingles > 0 or doc_id = 0").collect()}
    assert got == linked


def test_copies_that_are_just_alike_enough_are_dropped(spark):
    """Texts beside copies without their last words that share exactly 80 % of the shingles, or just less."""
    rows, left = [], set()
    for i, (n, cut) in enumerate([(5, 1), (10, 2), (15, 3), (20, 4), (40, 8), (14, 3), (39, 8)] * 8):
        text = made_up(500 + i, n + 4).split()
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[:-cut]))]
        left |= {2 * i} if 100 * (n - cut) >= 80 * n else {2 * i, 2 * i + 1}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == left


def test_phrases_exact_and_near(spark):
    docs = spark.createDataFrame([(1, "x One two, THREE"), (2, "three two one"), (3, None), (4, "one"), (5, "two three")], "doc_id long, text string")
    phrases = spark.createDataFrame([(["one", "two", "three"],)], "phrase array<string>")
    index = phrase_index.build_index(docs)
    assert [(r.doc_id, r.first_word) for r in phrase_index.find_phrases(index, phrases).collect()] == [(1, 1)]
    assert {r.doc_id for r in phrase_index.find_phrases(index, phrases, slop=0).collect()} == {1, 2}


@pytest.mark.parametrize("first", [0, 2**53])
def test_contaminated_words_match_brute_force(spark, tmp_path, first):
    """Made-up items, some inside documents; ids above 2^53 don't fit floating-point numbers."""
    items = [made_up(200 + i, n) for i, n in enumerate([12, 30, 10, 4, 1])] + [None, "", made_up(201, 30)]
    texts = [items[0], f"{made_up(1, 40)} {items[1][30:]} {items[3]}", items[2].upper().replace(" ", ", "), items[4], None, "", made_up(7, 900), f"{items[0]} {items[0]}"]
    docs = spark.createDataFrame([(first + i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, term int")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = {}
    split = lambda t: [w.decode() for w in phrase_index.words(t)]
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, other in enumerate(map(split, items)):
            size = min(10, len(other))
            windows = {tuple(other[j : j + size]) for j in range(len(other) - size + 1)} if other else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[first + i] = (len(words), len(hit), len(found), digest, bool(hit))
    got = phrase_index.contaminated_documents(spark, str(tmp_path), docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected and any(e[-1] for e in expected.values())


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i * 7 % 60), "abc"[min(i % 9, 2)]) for i in range(900)] + [(900, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, second = (source_mix.mix_sources(docs).orderBy("doc_id").collect() for _ in range(2))
    assert first == second and all(r.taken <= 3 * r.size for r in first)
    for source in "abc":
        taken = sum(r.taken for r in first if r.source == source)
        assert taken == pytest.approx(next(r.target for r in first if r.source == source), rel=0.02)


def test_languages_of_odd_texts(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the thing then", "en"), ("der die das", "de"), (None, "en"), ("12 !", None), ("then the", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.train_prototypes(docs)).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "en"]


def test_edited_notice_is_found(spark):
    texts = ["Licensed under the Apach License, Version 2.0", "cc by", None, "", "General public license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = license_scan.scan_licenses(docs).collect()
    assert [[s.label for s in r.exact] for r in rows] == [[], ["cc-by"], [], [], ["gpl"]]
    assert [(s.label, s.first_word, s.edits) for s in rows[0].fuzzy] == [("apache-2.0", 0, 1)]


def test_quality_separates_held_out_texts(spark):
    rows = [(i, made_up(i, 60) if i % 2 else "BUY!! NOW!! " * (5 + i % 7), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.where("doc_id < 150").select("doc_id", "quality"))
    scored = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((scored[i] > 0.5) == bool(i % 2) for i in range(150, 200))


def test_quality_of_long_texts_stays_clear(spark):
    """Texts of two invented vocabularies; joined to a long one, they score as before."""
    words = [made_up(50 + q, 3000).split() for q in (0, 1)]
    text = lambda i, n: " ".join(random.Random(i).choices(words[i % 2], k=n))
    docs = spark.createDataFrame([(i, text(i, 150), i % 2) for i in range(400)], "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    tests = spark.createDataFrame([(i, text(i, n)) for i, n in ((1000, 150), (1001, 150), (1002, 150_000), (1003, 150_000))], "doc_id long, text string")
    bad, good, long_bad, long_good = (r.score for r in quality.score_quality(tests, model).orderBy("doc_id").collect())
    assert max(bad, long_bad) < 0.1 and min(good, long_good) > 0.9


def test_documents_the_classifier_rejects_are_dropped(spark, monkeypatch):
    scored = spark.createDataFrame([(1, 0.1, 0), (2, 0.5, 0), (3, 0.9, 1)], "doc_id long, score double, predicted int")
    monkeypatch.setattr(corpus_pipeline, "document_quality", lambda *_: scored)
    assert [r.doc_id for r in corpus_pipeline.drop_low_quality(spark, scored.select("doc_id"), "").collect()] == [3]


def test_main_text():
    tree = page_text.train_tree(page_text.np.array(page_text.EXAMPLES, float))
    page = "<nav><a>Home</a></nav><div class='ad'>Buy it</div><article><h1>A &amp; B</h1><p>One\n<b>two</b><p>Three</article><footer>x</footer>"
    assert page_text.main_text(page, tree) == "A & B\n\nOne two\n\nThree"
    assert page_text.main_text(None, tree) == ""


@pytest.mark.parametrize("holder", ["main", "div", "article"])
def test_main_text_before_short_blocks(holder):
    tree = page_text.train_tree(page_text.np.array(page_text.EXAMPLES, float))
    blocks = ["A title", made_up(20, 60), "A heading", made_up(21, 12), "Short end", made_up(22, 40), made_up(23, 90)]
    body = "".join(f"<p>{b}</p><div class='comment'>{made_up(30 + i, n)}</div>" for i, (b, n) in enumerate(zip(blocks, [4, 50] * 4)))
    page = f"<nav><a>Home</a></nav><{holder}>{body}</{holder}><div><p><a>One</a><p><a>Two more</a></div><footer>x</footer>"
    assert page_text.main_text(page, tree) == "\n\n".join(blocks)
    plain = f"<{holder}>" + "".join(f"<p>{b}</p>" for b in blocks) + f"</{holder}>"
    assert page_text.main_text(plain, tree) == "\n\n".join(blocks)


def test_archive_round_trip(spark, tmp_path):
    """Equal payloads of 100 bytes or more are stored once; large ids stay exact, and a null id stays null."""
    big = 2**53 + 1
    pages = [(big, "u", "é" * 50), (big + 1, None, "é" * 50), (big + 2, "u", None), (3, "x", "short"), (4, "x", "short"), (None, "", "y" * 300)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in web_archive.archived_pages(spark, str(tmp_path)).collect()}
    expected = {}
    for page_id, _, html in pages:
        data = (html or "").encode()
        same = [p for p, _, h in pages if h == html and len(data) >= 100 and p is not None]
        first = min(same, default=page_id)
        again = (("revisit", first) if first != page_id else ("response", None))
        expected[page_id] = (len(data), hashlib.sha256(data).hexdigest(), *again)
    assert got == expected


def test_vector_search_finds_all_in_a_small_table(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(60)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8)]
    rows += [(63, [1.0] * 7), (64, [1.0] * 9), (65, [])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    got = vector_search.search_vectors(vectors, vectors.where("id = 0")).collect()
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"])] == sorted(range(1, 60), key=lambda i: -cosine(rows[0][1], rows[i][1]))[:5]


def test_vector_search_of_no_rows(spark):
    none = spark.createDataFrame([(1, None)], "id long, vector array<double>")
    assert vector_search.search_vectors(none, none).count() == 0


def test_neighbour_found_twice_takes_one_rank(spark):
    rows = [(0, 1, 0.9), (0, 1, 0.9 + 1e-15), (0, 2, 0.8), (0, 3, 0.7)]
    found = vector_search.rank_found(spark.createDataFrame(rows, "query_id long, vec_id long, score double"), 2)
    assert sorted((r["rank"], r.vec_id) for r in found.collect()) == [(1, 1), (2, 2)]


TREE = page_text.train_tree(page_text.np.array(page_text.EXAMPLES, float))


@pytest.mark.parametrize("start", ["<main class='has-sidebar'>", "<div class='content no-ads'>", "<section id='search-engines'>"])
def test_class_names_that_only_mention_furniture(start):
    body = "<p>A title</p><p>Three plain words</p><p>This one has five words</p><p>The end</p>"
    assert page_text.main_text(f"<nav><a>Home</a></nav>{start}{body}", TREE).count("\n\n") == 3


def test_adverts_and_comments_in_paragraphs():
    page = "<article><h1>Title</h1><p>Main text of it.<p class='advert'>Buy this now<p class=comment>I like it<p>More text</article>"
    assert page_text.main_text(page, TREE) == "Title\n\nMain text of it.\n\nMore text"


def test_long_text_in_an_element_with_a_misleading_class():
    text = made_up(40, 300)
    assert page_text.main_text(f"<div class='banner'><p>{text}</div><div class='banner'>Buy</div><p>x</p>", TREE) == f"{text}\n\nx"


@pytest.mark.parametrize("piece", ["<a ", "<script ", "<!", "<a '", '<a "x', "<div class=", "</", "<!--"])
def test_broken_markup_is_scanned_in_linear_time(piece):
    begin = time.perf_counter()
    page_text.main_text(piece * (1_000_000 // len(piece)), TREE)
    assert time.perf_counter() - begin < 5


def test_license_scan_of_a_long_text(spark):
    """A made-up text that repeats a phrase 20,000 times."""
    begin = time.perf_counter()
    rows = license_scan.scan_licenses(spark.createDataFrame([(1, "cc by " * 20_000)], "doc_id long, text string")).collect()
    assert len(rows[0].exact) == 20_000 and rows[0].exact[-1].first_word == 39_998 and time.perf_counter() - begin < 20
