"""Tokenising and counting rules on small hand-made inputs."""

from __future__ import annotations

from conftest import as_dict
from tallygraph.operators import text as T

# made-up corpus and pattern lines for the test
CORPUS = ["a b c d e", "  a\tb  ", "'tis ''a'' don't dogs'", "'' a", "The the the,", "solo", ""]
PATTERNS = ["a a 'tis dogs the missing ''"]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_word_count(spark):
    got = as_dict(T.word_count(lines(spark, CORPUS)))
    assert got == {"": 1, "The": 1, "a": 4, "b": 2, "c": 1, "d": 1, "dogs": 1, "don't": 1,
                   "e": 1, "solo": 1, "the": 1, "the,": 1, "tis": 1}


def test_pair_count_does_not_overlap(spark):
    got = as_dict(T.pair_count(lines(spark, CORPUS)), "pair")
    assert got == {" a": 1, "The the": 1, "a b": 2, "c d": 1, "don't dogs": 1, "tis a": 1}


def test_vocabulary_keeps_apostrophes(spark):
    assert as_dict(T.build_vocabulary(lines(spark, PATTERNS))) == {
        "''": 1, "'tis": 1, "a": 2, "dogs": 1, "missing": 1, "the": 1}
    got = as_dict(T.vocabulary_count(lines(spark, CORPUS), lines(spark, PATTERNS)))
    assert got == {"a": 4, "dogs": 1, "the": 1}


def test_control_characters_and_no_break_space(spark):
    line = "x y \u0001z\u0001 \u0002 p\u000bq"
    got = [r.word for r in T.raw_tokens(lines(spark, [line])).collect()]
    assert got == ["x y", "z", "p", "q"]


def test_line_breaks_inside_a_value_end_pairs(spark):
    got = as_dict(T.pair_count(lines(spark, ["a b c\r\nd e\rf g\nh"])), "pair")
    assert got == {"a b": 1, "d e": 1, "f g": 1}


def test_null_and_blank_lines_give_nothing(spark):
    df = lines(spark, [None, "", " \t ", "\u0001"])
    assert T.word_count(df).count() == 0
    assert T.pair_count(df).count() == 0


def test_apostrophe_only_tokens_fill_pair_slots(spark):
    got = as_dict(T.pair_count(lines(spark, ["'' '' a b", "''x'' y'' '' z"])), "pair")
    assert got == {" ": 1, "a b": 1, "x y": 1, " z": 1}


def test_top_counts_orders_ties_by_key(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, cnt bigint")
    rows = T.top_counts(counts, "word", 3).collect()
    assert [(r.place, r.word, r.cnt) for r in rows] == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]
