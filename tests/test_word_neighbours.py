"""Numbering of words across lines, and contexts that cross blocks."""

from __future__ import annotations

import pytest

from tallygraph.operators.concordance import concordance, numbered_lines, text_blocks
from tallygraph.session import fixed_partitioning


@pytest.mark.parametrize("block, width", [(1, 5), (3, 5), (7, 2), (256, 5)])
def test_contexts_are_the_same_for_every_block_size(spark, block, width):
    # made up for the test: line numbers in three groups, one repeated, and lines without words
    texts = [(1, 1, "a b"), (2, 2, None), (3, 2, "  "), (5, 20_000, "c"), (4, 20_000, "'' a"), (6, 30_001, " ".join("defgahijklmnopqa"))]
    lines = spark.createDataFrame([("x", no, i, t) for i, no, t in texts] + [("y", 1, 7, "a")], "source string, line_no int, line_id long, line string")
    words = ["a", "b", "", "a", "c", *"defgahijklmnopqa"]
    ids = [1, 1, 4, 4, 5] + [6] * 16
    expected = {
        ("x", i + 1, ids[i], w, " ".join(words[max(0, i - width) : i]), " ".join(words[i + 1 : i + 1 + width]))
        for i, w in enumerate(words)
        if w in ("a", "")
    } | {("y", 1, 7, "a", "", "")}
    vocabulary = spark.createDataFrame([("a",), ("",), ("a",)], "word string")
    got = [tuple(r) for r in concordance(numbered_lines(lines), vocabulary, width, block).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_numbering_shuffles_each_line_once_to_drop_copies(spark):
    # made up for the test: line 1 comes twice, and some lines lack a source, a number or words
    rows = [("x", 1, 1, "a b"), ("x", 1, 1, "a b"), ("x", 20_000, 2, "'' c"), (None, 1, 3, "d"), ("x", None, 4, "e"), ("x", 2, 5, None), ("y", 1, 6, "f")]
    lines = spark.createDataFrame(rows, "source string, line_no int, line_id long, line string").distinct()
    with fixed_partitioning(spark):
        numbered = numbered_lines(lines)
        assert {(r.source, r.line_id, *r.words, r.start) for r in numbered.collect()} == {("x", 1, "a", "b", 1), ("x", 2, "", "c", 3), ("y", 6, "f", 0)}
        plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan


def test_blocks_move_text_instead_of_arrays(spark):
    numbered = spark.createDataFrame([("x", 1, ["", "b", ""], 0), ("x", 2, [""], 3)], "source string, line_id long, words array<string>, start long")
    blocks = text_blocks(numbered, width=1, block=3)
    assert sorted((r.block, r.begin, r.text) for r in blocks.collect()) == [(0, 1, ["", "b", "", ""]), (1, 3, ["", ""])]
    assert "array_join" in blocks._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_of_a_concordance_do_not_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr("tallygraph.operators.concordance.WORDS_PER_PARTITION", 10, raising=False)
    numbered = spark.createDataFrame([("x", i, ["a", "b"], 2 * i) for i in range(30)], "source string, line_id long, words array<string>, start long")
    found = concordance(numbered, spark.createDataFrame([("a",)], "word string"), width=1, block=4)
    with fixed_partitioning(spark):
        assert found.rdd.getNumPartitions() == 7 and found.count() == 30
