"""Upserts and daily merges: idempotent, order-aware, resumable."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from conftest import as_dict
from tallygraph.plans import text_queries
from tallygraph.streaming import incremental as I

SCHEMA = "article_id bigint, title string, revised_at timestamp, body string"
D1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
D2 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def body(*targets):
    return "<a>" + "".join(f"<link><target>{t}</target></link>" for t in targets) + "</a>"


def test_newer_revision_replaces_older_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="upsert-test-")
    # made-up article revisions for the test
    old = spark.createDataFrame([(1, "One", D1, body("X", "Y")), (2, "Two", D1, body("Z"))], SCHEMA)
    new = spark.createDataFrame([(1, "One", D2, body("Q")), (2, "Two", D1, body("Z"))], SCHEMA)
    assert I.apply_revisions(spark, root, old) == 1
    assert I.apply_revisions(spark, root, new) == 2
    assert I.apply_revisions(spark, root, old) == 2  # older and equal revisions change nothing
    assert I.apply_revisions(spark, root, new) == 2  # loading the same rows again neither
    revs = {r.article_id: r.revised_at for r in I.read_revisions(spark, root).collect()}
    assert revs == {1: D2.replace(tzinfo=None), 2: D1.replace(tzinfo=None)}
    links = sorted((r.article_id, r.position, r.target) for r in I.read_links(spark, root).collect())
    assert links == [(1, 1, "Q"), (2, 1, "Z")]


def stop_before(monkeypatch, part):
    """Make the write of one part fail, as when a run is stopped there."""
    real = DataFrameWriter.parquet

    def write(self, path, *args, **kwargs):
        if path.endswith(f"/{part}"):
            raise KeyboardInterrupt
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write)


@pytest.mark.parametrize("part", ["revisions", "links"])
def test_upsert_stopped_between_writes_loses_nothing(spark, monkeypatch, part):
    root = tempfile.mkdtemp(prefix="upsert-test-")
    # made-up article revisions for the test
    first = spark.createDataFrame([(1, "One", D1, body("X"))], SCHEMA)
    second = spark.createDataFrame([(2, "Two", D1, body("Y"))], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_before(patch, part)
        I.apply_revisions(spark, root, first)
    I.apply_revisions(spark, root, second)
    I.apply_revisions(spark, root, first)
    assert {(r.article_id, r.target) for r in I.read_links(spark, root).collect()} == {(1, "X"), (2, "Y")}


@pytest.mark.parametrize("part", ["applied", "days", "counts"])
def test_merge_stopped_between_writes_counts_once(spark, monkeypatch, part):
    root = tempfile.mkdtemp(prefix="merge-test-")
    schema = "line_id bigint, line string, arrived_at timestamp"
    rows = [(1, "a b", D1), (2, "b", D2)]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_before(patch, part)
        I.merge_daily_batches(spark, root, spark.createDataFrame(rows[:1], schema))
    assert I.merge_daily_batches(spark, root, spark.createDataFrame(rows, schema), days_per_version=1) == 2
    assert as_dict(I.read_word_counts(spark, root)) == {"a": 1, "b": 2}


def test_daily_merge_is_idempotent_and_resumable(spark):
    schema = "line_id bigint, source string, line_no int, line string, written_at timestamp, arrived_at timestamp"
    rows = [
        (1, "s", 1, "a b", D1, D1),
        (1, "s", 1, "a b", D1, D1),  # redelivered copy
        (2, "s", 2, "b c", D1, D1 + dt.timedelta(days=1)),
        (3, "s", 3, "c", D2, D2),
    ]
    lines = spark.createDataFrame(rows, schema)
    root = tempfile.mkdtemp(prefix="merge-test-")
    assert I.merge_daily_batches(spark, root, lines, max_days=1) == 1  # stop after the first day
    assert I.merge_daily_batches(spark, root, lines) == 2  # resume with the rest
    assert I.merge_daily_batches(spark, root, lines) == 0  # applying again changes nothing
    got = {r.word: (r.cnt, r.first_day.isoformat(), r.last_day.isoformat()) for r in I.read_word_counts(spark, root).collect()}
    assert got == {"a": (1, "2024-01-01", "2024-01-01"), "b": (2, "2024-01-01", "2024-01-02"),
                   "c": (2, "2024-01-02", "2024-02-01")}
    one_step = tempfile.mkdtemp(prefix="merge-test-")
    I.merge_daily_batches(spark, one_step, lines)
    assert as_dict(I.read_word_counts(spark, one_step)) == {k: v[0] for k, v in got.items()}


def test_lines_that_reach_a_merged_day_later_are_counted(spark, data_dir):
    """Half of the lines are merged first, of every day; then all of them, twice."""
    root = tempfile.mkdtemp(prefix="merge-test-")
    lines = spark.read.parquet(f"{data_dir}/sf0.001/corpus_lines.parquet")
    I.merge_daily_batches(spark, root, lines.where("line_id % 2 = 0"))
    assert I.merge_daily_batches(spark, root, lines) > 0
    assert I.merge_daily_batches(spark, root, lines) == 0
    expected = text_queries.deduplicated_word_count(spark, f"{data_dir}/sf0.001")
    got = I.read_word_counts(spark, root)
    assert {(r.word, r.cnt) for r in got.collect()} == {(r.word, r.cnt) for r in expected.collect()}
