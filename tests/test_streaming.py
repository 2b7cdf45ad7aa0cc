"""Streams over a landing folder: copies counted once, restarts neither lose nor repeat."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import as_dict
from tallygraph.plans import link_queries, stream_queries
from tallygraph.session import fixed_partitioning, work_dir
from tallygraph.streaming import changelog
from tallygraph.streaming import link_streams as LS
from tallygraph.streaming import word_streams as WS
from tallygraph.streaming.changelog import read_latest

T0 = dt.datetime(2024, 5, 1, 10, 0, tzinfo=dt.timezone.utc)
SCHEMA = "line_id bigint, source string, line_no int, line string, written_at timestamp, arrived_at timestamp"

# made-up delivery batches; line 2 is redelivered in batch 2, line 5 arrives three hours late
BATCHES = [
    [(1, "s", 1, "a b a", T0, T0), (2, "s", 2, "b c", T0, T0 + dt.timedelta(minutes=5))],
    [(2, "s", 2, "b c", T0, T0 + dt.timedelta(minutes=5)), (3, "t", 1, "'a' d", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1))],
    [(4, "t", 2, None, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)),
     (5, "t", 3, "late e", T0, T0 + dt.timedelta(hours=3))],
]


def land(spark, folder, index):
    rows = spark.createDataFrame(BATCHES[index], SCHEMA)
    rows.coalesce(1).write.parquet(os.path.join(folder, f"batch{index}"))


def landing_stream(spark, folder):
    return (spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1).parquet(folder))


def run_counts(spark, landing, out):
    q = WS.start_changelog(WS.running_word_counts(landing_stream(spark, landing)), f"{out}/counts", f"{out}/ckpt")
    q.awaitTermination()


def test_word_counts_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out = f"{root}/landing", f"{root}/out"
    land(spark, landing, 0)
    land(spark, landing, 1)
    run_counts(spark, landing, out)
    land(spark, landing, 2)
    run_counts(spark, landing, out)  # restart from the same checkpoint
    run_counts(spark, landing, out)  # nothing new: nothing changes
    got = as_dict(read_latest(spark, f"{out}/counts", ["word"], "word string, cnt bigint"))
    assert got == {"a": 3, "b": 2, "c": 1, "d": 1, "late": 1, "e": 1}


def test_hourly_counts_route_late_lines(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out = f"{root}/landing", f"{root}/out"
    for i in range(3):
        land(spark, landing, i)
    counts = WS.hourly_word_counts(landing_stream(spark, landing))
    late = WS.late_line_stream(landing_stream(spark, landing))
    for q in [WS.start_changelog(counts, f"{out}/counts", f"{out}/c1"), WS.start_append(late, f"{out}/late", f"{out}/c2")]:
        q.awaitTermination()
    rows = read_latest(spark, f"{out}/counts", ["window_start", "word"], "window_start timestamp, word string, cnt bigint")
    got = {(r.window_start.hour, r.word): r.cnt for r in rows.collect()}
    assert got == {(10, "a"): 2, (10, "b"): 2, (10, "c"): 1, (11, "a"): 1, (11, "d"): 1}
    late_rows = spark.read.parquet(f"{out}/late").collect()
    assert [(r.line_id, r.delay_seconds) for r in late_rows] == [(5, 3 * 3600)]


def test_hourly_counts_over_unordered_part_files(spark, data_dir):
    folder, root = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="stream-test-")
    lines = spark.read.parquet(f"{folder}/corpus_lines.parquet")
    lines.repartition(4, "line_id").write.parquet(f"{root}/corpus_lines.parquet")
    whole, parts = (
        stream_queries.streaming_hourly_word_count(spark, f).agg(F.count("*"), F.sum("cnt")).first() for f in (folder, root)
    )
    assert whole == parts


def test_streamed_links_equal_batch_links(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="stream-test-")
    q = WS.start_append(LS.link_stream(LS.article_stream(spark, folder)), f"{root}/links", f"{root}/ckpt")
    q.awaitTermination()
    streamed = spark.read.parquet(f"{root}/links").select("article_id", "revised_at", "title", "position", "target")
    batch = link_queries.article_links(spark, folder)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streamed.where(F.col("position") < 1).count() == 0


def test_tasks_that_read_a_change_table_do_not_grow_with_it(spark, monkeypatch):
    monkeypatch.setattr(changelog, "ROWS_PER_PARTITION", 10, raising=False)
    table = tempfile.mkdtemp(prefix="stream-test-") + "/counts"
    write = changelog.append_batches(table)
    # made-up counts; batch 1 is replayed, and one row has no word
    batches = [[(f"w{i}", 1) for i in range(30)] + [(None, 4)], [("w3", 5), ("", 2), (None, 6)], [("w3", 7)]]
    for batch_id in (0, 1, 1, 2):
        write(spark.createDataFrame(batches[batch_id], "word string, cnt bigint"), batch_id)
    latest = read_latest(spark, table, ["word"], "word string, cnt bigint")
    assert as_dict(latest) == {f"w{i}": 1 for i in range(30)} | {"w3": 7, "": 2, None: 6}
    assert latest.rdd.getNumPartitions() == 4


def test_vocabulary_stream_counts_distinct_lines(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out = f"{root}/landing", f"{root}/out"
    for i in range(3):
        land(spark, landing, i)
    vocab = spark.createDataFrame([("a",), ("'a'",), ("late",), ("zzz",)], "word string")
    q = WS.start_changelog(WS.running_vocabulary_counts(landing_stream(spark, landing), vocab), f"{out}/c", f"{out}/k")
    q.awaitTermination()
    got = as_dict(read_latest(spark, f"{out}/c", ["word"], "word string, cnt bigint"))
    assert got == {"a": 3, "late": 1}


def test_words_are_counted_before_they_meet_a_large_vocabulary(spark):
    lines = spark.createDataFrame([(1, "a b a"), (2, "b c")], "line_id long, line string")
    vocab = spark.createDataFrame([("a",), ("c",)], "word string")
    with fixed_partitioning(spark):  # no broadcasts, as for a vocabulary that is too large for one
        counts = WS.running_vocabulary_counts(lines, vocab)
        assert as_dict(counts) == {"a": 2, "c": 1}
        plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("count(1)")


ARTICLE_SCHEMA = "article_id bigint, title string, revised_at timestamp, body string"


def test_link_stream_appends_once_across_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out = f"{root}/landing", f"{root}/out"
    rev = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    body = "<a><link><target>X</target></link><link><target>Y</target></link></a>"
    # made-up article revisions; the second batch repeats the first row and adds a malformed body
    batches = [
        [(1, "One", rev, body)],
        [(1, "One", rev, body), (2, "Two", rev, "<a><link><target>Z</target></link>")],
    ]

    def run():
        stream = spark.readStream.schema(ARTICLE_SCHEMA).option("recursiveFileLookup", "true").option(
            "maxFilesPerTrigger", 1).parquet(landing)
        for q in [WS.start_append(LS.link_stream(stream), f"{out}/links", f"{out}/c1"),
                  WS.start_append(LS.malformed_stream(stream), f"{out}/bad", f"{out}/c2")]:
            q.awaitTermination()

    spark.createDataFrame(batches[0], ARTICLE_SCHEMA).coalesce(1).write.parquet(f"{landing}/b0")
    run()
    spark.createDataFrame(batches[1], ARTICLE_SCHEMA).coalesce(1).write.parquet(f"{landing}/b1")
    run()
    links = sorted((r.article_id, r.position, r.target) for r in spark.read.parquet(f"{out}/links").collect())
    assert links == [(1, 1, "X"), (1, 2, "Y")]
    assert [r.article_id for r in spark.read.parquet(f"{out}/bad").collect()] == [2]


@pytest.mark.parametrize("name", ["streaming_hourly_word_count", "streaming_word_count", "streaming_link_extraction", "streaming_vocabulary_count", "streaming_malformed_articles", "streaming_late_lines"])
def test_small_files_share_a_batch(spark, data_dir, name):
    source, folder = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="stream-test-")
    for table in ("corpus_lines", "articles", "pattern_lines"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(4).write.parquet(f"{folder}/{table}.parquet")
    seen = set(glob.glob(f"{work_dir(spark)}/{name}/*/checkpoints/*"))
    getattr(stream_queries, name)(spark, folder)
    streams = set(glob.glob(f"{work_dir(spark)}/{name}/*/checkpoints/*")) - seen
    assert streams and all(len(glob.glob(f"{s}/commits/[0-9]*")) == 1 for s in streams)


def remembered_rows(stream, out: str) -> int:
    query = WS.start_append(stream, f"{out}/rows", f"{out}/k")
    query.awaitTermination()
    return sum(s["numRowsUpdated"] for p in query.recentProgress for s in p["stateOperators"])


def test_only_late_lines_are_remembered(spark, data_dir):
    out = tempfile.mkdtemp(prefix="stream-test-")
    stream = WS.corpus_stream(spark, os.path.join(data_dir, "sf0.001"))
    assert remembered_rows(WS.late_line_stream(stream), out) == spark.read.parquet(f"{out}/rows").count() > 0


def test_only_malformed_revisions_are_remembered(spark, data_dir):
    out = tempfile.mkdtemp(prefix="stream-test-")
    stream = LS.article_stream(spark, os.path.join(data_dir, "sf0.01"))
    assert remembered_rows(LS.malformed_stream(stream), out) == spark.read.parquet(f"{out}/rows").count() > 0
