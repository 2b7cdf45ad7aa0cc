"""Streaming word counts over arriving corpus lines.

Input: a streaming DataFrame with the ``corpus_lines`` columns (``line_id, source,
line_no, line, written_at, arrived_at``), delivered in arrival order.  A ``line_id`` may be
delivered again as an identical copy; every stream here counts each ``line_id`` once, so
the de-duplication state holds every ``line_id`` seen (use a RocksDB state store for large
streams; it keeps that state on local disk and checkpoints it incrementally).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygraph.operators import text as T
from tallygraph.sources.tables import BATCH_BYTES
from tallygraph.streaming.changelog import append_batches

LATE_AFTER_MICROS = 2 * 3600 * 1_000_000


def corpus_stream(spark: SparkSession, folder: str, table_file: str = "corpus_lines.parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """File-source stream over ``table_file`` in ``folder``: a file, a folder of part files, or a pattern.

    Files are taken oldest first, about ``batch_bytes`` at a time, and always at least one.
    """
    schema = "line_id bigint, source string, line_no int, line string, written_at timestamp, arrived_at timestamp"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{folder.rstrip('/')}/{table_file}*")
    )


def _is_late() -> F.Column:
    return (F.unix_micros("arrived_at") - F.unix_micros("written_at")) > LATE_AFTER_MICROS


def distinct_line_stream(lines: DataFrame) -> DataFrame:
    """Drop redelivered copies of a ``line_id`` across the whole stream."""
    return lines.dropDuplicates(["line_id"])


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``word, cnt`` over distinct line ids."""
    return T.word_count(distinct_line_stream(lines).select("line"))


def running_vocabulary_counts(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Streaming ``word, cnt`` of vocabulary words (a stream-static semi-join).

    Words are counted before they meet the vocabulary, so the join sees one row per word and batch.
    """
    return T.keep_vocabulary(running_word_counts(lines), vocabulary)


def hourly_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``window_start, word, cnt`` per UTC hour of ``written_at``, on-time lines only.

    Late lines (arrived more than two hours after being written) are excluded here; see
    :func:`late_line_stream`.  Files may arrive in any order, so there is no watermark: the
    counts of every hour stay in the state, and no on-time line is ever dropped.
    """
    on_time = distinct_line_stream(lines).where(~_is_late())
    words = T.word_tokens(on_time, keep=["written_at"])
    counts = words.groupBy(F.window("written_at", "1 hour"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.col("window.start").alias("window_start"), "word", "cnt")


def late_line_stream(lines: DataFrame) -> DataFrame:
    """Distinct lines that arrived more than two hours after they were written.

    Copies of a line are equally late, so only the late ones, without their text, need remembering.
    """
    late = distinct_line_stream(lines.where(_is_late()).drop("line"))
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros("written_at")) / F.lit(1_000_000))
    return late.select("line_id", "source", "line_no", "written_at", "arrived_at", delay.cast("bigint").alias("delay_seconds"))


def start_changelog(counts: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an aggregation in update mode, appending updated rows to a change table."""
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        append_batches(table_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_append(rows: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append rows to a Parquet table through the exactly-once file sink."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option(
        "path", table_path
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
