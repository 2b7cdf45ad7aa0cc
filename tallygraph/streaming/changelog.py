"""An append-only change table for running aggregates.

Each micro-batch of an ``update``-mode aggregation appends its updated rows together with
``batch_id``.  Rows of a replayed batch are identical to the first attempt, so reading the
row with the greatest ``batch_id`` per key gives exactly-once results without deleting or
overwriting anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Change rows that one task sorts when the table is read.
ROWS_PER_PARTITION = 500_000


def append_batches(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows (plus ``batch_id``) to a table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_path)

    return write


def read_latest(spark: SparkSession, table_path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Current rows of a change table: per key, the row of the greatest ``batch_id``."""
    reader = spark.read.schema(schema + ", batch_id bigint") if schema else spark.read
    changes = reader.parquet(table_path)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    # a batch has one row per key, so little could be combined before the shuffle: rows are dealt out first, then
    # sorted once, in tasks that don't grow with the table
    dealt = changes.repartition(changes.count() // ROWS_PER_PARTITION + 1, *keys)
    newest = F.max(F.struct("batch_id", *values)).alias("_n")
    return dealt.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in values])
