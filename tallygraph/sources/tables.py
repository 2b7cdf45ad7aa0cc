"""Input tables stored as one Parquet dataset per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the tables the jobs read; selecting them lets the scan prune the rest.
TABLE_COLUMNS = {
    "corpus_lines": ["line_id", "source", "line_no", "line", "written_at", "arrived_at"],
    "pattern_lines": ["line_no", "line"],
    "articles": ["article_id", "title", "revised_at", "body"],
    "saved_vertices": ["line_no", "line"],
    "saved_edges": ["line_no", "line"],
    "directory_lines": ["entry_id", "line"],
    "edge_batches": ["line_no", "exported_at", "line"],
    "saved_counts": ["line_no", "line"],
}

# Size of the files that a stream over a table takes into one micro-batch.  Each batch reads and
# commits the state of every partition, so batches of single small files mostly do that.
BATCH_BYTES = 1 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    With ``spread``, a scan that yields fewer splits than the cluster's default
    parallelism (a small file with one row group) is spread round-robin over the cores, so
    the per-row work after it (tokenising, XML parsing) does not run in one task.  Large
    tables have many splits and are read as they are.
    """
    df = spark.read.parquet(table_path(folder, name))
    cols = TABLE_COLUMNS.get(name)
    df = df.select(*cols) if cols else df
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df
