"""Plain-text inputs: corpus lines, article dumps, vertex, edge, vocabulary and directory files.

Every reader returns a DataFrame; parsing happens in JVM expressions.  Readers that can
meet unreadable lines return them separately so a job can quarantine them instead of
failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.functions.page_id import page_id

ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
SIGNED_DECIMAL = r"^[+-]?[0-9]+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder: ``line``.  Lines end at LF, CR LF or CR."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _strip_trailing(line: Column, sep: str) -> Column:
    # Java's String.split drops trailing empty fields; Spark's split keeps them.
    return F.regexp_replace(line, rf"(?:{sep})+\z", "")


def read_located_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, block, place, line``: lines with where they stand, for :func:`number_lines`.

    ``block`` is the first byte of the part of the file that one task reads as a whole, and
    ``place`` grows along it.
    """
    meta = F.col("_metadata")
    return spark.read.text(path).select(
        meta["file_path"].alias("file"), meta["file_block_start"].alias("block"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")
    )


def number_lines(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    """``lines`` (some rows of :func:`read_located_lines`) with ``line_no``, from 1 in each file.

    A large file is read by many tasks, none of which knows how many lines come before its part.
    One pass counts the lines of every part; only these counts are added up along the file and meet ``lines``.
    """
    blocks = read_located_lines(spark, path).groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n")
    offsets = blocks.select("file", "block", (before - F.col("first") + 1).alias("offset"))
    numbered = lines.join(offsets, ["file", "block"]).withColumn("line_no", F.col("place") + F.col("offset"))
    return numbered.drop("block", "place", "offset")


def read_article_dump(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Article dump lines ``id<TAB>title<TAB>time<TAB>body``: (``title, body`` rows, rejected lines).

    Trailing empty fields are dropped as in the original dump reader; a line without a
    fourth field has a null body.  Lines without a title field hold no article and are
    returned as ``file, line_no, line``.
    """
    lines = read_located_lines(spark, path)
    fields = F.split(_strip_trailing(F.col("line"), "\t"), "\t")
    articles = lines.select(F.get(fields, 1).alias("title"), F.get(fields, 3).alias("body")).where(F.col("title").isNotNull())
    return articles, number_lines(spark, path, lines.where(F.get(fields, 1).isNull()))


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """The ``title, body`` rows of :func:`read_article_dump`."""
    return read_article_dump(spark, path)[0]


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split edge-list lines into (valid, invalid) DataFrames.

    Empty lines and lines starting with ``#`` are skipped.  Any other line is cut at runs
    of ASCII whitespace; it is valid when its first two fields are decimal integers with
    an optional sign that fit in 64 bits (further fields are ignored).  A line that starts
    with whitespace has an empty first field and is invalid.  ``valid`` keeps the other
    columns of ``lines`` plus ``src`` and ``dst``; ``invalid`` keeps the other columns and
    the raw line.
    """
    line = F.col(line_col)
    fields = F.split(line, ASCII_WHITESPACE_RUN)
    f0, f1 = F.get(fields, 0), F.get(fields, 1)
    # the pattern rules out Spark's lenient forms ("1.5", " 7"); try_cast catches overflow
    src = F.when(f0.rlike(SIGNED_DECIMAL), f0.try_cast("bigint"))
    dst = F.when(f1.rlike(SIGNED_DECIMAL), f1.try_cast("bigint"))
    considered = lines.where((F.length(line) > 0) & ~line.startswith("#"))
    parsed = considered.withColumn("src", src).withColumn("dst", dst)
    valid = parsed.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).drop(line_col)
    invalid = parsed.where(F.col("src").isNull() | F.col("dst").isNull()).drop("src", "dst")
    return valid, invalid


def read_edges(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Edge-list text file: (valid ``src, dst`` rows, invalid ``file, line_no, line`` rows)."""
    valid, invalid = parse_edge_lines(read_located_lines(spark, path))
    return valid.select("src", "dst"), number_lines(spark, path, invalid)


def read_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Vertex text file: the whole line is a title; ``id`` is its page id."""
    return read_lines(spark, path).select(page_id("line").alias("id"), F.col("line").alias("title"))


def parse_directory_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split ``country,name,website`` lines into (entries, invalid lines).

    The line splits at every comma after trailing empty fields are removed; lines left
    with fewer than two fields are invalid.  country is the first field and website the
    last (the name again on a two-field line); the name is the second field, or
    ``second + ", " + third`` when there are more than three fields.  Nothing is trimmed
    and quotes are not interpreted.  ``id`` is the page id of the name.
    """
    parsed = lines.withColumn("_fields", F.split(_strip_trailing(F.col(line_col), ","), ","))
    fields = F.col("_fields")
    name = F.when(F.size(fields) > 3, F.concat(F.get(fields, 1), F.lit(", "), F.get(fields, 2))).otherwise(
        F.get(fields, 1)
    )
    entries = (
        parsed.where(F.size("_fields") >= 2)
        .withColumn("country", F.get(F.col("_fields"), 0))
        .withColumn("name", name)
        .withColumn("website", F.element_at(F.col("_fields"), -1))
        .drop("_fields", line_col)
        .withColumn("id", page_id("name"))
    )
    invalid = parsed.where(F.size("_fields") < 2).drop("_fields")
    return entries, invalid


def read_directory(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Directory text file: (entries, invalid ``file, line_no, line`` rows)."""
    entries, invalid = parse_directory_lines(read_located_lines(spark, path))
    return entries.drop("file", "block", "place"), number_lines(spark, path, invalid)


def parse_count_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word``: the distinct words of ``word<TAB>count`` lines.

    A line loses leading and trailing characters up to U+0020 and ends at its first ASCII
    whitespace, so one that starts with a tab gives its count, and a blank one the empty word.
    """
    trimmed = F.regexp_replace(F.col(line_col), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    return lines.select(F.regexp_extract(trimmed, r"\A[^ \t\n\x0B\f\r]*", 0).alias("word")).distinct()


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Set of the words of a saved count file: ``word``."""
    return parse_count_lines(read_lines(spark, path))
