"""A stored index from words to the articles that hold them, highest page rank first.

The index is a Parquet table whose folders hold the words of one hash value each, and whose
files are sorted by word and rank.  Looking a word up lists one folder and reads only the
row groups whose range of words includes it.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.page_id import page_id
from tallygraph.functions.tokens import word_array
from tallygraph.functions.xml_text import body_text
from tallygraph.session import sized_partitioning

FOLDERS = 64
# Bytes of article bodies per partition: their words take about twenty times as much memory.
BYTES_PER_PARTITION = 8_000_000
INDEX_COLUMNS = ["word", "article_id", "title", "cnt", "rank"]


def index_partitions(articles: DataFrame) -> int:
    """Partitions for indexing ``articles``, so that the words in one task don't grow with the table."""
    size = articles.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    return max(articles.sparkSession.sparkContext.defaultParallelism, -(-size // BYTES_PER_PARTITION))


def article_words(articles: DataFrame) -> DataFrame:
    """``word, article_id, title, cnt``: lower-cased words of each article's newest title and body text."""
    texts = articles.select("article_id", F.struct("revised_at", "title", body_text("body").alias("text")).alias("n"))
    # few articles have several revisions: texts are dealt out first, instead of being sorted on both sides
    newest = texts.repartition("article_id").groupBy("article_id").agg(F.max("n").alias("n"))
    # two arrays, so that no word joins title and body; the rows of an article stay in one partition
    words = newest.select("article_id", "n.title", F.explode(F.concat(word_array("n.title"), word_array("n.text"))).alias("word"))
    counts = words.select(F.lower("word").alias("word"), "article_id", "title").groupBy("article_id", "title", "word")
    return counts.agg(F.count("*").alias("cnt")).select("word", "article_id", "title", "cnt")


def write_index(words: DataFrame, ranks: DataFrame, path: str, folders: int = FOLDERS, partitions: int | None = None) -> None:
    """Store ``words`` (word, article_id, title, cnt) with the rank (id, rank) of each title's page.

    Rows are dealt out by ranges of folder, word and rank, so a word that nearly every article
    holds is written by many tasks, into several files of its folder.  ``partitions`` is the number
    of tasks of each step, by default the session's number of shuffle partitions.
    """
    titled = words.withColumn("id", page_id("title")).join(ranks.select("id", "rank"), "id", "left").drop("id")
    order = ["folders", "folder", "word", F.desc("rank"), "article_id"]
    placed = titled.withColumn("folders", F.lit(folders)).withColumn("folder", F.pmod(F.xxhash64("word"), F.lit(folders)).cast("int"))
    sorted_rows = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = sorted_rows.write.partitionBy("folders", "folder")
    with sized_partitioning(words.sparkSession, partitions) if partitions else nullcontext():
        writer.parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index: ``word, article_id, title, cnt, rank``."""
    return spark.read.parquet(path).select(*INDEX_COLUMNS)


def look_up(spark: SparkSession, path: str, word: str, k: int | None = None) -> DataFrame:
    """Articles that hold ``word`` in any case, highest rank first; only the first ``k`` if given."""
    wanted = F.lower(F.lit(word))
    index = spark.read.parquet(path)
    # the number of folders is part of their names, so this picks one folder before any file is read
    found = index.where(F.col("folder") == F.pmod(F.xxhash64(wanted), F.col("folders"))).where(F.col("word") == wanted)
    ordered = found.select(*INDEX_COLUMNS).orderBy(F.desc("rank"), "article_id")
    return ordered if k is None else ordered.limit(k)
