"""Prepare a text corpus for training: filter, de-duplicate, decontaminate and mix its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.llm.near_duplicates import near_duplicates
from tallygraph.llm.phrase_index import contaminated_documents
from tallygraph.llm.quality import document_quality
from tallygraph.llm.source_mix import mix_sources
from tallygraph.llm.suffix_dedup import cut_repeats
from tallygraph.session import fresh_subdir
from tallygraph.sources.tables import read_table

ALIKE_PERCENT = 80  # shared shingles from which two documents count as copies
PASSAGE_BYTES = 250  # a little less than 51 words of ordinary text take


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    bad = document_quality(spark, sf_dir, docs).where("predicted = 0")
    return docs.join(bad.select("doc_id"), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    copies = near_duplicates(docs, ALIKE_PERCENT).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of more than about 50 words that occur elsewhere."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut_repeats(docs, PASSAGE_BYTES).withColumn("n_chars", F.coalesce(length, "n_chars")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return docs.join(contaminated_documents(spark, sf_dir, docs).where("contaminated").select("doc_id"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the training mix, with the number of copies of each.

    A column of the mix whose name the documents already have is called ``mix_<name>``.
    """
    found = mix_sources(docs).where("copies > 0").select("doc_id", "size", "target", "taken", "copies")
    names = [f"mix_{c}" if c in docs.columns and c != "doc_id" else c for c in found.columns]
    return docs.join(found.toDF(*names), "doc_id")


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each one's result stored before the next reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_subdir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
