"""File-to-file jobs: read text inputs, compute, write plain-text outputs.

A job fails before any work if one of its output folders exists, and its folders appear together
when all of them are complete: a job that stopped half-way can simply run again.  ``base``
arguments are prefixes joined to the fixed folder names by plain concatenation (pass a trailing
slash for a folder).  Lines that cannot be read go to quarantine folders, as
``file<TAB>line number<TAB>line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.page_id import page_id
from tallygraph.operators import links as L
from tallygraph.operators import text as T
from tallygraph.operators.ranking import one_title_per_id, top_ranked
from tallygraph.operators.search_index import look_up
from tallygraph.plans import article_queries as AQ
from tallygraph.plans import graph_queries as GQ
from tallygraph.session import reliable_checkpoint
from tallygraph.sources import sinks
from tallygraph.sources.outputs import new_outputs
from tallygraph.sources.text_files import read_article_dump, read_directory, read_edges, read_lines, read_vocabulary

TOP_K = 100
DIRECTORY_FILE = "input/world-universities.csv"  # below ``base``, unless another path is given


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count every word of a text corpus; write ``word<TAB>count`` lines in byte order."""
    counts = T.word_count(read_lines(spark, input_path))
    with new_outputs(spark, output_path) as (output,):
        sinks.write_counts(counts, output, "word")
    return counts


def pair_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count non-overlapping word pairs; write ``pair<TAB>count`` lines in byte order."""
    counts = T.pair_count(read_lines(spark, input_path))
    with new_outputs(spark, output_path) as (output,):
        sinks.write_counts(counts, output, "pair")
    return counts


def vocabulary_count_job(
    spark: SparkSession, patterns_path: str, corpus_path: str, output_path: str, pattern_counts_path: str | None = None
) -> DataFrame:
    """Corpus counts of the pattern vocabulary; the pattern token counts go to a side folder."""
    pattern_lines = read_lines(spark, patterns_path)
    counts = T.vocabulary_count(read_lines(spark, corpus_path), pattern_lines)
    with new_outputs(spark, pattern_counts_path or output_path.rstrip("/") + "_patterns", output_path) as (side, output):
        sinks.write_counts(T.build_vocabulary(pattern_lines), side, "word")
        sinks.write_counts(counts, output, "word")
    return counts


def saved_vocabulary_count_job(spark: SparkSession, vocabulary_path: str, corpus_path: str, output_path: str) -> DataFrame:
    """Corpus counts of the words of a saved count file; ``word<TAB>count`` lines in byte order."""
    counts = T.keep_vocabulary(T.word_count(read_lines(spark, corpus_path)), read_vocabulary(spark, vocabulary_path))
    with new_outputs(spark, output_path) as (output,):
        sinks.write_counts(counts, output, "word")
    return counts


def join_pagerank_job(spark: SparkSession, base: str, input_name: str, iterations: int) -> DataFrame:
    """Title-keyed join ranking; top 100 ``(title,rank)`` to ``base + 'output'``.

    Articles whose body is malformed XML are written to ``base + 'malformed'`` as
    ``title<TAB>body`` lines instead of failing the job, dump lines without an article to
    ``base + 'quarantine/join-articles'``.
    """
    arts, rejected = read_article_dump(spark, base + input_name)
    with new_outputs(spark, base + "malformed", base + "quarantine/join-articles", base + "output") as (malformed, quarantine, output):
        report = L.parsed_articles(arts, keep_body=True).where(F.col("status") == "malformed")
        report.select(F.concat_ws("\t", "title", "body").alias("value")).write.text(malformed)
        sinks.write_quarantine(rejected, quarantine)
        top = top_ranked(GQ.rank_by_title_joins(arts, iterations), TOP_K, [F.desc("rank"), F.asc("title")])
        sinks.write_ranking(top, output)
    return top


def full_graph_pagerank_job(spark: SparkSession, input_path: str, output_path: str, iterations: int) -> DataFrame:
    """Full page-id graph ranking; top 100 ``(rank,title)`` lines, a missing title as null.

    Dump lines without an article go to the folder ``output_path + '_quarantine'``.
    """
    arts, rejected = read_article_dump(spark, input_path)
    with new_outputs(spark, output_path.rstrip("/") + "_quarantine", output_path) as (quarantine, output):
        sinks.write_quarantine(rejected, quarantine)
        ranks = GQ.attach_titles(GQ.rank_full_graph(arts, iterations), arts)
        top = top_ranked(ranks, TOP_K, [F.desc("rank"), F.asc("id")])
        sinks.write_ranking_rank_first(top, output)
    return top


def export_graph_job(spark: SparkSession, base: str, input_name: str) -> DataFrame:
    """Write ``base + 'Vertices'`` (distinct raw titles) and ``base + 'Edges'`` (src<TAB>dst)."""
    arts, rejected = read_article_dump(spark, base + input_name)
    edges = GQ.export_edges(arts)
    with new_outputs(spark, base + "quarantine/articles", base + "Vertices", base + "Edges") as (quarantine, vertices, output):
        sinks.write_quarantine(rejected, quarantine)
        sinks.write_vertices(L.distinct_titles(arts), vertices)
        sinks.write_edges(edges, output)
    return edges


def saved_graph_pagerank_job(spark: SparkSession, base: str, iterations: int) -> DataFrame:
    """Rank ``base + 'Edges'``, label ids from ``base + 'Vertices'``; top 100 to ``base + 'output2'``."""
    edges, invalid = read_edges(spark, base + "Edges")
    with new_outputs(spark, base + "quarantine/Edges", base + "output2") as (quarantine, output):
        sinks.write_quarantine(invalid, quarantine)
        ranks = GQ.rank_edge_list(edges, iterations, kind="saved-files")
        titles = one_title_per_id(read_lines(spark, base + "Vertices").select(page_id("line").alias("id"), F.col("line").alias("title")))
        top = top_ranked(ranks.join(titles, "id"), TOP_K, [F.desc("rank"), F.asc("title"), F.asc("id")])
        top = top.select("title", "id", "rank")
        sinks.write_ranking(top, output)
    return top


def export_and_rank_job(spark: SparkSession, base: str, input_name: str, iterations: int) -> DataFrame:
    """Export the graph files and rank them in one run (the edges are extracted once)."""
    arts, rejected = read_article_dump(spark, base + input_name)
    folders = [base + "quarantine/articles", base + "Vertices", base + "Edges", base + "output2"]
    with new_outputs(spark, *folders) as (quarantine, vertices, edge_folder, output):
        sinks.write_quarantine(rejected, quarantine)
        sinks.write_vertices(L.distinct_titles(arts), vertices)
        edges = reliable_checkpoint(GQ.export_edges(arts))
        sinks.write_edges(edges, edge_folder)
        ranks = GQ.rank_edge_list(edges, iterations, kind="export")
        top = top_ranked(ranks.join(GQ.title_ids(arts), "id"), TOP_K, [F.desc("rank"), F.asc("title"), F.asc("id")])
        top = top.select("title", "id", "rank")
        sinks.write_ranking(top, output)
    return top


def directory_ranking_job(spark: SparkSession, base: str, iterations: int, directory_path: str | None = None) -> DataFrame:
    """Rank ``base + 'Edges'`` and report the top 100 directory entries to ``base + 'output2'``.

    The directory is ``base + 'input/world-universities.csv'`` unless another path is given.
    """
    edges, invalid_edges = read_edges(spark, base + "Edges")
    entries, invalid = read_directory(spark, directory_path or base + DIRECTORY_FILE)
    folders = [base + "quarantine/Edges", base + "quarantine/directory", base + "output2"]
    with new_outputs(spark, *folders) as (edge_quarantine, quarantine, output):
        sinks.write_quarantine(invalid_edges, edge_quarantine)
        sinks.write_quarantine(invalid, quarantine)
        ranks = GQ.rank_edge_list(edges, iterations, kind="saved-files")
        ranked = entries.join(ranks, "id").select("country", "name", "website", "rank")
        top = top_ranked(ranked, TOP_K, [F.desc("rank"), F.asc("name")])
        sinks.write_directory_report(top, output)
    return top


def search_index_job(spark: SparkSession, folder: str, output_path: str) -> None:
    """Index the articles of a folder of tables by word."""
    with new_outputs(spark, output_path) as (output,):
        AQ.build_search_index(spark, folder, output)


def look_up_job(spark: SparkSession, index_path: str, word: str) -> None:
    """Print the 100 highest-ranked articles that hold a word."""
    for row in look_up(spark, index_path, word, TOP_K).collect():
        print(row.article_id, row.title, row.cnt, row["rank"], sep="\t")
