"""Readers for the input tables and text files, and the plain-text sinks."""

from tallygraph.sources.tables import read_table
from tallygraph.sources.text_files import (
    parse_count_lines,
    parse_directory_lines,
    parse_edge_lines,
    read_article_dump,
    read_articles,
    read_directory,
    read_edges,
    read_lines,
    read_vertices,
    read_vocabulary,
)
from tallygraph.sources.sinks import (
    write_counts,
    write_directory_report,
    write_edges,
    write_ranking,
    write_ranking_rank_first,
    write_vertices,
)

__all__ = [
    "read_table",
    "parse_count_lines",
    "parse_directory_lines",
    "parse_edge_lines",
    "read_article_dump",
    "read_articles",
    "read_directory",
    "read_edges",
    "read_lines",
    "read_vertices",
    "read_vocabulary",
    "write_counts",
    "write_directory_report",
    "write_edges",
    "write_ranking",
    "write_ranking_rank_first",
    "write_vertices",
]
