"""Column expressions shared by the operators."""

from tallygraph.functions.tokens import (
    RAW_TOKEN_PATTERN,
    line_values,
    pair_array,
    raw_token_array,
    strip_apostrophes,
    word_array,
)
from tallygraph.functions.page_id import page_id, normalize_name
from tallygraph.functions.xml_links import parse_links, link_targets

__all__ = [
    "RAW_TOKEN_PATTERN",
    "line_values",
    "pair_array",
    "raw_token_array",
    "strip_apostrophes",
    "word_array",
    "page_id",
    "normalize_name",
    "parse_links",
    "link_targets",
]
