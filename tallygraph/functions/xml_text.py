"""Plain text of XML article bodies: character data in document order, markup removed."""

from __future__ import annotations

import sys
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def plain_text(body: str | None) -> str:
    """Character data of one body, entities decoded; empty for a missing or malformed one."""
    if body is None or body == "\\N":
        return ""
    chunks: list[str] = []
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.CharacterDataHandler = chunks.append
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return ""
    return "".join(chunks)


GAP = "\x01"  # stands for a link; no XML document can hold this character


def unlinked_text(body: str | None) -> str | None:
    """Character data outside link elements, each of which leaves a ``GAP``; null for a missing or malformed body."""
    if body is None or body == "\\N":
        return None
    chunks: list[str] = []
    open_links = 0

    def start(name, _attributes):
        nonlocal open_links
        if name.rsplit(":", 1)[-1] == "link":
            open_links += 1
            chunks.append(GAP)

    def end(name):
        nonlocal open_links
        open_links -= name.rsplit(":", 1)[-1] == "link"

    def characters(data):
        if not open_links:
            chunks.append(data)

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, characters
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return None
    return "".join(chunks)


@F.pandas_udf(StringType())
def _plain_texts(bodies: pd.Series) -> pd.Series:
    return bodies.map(plain_text, na_action=None)


def body_text(body: Column | str) -> Column:
    """Plain text of an XML body column; never null."""
    return _plain_texts(F.col(body) if isinstance(body, str) else body)


@F.pandas_udf(StringType())
def _unlinked_texts(bodies: pd.Series) -> pd.Series:
    return bodies.map(unlinked_text, na_action=None)


def text_outside_links(body: Column | str) -> Column:
    """Text of an XML body column with ``GAP`` in place of each link; null unless the body is well-formed."""
    return _unlinked_texts(F.col(body) if isinstance(body, str) else body)
