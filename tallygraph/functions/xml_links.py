"""Link extraction from XML article bodies.

A body yields the text of every ``target`` element that is a direct child of a ``link``
element, for every ``link`` at any depth (the root included).  Links are visited in
document (pre-)order of their start tags, and each link's targets in order.  Name prefixes
such as ``w:`` are ignored and need no declaration.  A target's value is all character data
beneath it, entities decoded, inner markup removed, not trimmed; an empty element gives
the empty string.

A body that is null or the two characters ``\\N`` is *missing*.  A body that is not
well-formed XML 1.0 (empty string, undefined entity such as ``&nbsp;``, bare ``&``,
unclosed or crossed tags, text outside the root, cut off) is *malformed* and yields no
links at all.  Everything else is *ok*.

Spark's built-in ``xpath`` fails the whole query on a malformed body, splits a target that
holds inner markup and drops empty targets, so the parse is a Python UDF around the
standard library's expat parser (no namespace processing, no external entities).  It gets
its rows in batches of about a hundred, not in Arrow batches of ten thousand: the bodies and
targets of so many articles take a multiple of their size in every Python worker.
"""

from __future__ import annotations

import sys
from xml.parsers import expat

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark import cloudpickle

# Ship this module's code with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_OK = "ok"
STATUS_MISSING = "missing"
STATUS_MALFORMED = "malformed"
MISSING_BODY_MARKER = "\\N"

PARSED_TYPE = StructType(
    [StructField("status", StringType()), StructField("targets", ArrayType(StringType()))]
)


def _local(name: str) -> str:
    return name.rsplit(":", 1)[-1]


def extract_targets(body: str | None) -> tuple[str, list[str]]:
    """(status, targets) of one article body."""
    if body is None or body == MISSING_BODY_MARKER:
        return STATUS_MISSING, []
    parser = expat.ParserCreate()
    links: list[list[list[str]]] = []  # per link (pre-order): its targets' text chunks
    stack: list[tuple[str, int]] = []  # (local name, index of link if the element is a link)
    open_targets: list[list[str]] = []
    target_depths: list[int] = []

    def start(name, _attrs):
        local = _local(name)
        link_index = -1
        if local == "target" and stack and stack[-1][0] == "link":
            chunks: list[str] = []
            links[stack[-1][1]].append(chunks)
            open_targets.append(chunks)
            target_depths.append(len(stack))
        if local == "link":
            links.append([])
            link_index = len(links) - 1
        stack.append((local, link_index))

    def end(_name):
        stack.pop()
        if target_depths and target_depths[-1] == len(stack):
            target_depths.pop()
            open_targets.pop()

    def chars(data):
        for chunks in open_targets:
            chunks.append(data)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return STATUS_MALFORMED, []
    return STATUS_OK, ["".join(chunks) for link in links for chunks in link]


@F.udf(PARSED_TYPE, useArrow=False)
def _parse_batch(body: str | None) -> tuple[str, list[str]]:
    return extract_targets(body)


# One evaluation per row even when several fields of the result are used later.
_parse_udf = _parse_batch.asNondeterministic()


def parse_links(body: Column | str) -> Column:
    """struct<status, targets> for an XML body column."""
    return _parse_udf(F.col(body) if isinstance(body, str) else body)


def link_targets(body: Column | str) -> Column:
    """Just the target array of a body column (empty unless the body is ok)."""
    return parse_links(body).getField("targets")
