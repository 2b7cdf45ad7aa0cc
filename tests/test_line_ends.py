"""Unusual line-end characters inside values don't count as the end of the value."""

from tallygraph.functions.tokens import WORD_APOSTROPHES_PATTERN
from tallygraph.sources.text_files import parse_directory_lines
from pyspark.sql import functions as F


def test_apostrophe_before_a_line_separator_stays(spark):
    df = spark.createDataFrame([("a' ",), ("a'\u0085",), ("a'",)], "w string")
    got = [r[0] for r in df.select(F.regexp_replace("w", WORD_APOSTROPHES_PATTERN, "")).collect()]
    assert got == ["a' ", "a'\u0085", "a"]


def test_fields_before_a_carriage_return_are_not_trailing(spark):
    lines = spark.createDataFrame([(1, "US,Name,,\r")], "entry_id long, line string")
    parsed = parse_directory_lines(lines)
    rows = (parsed[0] if isinstance(parsed, tuple) else parsed).collect()
    assert rows[0]["name"] != "Name\r"
