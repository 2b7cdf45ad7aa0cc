"""Link extraction rules for XML article bodies."""

from __future__ import annotations

import pytest

from tallygraph.functions.xml_links import extract_targets, parse_links

# made-up bodies for the test; several are deliberately malformed XML
CASES = [
    ("<a><link><target>A</target></link><p><link><target>B</target></link></p></a>", "ok", ["A", "B"]),
    ("<link><target>R</target></link>", "ok", ["R"]),
    ("<a><link><target>New <b>York</b> City</target></link></a>", "ok", ["New York City"]),
    ("<a><link><target/></link></a>", "ok", [""]),
    ("<a><link><target>A &amp; B</target></link></a>", "ok", ["A & B"]),
    ("<a><link><x><target>N</target></x></link><target>M</target></a>", "ok", []),
    ('<a xmlns:w="u"><w:link><w:target>P</w:target></w:link></a>', "ok", ["P"]),
    ("<a><w:link><w:target>U</w:target></w:link></a>", "ok", ["U"]),
    ("<a><link><target> padded </target><target>x</target><target>x</target></link></a>", "ok", [" padded ", "x", "x"]),
    ("<a><link><target>A</target></link>", "malformed", []),
    ("<a><link><target>A&nbsp;B</target></link></a>", "malformed", []),
    ("<a>&</a>", "malformed", []),
    ("<a><b></a></b>", "malformed", []),
    ("plain text", "malformed", []),
    ("<a/>trailing", "malformed", []),
    ("", "malformed", []),
    ("\\N", "missing", []),
    (None, "missing", []),
]


@pytest.mark.parametrize("body,status,targets", CASES)
def test_extract_targets(body, status, targets):
    assert extract_targets(body) == (status, targets)


def test_links_are_grouped_by_link_in_document_order():
    body = "<a><link><target>1<link><target>inner</target></link></target><target>2</target></link></a>"
    # the outer link's targets come first, then the nested link's
    assert extract_targets(body) == ("ok", ["1inner", "2", "inner"])


def test_spark_udf_matches_python(spark):
    df = spark.createDataFrame([(b,) for b, _, _ in CASES], "body string")
    got = [(r.p.status, list(r.p.targets)) for r in df.select(parse_links("body").alias("p")).collect()]
    assert got == [(s, t) for _, s, t in CASES]


def _final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.executedPlan().toString() if plan.nodeName() == "AdaptiveSparkPlan" else plan.toString()


def test_link_queries_parse_each_body_once(spark, data_dir):
    import os

    from tallygraph.plans import link_queries

    folder = os.path.join(data_dir, "sf0.001")
    for query in [link_queries.article_links, link_queries.article_parse_status, link_queries.link_degree_stats]:
        assert _final_plan(query(spark, folder)).count("_parse_batch(") == 1, query.__name__


def test_bodies_are_not_parsed_in_large_batches(spark):
    plan = spark.range(1).selectExpr("'<a/>' AS body").repartition(1).select(parse_links("body"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
