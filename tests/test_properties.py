"""Properties of the counting operators on generated text, and plan shape checks."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallygraph.operators import text as T

PIECES = st.sampled_from(["a", "b", "'a'", "''", "The", "the,", "x y", "\u0001z", "é", "don't", "'"])
SEPARATORS = st.sampled_from([" ", "  ", "\t", "\u000b", "\u000c", "\r\n", "\n", "\r", " \u0002 "])


@st.composite
def texts(draw):
    parts = draw(st.lists(st.tuples(PIECES, SEPARATORS), max_size=12))
    return "".join(p + s for p, s in parts)


def python_words(text):
    import re

    out = []
    for piece in re.split(r"[ \t\n\x0b\f\r]+", text):
        piece = piece.strip("".join(chr(i) for i in range(0x21)))
        if piece:
            out.append(piece.strip("'"))
    return out


def python_pairs(text):
    import re

    out = []
    for line in re.split(r"\r\n|\r|\n", text):
        w = python_words(line)
        out += [w[i] + " " + w[i + 1] for i in range(0, len(w) - 1, 2)]
    return out


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), texts()), min_size=1, max_size=8))
def test_counts_match_a_python_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "line string")
    words, pairs = {}, {}
    for v in values:
        for w in python_words(v or ""):
            words[w] = words.get(w, 0) + 1
        for p in python_pairs(v or ""):
            pairs[p] = pairs.get(p, 0) + 1
    assert {r.word: r.cnt for r in T.word_count(df).collect()} == words
    assert {r.pair: r.cnt for r in T.pair_count(df).collect()} == pairs


@SETTINGS
@given(st.lists(texts(), min_size=1, max_size=6), texts())
def test_vocabulary_count_is_word_count_restricted(spark, corpus, pattern):
    df = spark.createDataFrame([(v,) for v in corpus], "line string")
    patterns = spark.createDataFrame([(pattern,)], "line string")
    vocab = {r.word for r in T.vocabulary(patterns).collect()}
    full = {r.word: r.cnt for r in T.word_count(df).collect()}
    assert {r.word: r.cnt for r in T.vocabulary_count(df, patterns).collect()} == {
        w: c for w, c in full.items() if w in vocab}


def test_repartitioning_changes_nothing(spark):
    lines = ["a b c", "b c d e", "'' a", "x"] * 50
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    one = sorted(T.pair_count(df.coalesce(1)).collect())
    many = sorted(T.pair_count(df.repartition(13)).collect())
    assert one == many


def test_text_plans_have_no_python_and_top_k_is_a_take_ordered(spark):
    df = spark.createDataFrame([("a b",)], "line string")
    for plan_df in [T.word_count(df), T.pair_count(df), T.build_vocabulary(df)]:
        plan = plan_df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan
    top = T.word_count(df).orderBy(F.desc("cnt"), "word").limit(100)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()


@SETTINGS
@given(st.lists(st.one_of(st.none(), texts()), min_size=1, max_size=8))
def test_word_array_keeps_order(spark, values):
    from tallygraph.functions.tokens import word_array

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, line string")
    got = {r.i: None if r.w is None else list(r.w) for r in df.select("i", word_array("line").alias("w")).collect()}
    assert got == {i: None if v is None else python_words(v) for i, v in enumerate(values)}


def test_salted_top_k_per_group_equals_a_plain_window(spark):
    from pyspark.sql import Window

    from tallygraph.operators.ranking import top_k_per_group

    rows = [("big" if i % 3 else f"g{i % 7}", i, float((i * 37) % 11)) for i in range(600)]
    df = spark.createDataFrame(rows, "grp string, id bigint, score double")
    order = [F.desc("score"), F.asc("id")]
    got = sorted(top_k_per_group(df, ["grp"], order, 4, salt_column="id", buckets=5).collect())
    plain = df.withColumn("place", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    want = sorted(plain.where("place <= 4").withColumn("place", F.col("place").cast("int")).collect())
    assert got == want
