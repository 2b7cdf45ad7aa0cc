"""Page ids: 31-polynomial hash of the UTF-16 units of the lower-cased, space-free name."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygraph.functions.page_id import page_id, utf16_hash_array


def scalar_hash(name: str) -> int:
    h = 0
    data = name.encode("utf-16-le", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "little")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def test_known_ids(spark):
    names = ["Alpha", "Gamma Ray", "gamma ray", "GammaRay", "Université", "a\U0001F600", "an", "c0", "", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.id for r in df.select("name", page_id("name").alias("id")).collect()}
    assert got == {"Alpha": 92909918, "Gamma Ray": -1761374429, "gamma ray": -1761374429,
                   "GammaRay": -1761374429, "Université": 189328126, "a\U0001F600": 1866116,
                   "an": 3117, "c0": 3117, "": 0, None: None}


def test_tabs_and_no_break_spaces_are_kept(spark):
    df = spark.createDataFrame([("a b",), ("a\tb",), ("a\u00a0b",), ("ab",)], "name string")
    ids = [r.id for r in df.select(page_id("name").alias("id")).collect()]
    assert ids[0] == ids[3] and len({ids[1], ids[2], ids[3]}) == 3


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=30))
def test_vectorised_hash_matches_scalar_definition(names):
    got = list(utf16_hash_array(pd.Series(names, dtype=object)))
    assert got == [scalar_hash(n) for n in names]
