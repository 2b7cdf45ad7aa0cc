"""Groups of pages that reach each other, against plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from tallygraph.operators.reachability import core_parts


def reached(start, links: dict) -> set:
    seen, todo = set(start), list(start)
    while todo:
        fresh = links[todo.pop()] - seen
        seen |= fresh
        todo += fresh
    return seen


def plain_parts(vertices: set, edges: set) -> dict:
    out, into = defaultdict(set), defaultdict(set)
    for a, b in edges:
        out[a].add(b)
        into[b].add(a)
    group = {}
    for v in sorted(vertices):
        if v not in group:
            group |= dict.fromkeys(reached([v], out) & reached([v], into), v)
    sizes = Counter(group.values())
    core = min(sizes, key=lambda g: (-sizes[g], g), default=None)
    members = [v for v in vertices if group[v] == core]
    ahead, behind = reached(members, into), reached(members, out)
    part = lambda v: {(1, 1): "core", (1, 0): "in", (0, 1): "out", (0, 0): "other"}[v in ahead, v in behind]
    return {v: (group[v], sizes[group[v]], part(v)) for v in vertices}


@pytest.mark.parametrize("seed, n, m", [(1, 40, 45), (2, 60, 60), (3, 12, 60), (4, 5, 0)])
def test_parts_of_random_graphs(spark, seed, n, m):
    dice = random.Random(seed)
    edges = [(dice.randrange(n), dice.randrange(n)) for _ in range(m)]
    edges += [(a + 100, b + 100) for a, b in edges[: m // 3]]
    ids = set(range(n)) | {v for e in edges for v in e}
    vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
    rows = core_parts(vertices, spark.createDataFrame(edges + edges[:5], "src long, dst long")).collect()
    assert len(rows) == len(ids) and {r.id: tuple(r)[1:] for r in rows} == plain_parts(ids, set(edges))
