"""Connected components against a small union-find, and exact weak-tie arithmetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from halo.operators.components import connected_components
from halo.operators.triangles import pairs_among


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v in edges:
        a, b = sorted((root(u), root(v)))
        parent[b] = a
    return {x: root(x) for x in list(parent)}


def test_chains_stars_loops_and_repeats(spark):
    draw = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (900, 900)]
    edges += [(draw.randrange(200, 400), draw.randrange(200, 400)) for _ in range(90)] * 2
    got = connected_components(spark.createDataFrame(edges, "u bigint, v bigint"))
    assert {tuple(r) for r in got.collect()} == set(union_find((u, v) for u, v in edges if u != v).items())


def test_pairs_of_a_large_hub_are_exact(spark):
    d = 200_000_003
    assert spark.range(1).select(pairs_among(F.lit(d))).first()[0] == d * (d - 1) // 2
