"""Pairs within groups, with and without salting of hot groups."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from halo.operators.pairs import pairs_within_groups
from tests.conftest import rows_of


def test_hot_groups_give_every_pair_once(spark):
    rng = random.Random(2)
    rows = [(0, v) for v in range(300)] + [(1, v) for v in range(40)]
    rows += [(g, rng.randrange(1000)) for g in range(2, 30) for _ in range(rng.randrange(0, 6))]
    rows = sorted(set(rows))
    df = spark.createDataFrame(rows, "g bigint, v bigint")
    want = sorted((g, a, b) for g, grp in itertools.groupby(rows, key=lambda r: r[0])
                  for (_, a), (_, b) in itertools.combinations(list(grp), 2) if a < b)
    for hot in (7, 50, 10**6):
        got = pairs_within_groups(df, ["g"], {"v": "a"}, {"v": "b"}, lambda: F.col("a") < F.col("b"),
                                  hot_rows=hot)
        assert rows_of(got.select("g", "a", "b")) == sorted(want, key=repr)


def test_size_bound_column(spark):
    rows = [(0, v, 300) for v in range(300)] + [(1, v, 5) for v in range(5)]
    df = spark.createDataFrame(rows, "g bigint, v bigint, n bigint")
    want = sorted(((g, a, b) for g in (0, 1) for a in range(300 if g == 0 else 5)
                   for b in range(300 if g == 0 else 5) if a < b), key=repr)
    got = pairs_within_groups(df, ["g"], {"v": "a"}, {"v": "b"}, lambda: F.col("a") < F.col("b"),
                              hot_rows=16, size_bound="n")
    assert rows_of(got.select("g", "a", "b")) == want
