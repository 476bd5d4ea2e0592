"""Influence scores against a direct solution; suggestions against SQL and brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from halo.operators import paths
from halo.operators.ordering import materialize
from halo.operators.paths import reached_by_pattern
from tests.conftest import rows_of


def solved(vertices, edges, damping=0.85):
    """Scores as the solution of the linear equations."""
    at = {v: i for i, v in enumerate(vertices)}
    n, out = len(at), Counter(a for a, _ in edges)
    move = np.zeros((n, n))
    for a, b in edges:
        move[at[b], at[a]] = 1 / out[a]
    for v in vertices:
        if not out[v]:
            move[:, at[v]] = 1 / n
    return dict(zip(vertices, np.linalg.solve(np.eye(n) - damping * move, np.full(n, (1 - damping) / n))))


def assert_scores(rows, want):
    got = {r["vertex_id"]: r["score"] for r in rows}
    assert got.keys() == want.keys()
    assert max(abs(got[v] / want[v] - 1) for v in want) <= 1e-3
    assert abs(sum(got.values()) - 1) < 1e-9 and min(got.values()) >= 0.15 / len(want) * (1 - 1e-12)


def peeled(edges, vertices):
    """Core numbers by removing the vertex with the fewest neighbors again and again."""
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    left, depth, found = set(vertices), 0, {}
    while left:
        v = min(left, key=lambda v: len(near[v] & left))
        depth = max(depth, len(near[v] & left))
        found[v] = depth
        left.remove(v)
    return found


@pytest.mark.parametrize("pattern", [[("a", False)], [("a", True), ("b", True)], [("a", False), ("b", True), ("a", False)]])
def test_patterns_against_longer_and_longer_walks(spark, pattern):
    pick = random.Random(len(pattern))
    edges = {(pick.randrange(30), pick.randrange(30), pick.choice(["a", "b", "A", None])) for _ in range(90)}
    starts = [3, 5, 8, 8, 99]
    want, places = {}, {(s, 0, s) for s in starts}
    for length in range(1, 70):
        places = {(dst, done + step, start) for v, done, start in places for src, dst, label in edges if src == v
                  for step in (0, 1) if label and (done < len(pattern) and step and pattern[done][0] == label
                                                   or done and not step and pattern[done - 1] == (label, True))}
        for v, done, start in sorted(places):
            if done == len(pattern):
                want.setdefault(v, (length, start))
                if want[v][0] == length:
                    want[v] = min(want[v], (length, start))
    got = reached_by_pattern(spark.createDataFrame([(s,) for s in starts], "start bigint"),
                             spark.createDataFrame(list(edges), "src bigint, dst bigint, label string"), pattern)
    assert rows_of(got) == sorted([(v, *best) for v, best in want.items()], key=repr)


def test_path_steps_of_a_hub_are_dealt_over_tasks(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(paths, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    edges = spark.range(1, 4001).selectExpr("0L AS src", "id AS dst", "'a' AS label")
    got = reached_by_pattern(spark.createDataFrame([(0,)], "start bigint"), edges, [("a", False)])
    assert got.count() == 4000 and got.select("length", "start").distinct().collect() == [(1, 0)]
    assert stored[0].groupBy("vertex_id", "done", "part").count().agg(F.max("count")).first()[0] < 400
