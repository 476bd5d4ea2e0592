"""Circles of chained triangles, and those of the ego file sets against a brute-force search."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from halo.operators.circles import triangle_circles
from halo.plans import ego_jobs
from tests.conftest import rows_of, sf


def brute_force(edges):
    near = defaultdict(set)
    for u, v in edges:
        near[u].add(v)
        near[v].add(u)
    left = {frozenset((u, v, w)) for u, v in edges for w in near[u] & near[v]}
    by_link = defaultdict(set)
    for t in left:
        for link in combinations(sorted(t), 2):
            by_link[link].add(t)
    while left:
        todo, members = [left.pop()], set()
        while todo:
            t = todo.pop()
            members |= t
            for link in combinations(sorted(t), 2):
                found = by_link[link] & left
                left -= found
                todo += found
        yield tuple(sorted(members))


def test_triangles_sharing_one_vertex_stay_apart(spark):
    edges = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 5), (4, 6), (5, 6), (6, 7)]
    got = rows_of(triangle_circles(spark.createDataFrame(edges, "u bigint, v bigint")))
    assert got == [(3, (4, 5, 6)), (4, (1, 2, 3, 4))]
    assert sorted(m for _, m in got) == sorted(brute_force(edges))


def test_circles_of_ego_files(spark):
    base = sf("sf0.001")
    graphs = defaultdict(set)
    for dataset, ego, src, dst in ego_jobs.load_ego_edges(spark, base).collect():
        if src != dst and ego not in (src, dst):
            graphs[dataset, ego].add((min(src, dst), max(src, dst)))
    want = [(*key, len(m), m) for key, edges in graphs.items() for m in brute_force(edges)]
    assert rows_of(ego_jobs.ego_circles(spark, base)) == sorted(want, key=repr)
