"""Graph-wide metrics against SQL statements and small hand-made graphs."""

from __future__ import annotations

import pytest

from halo.operators import triangles as tri
from halo.sources.tables import simple_undirected_edges
from tests.conftest import rows_of


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_five_vertex_graph(spark):
    # Five vertices 0..4; edges 0-1, 0-2, 0-4, 0-3, 3-2 hold the triangle {0, 2, 3}.
    base = [(0, 1), (0, 2), (0, 4), (0, 3), (3, 2)]
    variants = [base, base + [(1, 0), (2, 3), (0, 1)], base + [(0, 0)]]
    for pairs in variants:
        simple = simple_undirected_edges(_edges(spark, pairs))
        assert rows_of(tri.triangle_count(simple)) == [(1,)]
        verts = spark.createDataFrame([(i,) for i in range(6)], "vertex_id bigint")
        got = {r[0]: r[2] for r in rows_of(tri.weak_ties(verts, simple))}
        assert got == {0: 5, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0}


def test_star_has_no_triangle_and_all_pairs_weak(spark):
    n = 300
    simple = simple_undirected_edges(_edges(spark, [(0, i) for i in range(1, n + 1)]))
    assert rows_of(tri.triangle_count(simple)) == [(0,)]
    assert rows_of(tri.single_vertex_weak_ties(simple, 0)) == [(0, n * (n - 1) // 2)]
    assert rows_of(tri.single_vertex_weak_ties(simple, 10**6)) == [(10**6, 0)]
    assert rows_of(tri.approx_triangle_count(simple, seed=7)) == [(0.0,)]
