"""Neighborhood structure: SQL statements, brute force and a hub graph."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from halo.operators import subgraphs as sg
from halo.plans import accounts as acc
from halo.plans import subgraph_jobs as sj
from halo.sources.tables import simple_undirected_edges
from tests.conftest import assert_matches_sql, rows_of, sf

CASES = [
    (sj.induced_neighborhood_edges, sj.INDUCED_EDGES_SQL),
    (sj.neighborhood_triangles, sj.NEIGHBORHOOD_TRIANGLES_SQL),
    (sj.k_hop_sizes, sj.K_HOP_SQL),
    (sj.k_hop_sizes_k3, sj.K_HOP3_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = sf(folder)
    assert_matches_sql(job(spark, base), base, sql)


def test_approx_member_count_close(spark):
    base = sf("sf0.01")
    exact = acc.closed_neighborhoods(spark, base).select("member").distinct().count()
    est = rows_of(sj.approx_member_count(spark, base))[0][0]
    total = rows_of(acc.account_neighborhood_total(spark, base))[0][0]
    assert abs(est - exact) <= 0.02 * exact
    assert est <= total * 1.02


def test_neighborhood_triangles_small(spark):
    # Triangle {1, 2, 3} plus {2, 3, 4}; center 1 sees 2 and 3 only.
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)], "src bigint, dst bigint")
    simple = simple_undirected_edges(edges)
    members = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (2, 4)],
                                    "center bigint, member bigint")
    got = dict((r[0], (r[1], r[2])) for r in rows_of(sg.neighborhood_triangles(members, simple)))
    assert got == {1: (1, 1), 2: (2, 2)}
    assert rows_of(sg.induced_edges(members, simple).where(F.col("center") == 1)) == [
        (1, 1, 2), (1, 1, 3), (1, 2, 3)]
