"""Account-graph neighborhood jobs against their SQL statements."""

from __future__ import annotations

import pytest

from halo.plans import accounts as acc
from tests.conftest import assert_matches_sql, rows_of, sf

CASES = [
    (acc.normalize_accounts_job, acc.NORMALIZED_ACCOUNTS_SQL),
    (acc.symmetrize_links, acc.MUTUAL_EDGES_SQL),
    (acc.select_centers, acc.CENTERS_SQL),
    (acc.center_adjacency, acc.CENTER_ADJACENCY_SQL),
    (acc.closed_neighborhoods, acc.MEMBERS_SQL),
    (acc.star_edges, acc.STAR_EDGES_SQL),
    (acc.subgraph_sizes, acc.SUBGRAPH_SIZES_SQL),
    (acc.subgraph_weights, acc.SUBGRAPH_WEIGHTS_SQL),
    (acc.account_neighborhood_total, acc.TOTAL_SUBGRAPH_SIZE_SQL),
    (acc.directed_account_neighborhood_total, acc.DIRECTED_TOTAL_SUBGRAPH_SIZE_SQL),
    (acc.assemble_subgraphs, acc.ASSEMBLED_SUBGRAPHS_SQL),
    (acc.subgraph_edge_lists, acc.SUBGRAPH_EDGE_LISTS_SQL),
    (acc.member_attribute_maps, acc.MEMBER_ATTRIBUTES_SQL),
    (acc.filter_members, acc.FILTERED_MEMBERS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = sf(folder)
    assert_matches_sql(job(spark, base), base, sql)


def test_total_equals_member_rows_and_size_sum(spark):
    base = sf("sf0.01")
    total = rows_of(acc.account_neighborhood_total(spark, base))[0][0]
    sizes = acc.subgraph_sizes(spark, base)
    assert total == sum(r[1] for r in rows_of(sizes))
    assert total == acc.closed_neighborhoods(spark, base).count()
    directed = rows_of(acc.directed_account_neighborhood_total(spark, base))[0][0]
    assert 0 < directed <= total
