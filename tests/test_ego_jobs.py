"""Ego file jobs against their SQL statements."""

from __future__ import annotations

import pytest

from halo.plans import ego_jobs as ej
from tests.conftest import assert_matches_sql, rows_of, sf

CASES = [
    (ej.discover_egos, ej.DISCOVERED_EGOS_SQL),
    (ej.validate_ego_files, ej.VIOLATIONS_SQL),
    (ej.parse_edge_lines, ej.EDGE_LINES_SQL),
    (ej.parse_feature_names, ej.FEATURE_NAMES_SQL),
    (ej.parse_node_features, ej.NODE_FEATURES_SQL),
    (ej.parse_ego_features, ej.EGO_FEATURES_SQL),
    (ej.load_ego_vertices, ej.EGO_VERTICES_SQL),
    (ej.load_ego_edges, ej.EGO_EDGES_SQL),
    (ej.ego_star_edges, ej.EGO_STAR_EDGES_SQL),
    (ej.ego_neighborhood_total, ej.EGO_TOTALS_SQL),
    (ej.ego_subgraph_sizes, ej.EGO_SUBGRAPH_SIZES_SQL),
    (ej.ego_graph_summary, ej.EGO_SUMMARY_SQL),
    (ej.ego_triangle_counts, ej.EGO_TRIANGLES_SQL),
    (ej.ego_weak_ties, ej.EGO_WEAK_TIES_SQL),
    (ej.ego_batch_counts, ej.EGO_BATCH_COUNTS_SQL),
    (ej.ego_center_weak_ties, ej.EGO_CENTER_WEAK_TIES_SQL),
    (ej.ego_map_subgraphs, ej.EGO_MAP_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = sf(folder)
    assert_matches_sql(job(spark, base), base, sql)


def test_some_sets_accepted_and_some_rejected(spark):
    base = sf("sf0.01")
    rules = {r[0] for r in rows_of(ej.validate_ego_files(spark, base).select("rule").distinct())}
    assert {"missing_file", "not_integer", "arity", "width"} <= rules
    totals = rows_of(ej.ego_neighborhood_total(spark, base))
    assert len(totals) > 0 and any(r[2] > 0 for r in totals)
