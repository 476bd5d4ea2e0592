"""Property tests against brute-force models on small random graphs."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from halo.operators import neighborhoods as nb
from halo.operators import triangles as tri
from halo.sources.tables import simple_undirected_edges, symmetrize
from tests.conftest import rows_of

edge_lists = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=0, max_size=40)


def brute(pairs):
    adj = {}
    for a, b in pairs:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    triangles = sum(1 for x, y, z in itertools.combinations(sorted(adj), 3)
                    if y in adj[x] and z in adj[x] and z in adj[y])
    weak = {v: sum(1 for p, q in itertools.combinations(sorted(n), 2) if q not in adj[p])
            for v, n in adj.items()}
    return triangles, weak


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=edge_lists, partitions=st.integers(1, 5))
def test_triangles_and_weak_ties_match_brute_force(spark, pairs, partitions):
    want_t, want_w = brute(pairs)
    # Reversed and repeated rows must not change anything.
    rows = pairs + [(b, a) for a, b in pairs] + pairs[:3]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint").repartition(partitions)
    simple = simple_undirected_edges(edges)
    assert rows_of(tri.triangle_count(simple)) == [(want_t,)]
    verts = spark.createDataFrame([(v,) for v in range(13)], "vertex_id bigint")
    got = {r[0]: r[2] for r in tri.weak_ties(verts, simple).collect()}
    assert got == {v: want_w.get(v, 0) for v in range(13)}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=edge_lists, centers=st.sets(st.integers(0, 12), max_size=6), partitions=st.integers(1, 5))
def test_neighborhood_total_matches_model(spark, pairs, centers, partitions):
    bag = pairs + [(b, a) for a, b in pairs]
    want = 0
    for c in centers:
        targets = {b for a, b in bag if a == c}
        if targets:
            want += len(targets | {c})
    edges = symmetrize(spark.createDataFrame(pairs, "src bigint, dst bigint")).repartition(partitions)
    cs = spark.createDataFrame([(c, []) for c in sorted(centers)], "id bigint, attrs array<string>")
    members = nb.closed_neighborhoods(nb.star_edges(cs, edges))
    assert rows_of(nb.total_subgraph_size(members)) == [(want,)]
