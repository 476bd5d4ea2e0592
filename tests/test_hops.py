"""Hop counts against breadth-first search in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from halo.operators import hops
from halo.operators.triangles import endpoint_pairs
from halo.sources.tables import simple_undirected_edges


def searched(pairs, center, k):
    near = defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    seen, edge, sizes = {center}, {center}, []
    for _ in range(k):
        edge = {w for v in edge for w in near[v]} - seen
        seen |= edge
        sizes.append(len(edge))
    return sizes


@pytest.mark.parametrize("k", [1, 2, 3, 4])
def test_hubs_chains_and_islands(spark, k):
    pick = random.Random(k)
    pairs = [(0, v) for v in range(2, 1500) if pick.random() < 0.3]
    pairs += [(v, v + 1) for v in range(1000, 1400)] + [(pick.randrange(2000), pick.randrange(2000)) for _ in range(700)]
    pairs += [(5000, 5001), (6000, 6000)]
    simple = simple_undirected_edges(spark.createDataFrame(pairs, "src bigint, dst bigint"))
    # More centers than one row of bitmaps holds; one is on no edge, one only on a loop, some are given twice.
    centers = [*range(1200), 5000, 6000, 7000, 3, 4]
    got = {r[0]: list(r)[1:] for r in hops.hop_sizes(spark.createDataFrame([(c,) for c in centers], "center bigint"), simple, k).collect()}
    assert got == {c: searched(pairs, c, k) for c in centers}


def test_no_hops_or_no_centers(spark):
    simple = spark.createDataFrame([(1, 2)], "u bigint, v bigint")
    with pytest.raises(ValueError):
        hops.hop_sizes(spark.createDataFrame([(1,)], "center bigint"), simple, 0)
    assert hops.hop_sizes(spark.createDataFrame([], "center bigint"), simple, 2).count() == 0


def test_pairs_within_reach_of_a_hub_are_not_listed(spark):
    """Everything is two hops apart over the hub: the pairs listed grow with the links, not with their square."""
    pairs = [(0, v) for v in range(1, 3000)] + [(v, v + 1) for v in range(1, 2999)]
    links = endpoint_pairs(simple_undirected_edges(spark.createDataFrame(pairs, "src bigint, dst bigint")))
    near = hops.landmark_distances(links, [0], 2)
    aimed = links.join(near.withColumnRenamed("vertex_id", "neighbor"), "neighbor")
    starts = near.select(near["vertex_id"].alias("center"), near["far"].alias("center_far"))
    assert [level.count() for level in hops.direct_pairs(starts, aimed, 2)] == [2999, 2 * 2998, 0]


def test_three_hops_over_a_hub_are_not_listed(spark):
    """Accounts that hang off a hub's neighbors are three or four hops apart; only near ones are listed."""
    pairs = [(0, v) for v in range(1, 1000)] + [(v, v + 1000) for v in range(1, 1000)]
    links = endpoint_pairs(simple_undirected_edges(spark.createDataFrame(pairs, "src bigint, dst bigint")))
    near = hops.landmark_distances(links, [0], 3)
    aimed = links.join(near.withColumnRenamed("vertex_id", "neighbor"), "neighbor")
    starts = near.select(near["vertex_id"].alias("center"), near["far"].alias("center_far"))
    assert [level.count() for level in hops.direct_pairs(starts, aimed, 3)] == [1998, 1998, 0, 0]
