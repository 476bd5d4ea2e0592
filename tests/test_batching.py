"""Next-fit batching, numbering and signatures against sequential models."""

from __future__ import annotations

import random

import pytest

from halo.operators.batching import capacity_batches, next_fit_sequential
from halo.operators.ordering import number_rows, signatures
from halo.plans import batch_plans as bp
from tests.conftest import assert_matches_sql, rows_of, sf

F3_CASES = [
    ([], []),
    ([40, 60, 1], [0, 0, 1]),
    ([60, 60, 60, 60], [0, 1, 2, 3]),
    ([60, 50, 40], [0, 1, 1]),
    ([10, 150, 10], [0, 1, 2]),
    ([150, 0, 100], [0, 1, 1]),
]


@pytest.mark.parametrize("weights,expected", F3_CASES)
def test_small_cases(spark, weights, expected):
    assert next_fit_sequential(weights) == expected
    df = spark.createDataFrame([(i, w) for i, w in enumerate(weights)], "pos bigint, weight bigint")
    for blocks in (1, 2, 3):
        out = capacity_batches(df, ["pos"], blocks=blocks).select("pos", "batch_id")
        assert [r[1] for r in rows_of(out.orderBy("pos"))] == expected


def test_random_lists_many_blocks_and_keys(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for key in range(4):
        n = rng.randint(0, 300)
        ws = [rng.choice([0, 1, 5, 30, 50, 60, 99, 100, 101, 250]) for _ in range(n)]
        for i, w in enumerate(ws):
            rows.append((key, i, w))
        for i, b in enumerate(next_fit_sequential(ws)):
            expected[(key, i)] = b
    df = spark.createDataFrame(rows, "g bigint, pos bigint, weight bigint")
    for blocks in (1, 7, 40):
        got = {(r[0], r[1]): r[2] for r in capacity_batches(df, ["pos"], keys=["g"], blocks=blocks)
               .select("g", "pos", "batch_id").collect()}
        assert got == expected


@pytest.mark.parametrize("capacity", [0, 1, 7, 1000, 10**12])
def test_any_capacity(spark, capacity):
    """Blocks of many rows, so that batches run across worker batches and blocks."""
    rng = random.Random(capacity)
    weights = [rng.choice([0, 0, 1, 2, 3, 8, 400, 10**11, 10**13]) for _ in range(30_000)]
    df = spark.createDataFrame(list(enumerate(weights)), "pos bigint, weight bigint")
    out = capacity_batches(df, ["pos"], capacity=capacity, blocks=3).select("pos", "batch_id")
    assert [r[1] for r in sorted(out.collect())] == next_fit_sequential(weights, capacity)


def test_negative_weight_fails(spark):
    df = spark.createDataFrame([(0, 5), (1, -1)], "pos bigint, weight bigint")
    with pytest.raises(Exception):
        capacity_batches(df, ["pos"]).collect()


def test_number_rows_is_dense_and_ordered(spark):
    rng = random.Random(3)
    data = [(rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(data, "a bigint, b bigint")
    got = rows_of(number_rows(df, ["a", "b"], blocks=9).select("a", "b", "pos"))
    want = sorted(data)
    assert sorted(got, key=lambda r: r[2]) == [(a, b, i + 1) for i, (a, b) in enumerate(want)]


def test_signatures_prefix_and_hub(spark):
    members = [(1, m) for m in range(1000, 0, -1)] + [(2, 2), (2, 9)] + [(3, 3)]
    df = spark.createDataFrame(members, "center bigint, member bigint")
    got = dict((r[0], r[1]) for r in rows_of(signatures(df)))
    assert got == {1: (1, 2, 3, 4), 2: (2, 9), 3: (3,)}

PLAN_CASES = [
    (bp.account_batch_plan, bp.BATCH_PLAN_SQL),
    (bp.account_batch_count, bp.BATCH_COUNT_SQL),
    (bp.batch_fill_summary, bp.BATCH_FILL_SQL),
    (bp.oversize_neighborhoods, bp.OVERSIZE_SQL),
    (bp.batch_members, bp.BATCH_MEMBERS_SQL),
    (bp.batched_subgraph_sizes, bp.BATCHED_SIZES_SQL),
    (bp.neighborhood_signatures, bp.SIGNATURES_SQL),
    (bp.signature_order, bp.SIGNATURE_ORDER_SQL),
    (bp.running_weight, bp.RUNNING_WEIGHT_SQL),
    (bp.center_order_batches, bp.CENTER_ORDER_BATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", PLAN_CASES, ids=[c[0].__name__ for c in PLAN_CASES])
def test_plans_match_sql(spark, folder, job, sql):
    base = sf(folder)
    assert_matches_sql(job(spark, base), base, sql)


def test_plan_rerun_reproduces_batches(spark):
    base = sf("sf0.01")
    a = rows_of(bp.account_batch_plan(spark, base))
    b = rows_of(bp.account_batch_plan(spark, base))
    assert a == b and len(a) > 0


@pytest.mark.parametrize("job", [bp.batched_subgraph_sizes, bp.oversize_neighborhoods, bp.batch_members])
def test_links_are_searched_once(spark, job):
    """The result is built from stored neighborhoods and doesn't go back to the links."""
    assert not [f for f in job(spark, sf("sf0.001")).inputFiles() if "links.parquet" in f]
