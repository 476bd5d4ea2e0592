"""User-code operators: SQL statements, native equivalents and the size guard."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from halo.operators import compute
from halo.operators import neighborhoods as nb
from halo.plans import accounts as acc
from halo.plans import compute_jobs as cj
from tests.conftest import assert_matches_sql, rows_of, sf

CASES = [
    (cj.udf_center_selection, cj.UDF_CENTERS_SQL),
    (cj.map_subgraphs, cj.MAP_SUBGRAPHS_SQL),
    (cj.fold_subgraphs, cj.FOLD_SUBGRAPHS_SQL),
    (cj.attributed_map_subgraphs, cj.ATTRIBUTED_MAP_SQL),
    (cj.restricted_map_subgraphs, cj.RESTRICTED_MAP_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = sf(folder)
    assert_matches_sql(job(spark, base), base, sql)


def test_shares_category():
    assert cj.shares_category(1, ["hometown;id;feature 5", "hometown;id;feature 81"])
    assert not cj.shares_category(1, ["locale;feature 3", "Locale;feature 4"])
    assert not cj.shares_category(1, ["plain", "other"])
    assert cj.shares_category(1, ["a;x", "a;y;z", "a;y"])


def test_callback_total_equals_native_flagship(spark):
    base = sf("sf0.01")
    folded = rows_of(cj.fold_subgraphs(spark, base))[0]
    native = rows_of(acc.account_neighborhood_total(spark, base))[0][0]
    assert folded[1] == native


def test_python_combiners_match_builtin(spark):
    base = sf("sf0.001")
    results = cj.map_subgraphs(spark, base).repartition(5)
    builtin = rows_of(compute.fold_results(results, cj.FOLD_SPECS))
    python = rows_of(compute.fold_results(results, [
        ("neighborhoods", "*", "count", 0),
        ("total_members", "member_count", lambda a, b: a + b, 0),
        ("total_edges", "edge_count", "sum", 0),
        ("max_members", "member_count", lambda a, b: max(a, b), 0),
    ]))
    assert builtin == python
    empty = results.where(F.lit(False))
    assert rows_of(compute.fold_results(empty, cj.FOLD_SPECS)) == [(0, 0, 0, 0)]
    assert rows_of(compute.fold_results(empty, [("s", "member_count", lambda a, b: a + b, 0)])) == [(0,)]


def test_size_guard_fails_clearly(spark):
    g = acc.account_graph(spark, sf("sf0.001"))
    with pytest.raises(Exception, match="above the per-worker limit"):
        compute.map_subgraphs(nb.map_of_empty_attrs(g.members), g.star, cj.describe_neighborhood,
                              cj.DESCRIBE_SCHEMA, worker_bytes=500).collect()


def test_map_subgraphs_across_arrow_batches(spark):
    # Neighborhood sizes chosen to straddle Arrow batch boundaries of 7 rows.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        star_rows = [(c, d) for c in range(1, 8) for d in range(c * 3)]
        star = spark.createDataFrame(star_rows, "center bigint, dst bigint")
        members = nb.map_of_empty_attrs(nb.closed_neighborhoods(star))
        got = rows_of(compute.map_subgraphs(members, star, cj.describe_neighborhood, cj.DESCRIBE_SCHEMA))
        want = []
        for c in range(1, 8):
            dsts = list(range(c * 3))
            want.append((c, len(set(dsts) | {c}), len(dsts), sum(1 for d in dsts if d == c), max(dsts)))
        assert got == sorted(want, key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_large_neighborhoods_are_merged_from_parts(spark):
    star = spark.createDataFrame([(1, d % 900) for d in range(2000)] + [(2, 3), (2, 2)], "center bigint, dst bigint")
    members = nb.closed_neighborhoods(star)
    merge = [F.sum("member_count"), F.sum("edge_count"), F.sum("loop_count"), F.max("max_dst"),
             F.count(F.lit(1)).alias("parts")]
    got = rows_of(compute.map_subgraph_parts(members, star, cj.describe_neighborhood, cj.DESCRIBE_SCHEMA, merge,
                                             part_rows=100))
    assert got == [(1, 900, 2000, 3, 899, 29), (2, 2, 2, 1, 3, 1)]


def test_parts_fit_the_worker(spark):
    """Long attributes make a neighborhood of few rows too large for one worker."""
    star = spark.createDataFrame([(1, d) for d in range(2, 1000)] + [(2, 3)], "center bigint, dst bigint")
    members = nb.closed_neighborhoods(star).withColumn("attrs", F.array(F.lit("x" * 400), F.col("member").cast("string")))
    merge = [F.sum("member_count"), F.sum("attributed_members"), F.size(F.array_distinct(F.flatten(F.collect_list("attributes"))))]
    got = rows_of(compute.map_subgraph_parts(members, star, cj.profile_neighborhood, cj.PROFILE_SCHEMA, merge, worker_bytes=200_000))
    assert got == [(1, 999, 999, 1000), (2, 2, 2, 3)]


@pytest.mark.parametrize("settings,megabytes", [
    ({"spark.master": "local[4]"}, 4096),
    ({"spark.master": "yarn", "spark.executor.memory": "8g", "spark.executor.cores": "4"}, 102),
    ({"spark.master": "yarn", "spark.executor.memory": "1g"}, 192),
    ({"spark.master": "yarn", "spark.executor.memoryOverhead": "6g", "spark.executor.cores": "2"}, 1536),
    ({"spark.master": "yarn", "spark.executor.pyspark.memory": "2g", "spark.executor.cores": "4"}, 256),
])
def test_worker_memory_follows_the_settings(spark, settings, megabytes):
    context = SimpleNamespace(master=settings["spark.master"], _jvm=spark.sparkContext._jvm, getConf=lambda: settings)
    assert compute.worker_memory(SimpleNamespace(sparkContext=context)) >> 20 == megabytes


def test_standalone_workers_have_no_limit_of_their_own(spark):
    for settings, megabytes in [({}, 4096), ({"spark.executor.pyspark.memory": "2g", "spark.executor.cores": "4"}, 256)]:
        context = SimpleNamespace(master="spark://host:7077", _jvm=spark.sparkContext._jvm, getConf=lambda: settings)
        assert compute.worker_memory(SimpleNamespace(sparkContext=context)) >> 20 == megabytes


def test_bare_members_take_little_memory(spark):
    """A neighborhood whose members would take 20 MB as Python objects."""
    star = spark.range(100_000).select(F.lit(7).cast("bigint").alias("center"), F.col("id").alias("dst"))

    def look_up(center, edges, vertices):
        return {"member_count": len(vertices), "edge_count": sum(v in vertices and vertices[v] == [] for v in edges["dst"][:100]),
                "loop_count": int(-1 in vertices) + len(set(vertices) ^ set(edges["dst"])), "max_dst": max(vertices.keys())}

    got = compute.map_subgraphs(nb.closed_neighborhoods(star), star, look_up, cj.DESCRIBE_SCHEMA, worker_bytes=5 << 20)
    assert rows_of(got) == [(7, 100_000, 100, 0, 99_999)]


def test_parts_are_dealt_without_gathering_a_center(spark):
    star = spark.createDataFrame([(1, 2), (1, 3)], "center bigint, dst bigint")
    parts = compute.map_subgraph_parts(nb.closed_neighborhoods(star), star, cj.describe_neighborhood, cj.DESCRIBE_SCHEMA, [F.sum("member_count")])
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
