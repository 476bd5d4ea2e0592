"""Attribute jobs over the links: SQL statements and a small graph worked out by hand."""

from __future__ import annotations

import pytest

from halo.operators import ordering
from halo.plans import attribute_jobs as aj
from tests.conftest import assert_matches_sql, rows_of, sf

CASES = [(aj.attribute_homophily, aj.HOMOPHILY_SQL), (aj.infer_hometowns, aj.HOMETOWNS_SQL)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = sf(folder)
    assert_matches_sql(job(spark, base), base, sql)


def test_small_graph(spark, tmp_path):
    a, b = "hometown;id;A", "hometown;id;B"
    spark.createDataFrame([(1, [a]), (2, [b]), (3, [a, b]), (4, None), (5, [b])],
                          "account_id bigint, attrs array<string>").write.parquet(f"{tmp_path}/accounts.parquet")
    spark.createDataFrame([(4, 1), (1, 4), (4, 2), (3, 4), (1, 3), (4, 4), (4, None), (4, 9)],
                          "src bigint, dst bigint").write.parquet(f"{tmp_path}/links.parquet")
    assert rows_of(aj.infer_hometowns(spark, str(tmp_path))) == [(4, a, 2, 3)]
    # Five linked pairs; A is held by 1 and 3 (two neighbors each), which are linked.
    assert rows_of(aj.attribute_homophily(spark, str(tmp_path))) == [(a, 2, 4, 1, 1.25), (b, 3, 3, 0, 0.0)]


def test_attributes_are_numbered_once(spark):
    accounts = spark.createDataFrame([(1, ["a", "b"]), (2, ["b"]), (3, [])], "id bigint, attrs array<string>")
    names, numbered = aj.numbered_attributes(accounts)
    number = {r["attribute"]: r["number"] for r in names.collect()}
    assert len(number) == len(set(number.values())) == 2
    assert {r["id"]: set(r["numbers"]) for r in numbered.collect()} == {1: {number["a"], number["b"]}, 2: {number["b"]}}


def test_hometown_votes_are_dealt_over_more_tasks_when_links_are_many(spark, monkeypatch):
    base = sf("sf0.001")
    rows = 2 * spark.read.parquet(f"{base}/links.parquet").count()
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", rows // 40)
    monkeypatch.setattr(ordering, "TASK_BYTES", "1")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", ordering.SHUFFLE_PARTITIONS: "2"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert aj.infer_hometowns(spark, base).rdd.getNumPartitions() >= 40
        assert spark.conf.get(ordering.SHUFFLE_PARTITIONS) == "2"
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
