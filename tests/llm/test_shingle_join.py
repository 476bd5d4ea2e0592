"""Families of near copies that are larger than one task may hold."""

from __future__ import annotations

import pandas as pd
import pytest

from halo.llm import shingle_join
from halo.llm.columns import with_row_id

FAMILY = 120
WORDS = 100


@pytest.fixture(scope="module")
def family(spark, tmp_path_factory):
    """Invented texts that differ from each other in their last word, and one unrelated text."""
    path = f"{tmp_path_factory.mktemp('family')}/documents.parquet"
    text = " ".join(f"w{i}" for i in range(WORDS))
    rows = [(i, f"{text} end{i}") for i in range(FAMILY)] + [(FAMILY, " ".join(f"v{i}" for i in range(WORDS)))]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(path)
    return with_row_id(spark.read.parquet(path))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(shingle_join, "GROUP_TOKENS", 10 * WORDS)
    monkeypatch.setattr(shingle_join, "TASK_TOKENS", 20 * WORDS)


def test_queries_of_one_group_are_spread_over_tasks(spark, family, small_blocks, monkeypatch):
    def count(rule):
        def run(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"u": [queries["node"].nunique()], "v": [members["node"].nunique()]}).astype("int64")

        return run

    monkeypatch.setattr(shingle_join, "_compare", count)
    nodes = [r["_row"] for r in family.where(f"doc_id < {FAMILY}").select("_row").collect()]
    candidates = spark.createDataFrame([(n, nodes[0]) for n in nodes[1:]], "query bigint, grp bigint")
    members = spark.createDataFrame([(nodes[0], nodes[0])], "grp bigint, node bigint")
    seen = shingle_join._open_groups(candidates, members, family, "text", shingle_join.Rule()).collect()
    assert sum(r["u"] for r in seen) == FAMILY - 1
    assert max(r["u"] for r in seen) <= FAMILY // 2


def test_every_member_meets_every_query(spark, family, small_blocks):
    nodes = [r["_row"] for r in family.where(f"doc_id < {FAMILY}").select("_row").collect()]
    half = FAMILY // 2
    candidates = spark.createDataFrame([(n, 0) for n in nodes[:half]], "query bigint, grp bigint")
    members = spark.createDataFrame([(0, n) for n in nodes[half:]], "grp bigint, node bigint")
    links = shingle_join._open_groups(candidates, members, family, "text", shingle_join.Rule()).collect()
    assert sorted(map(tuple, links)) == sorted((u, v) for u in nodes[:half] for v in nodes[half:])


def test_large_family_is_one_component(family, small_blocks):
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.similar_texts(family).collect()}
    assert found == {i: 0 for i in range(FAMILY)} | {FAMILY: FAMILY}
