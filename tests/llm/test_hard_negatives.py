"""Mined negatives against scoring all pairs in plain Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from halo.llm import corpus_jobs
from halo.llm.hard_negatives import in_shares, labelled_vectors, mine_hard_negatives
from tests.conftest import sf


def mined(rows, anchors, positives=5, negatives=5, percent=80):
    """``rows`` are ``(id, label, vector)``."""
    out = set()
    for a, label, v in anchors:
        scored = sorted(((-sum(map(int.__mul__, v, w)), i, other) for i, other, w in rows if i != a))
        near = [(i, -s) for s, i, other in scored if other == label][:positives]
        for i, high in near:
            window = [(n, -s) for s, n, other in scored if other != label and percent * high <= -100 * s <= 100 * high]
            out |= {(a, i, rank, n, high, s) for rank, (n, s) in enumerate(window[:negatives], 1)}
    return out


def test_embeddings_table(spark):
    base = sf("sf0.01")
    rows = []
    for r in spark.read.parquet(f"{base}/embeddings.parquet").collect():
        if r["label"] is not None and r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"]):
            label = (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"]
            rows.append((r["vec_id"], label, [math.floor(256 * x) for x in r["embedding"]]))
    got = corpus_jobs.embedding_hard_negatives(spark, base).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == mined(rows, [r for r in rows if r[0] % 100 == 0])


@pytest.mark.parametrize("largest", [3, 1 << 28])
def test_ties_overlapping_windows_and_large_scores(spark, largest):
    """Few different scores give many ties; large ones don't fit a double exactly."""
    pick = random.Random(1)
    rows = [(i, pick.choice([0, 0, 0, 1, 2]), [pick.randint(-largest // 3, largest) for _ in range(3)]) for i in range(300)]
    vectors = spark.createDataFrame(rows, "id bigint, label bigint, v array<bigint>").repartition(7)
    anchors = vectors.where("id % 20 = 0")
    got = mine_hard_negatives(vectors, anchors, positives=4, negatives=3, least_percent=50).collect()
    assert set(map(tuple, got)) == mined(rows, [r for r in rows if r[0] % 20 == 0], 4, 3, 50)


def test_rows_that_take_no_part(spark):
    table = spark.createDataFrame(
        [(1, [1.0, 0.5], 1), (2, [1.0, None], 1), (3, [float("nan"), 1.0], 1), (4, [float("inf"), 1.0], 2),
         (5, None, 1), (6, [1.0, 1.0], None), (None, [1.0, 1.0], 1), (7, [-0.001, 0.999], 2)],
        "vec_id bigint, embedding array<float>, label int")
    vectors = labelled_vectors(table, "vec_id", "embedding", F.col("label"))
    assert sorted(map(tuple, vectors.collect())) == [(1, 1, [256, 128]), (7, 2, [-1, 255])]
    assert mine_hard_negatives(vectors, vectors).count() == 0  # no anchor has a positive
    assert mine_hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_rows(spark):
    """An anchor given twice is one anchor; a vector given twice takes two places."""
    rows = [(1, 0, [10]), (1, 0, [10]), (2, 0, [10]), (3, 1, [9]), (3, 1, [9]), (4, 1, [8])]
    vectors = spark.createDataFrame(rows, "id bigint, label bigint, v array<bigint>")
    got = mine_hard_negatives(vectors, vectors.where("id = 1"), positives=1, negatives=3).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, 3, 100, 90), (1, 2, 2, 3, 100, 90), (1, 2, 3, 4, 100, 80)]


def test_blocks_are_dealt_evenly(spark):
    for partitions in (1, 3, 40):
        dealt = in_shares(spark.range(0, 120, 1, partitions), 8).groupBy("_share").count().collect()
        assert {r["count"] for r in dealt} == {15}
