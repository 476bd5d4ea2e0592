"""Exact vector search: odd vectors against brute force, and an even deal of the work."""

import math
import random

from pyspark.sql import functions as F

from halo.llm import vector_search


def test_odd_vectors(spark):
    rng = random.Random(5)
    good = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(3)]) for i in range(150)]  # many equal scores
    good += [(200, [1.0]), (201, [0.5, 0.5]), (7, good[7][1])]  # shorter vectors and a repeated row
    odd = [(300, None), (301, [None, 1.0, 1.0]), (302, [math.nan, 1.0, 1.0]), (350, [math.inf, 0.0, 0.0]), (None, [9.0, 9.0, 9.0])]
    table = spark.createDataFrame(good + odd, "vec_id bigint, embedding array<float>").repartition(9)
    vectors = vector_search.quantize(table, "vec_id", "embedding")
    got = vector_search.top_k(vectors, vectors.where("id % 50 = 0"), k=5).collect()
    want = set()
    for query, q in ((i, v) for i, v in good if i % 50 == 0):
        scores = sorted((-sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(q, v, strict=False)), i)
                        for i, v in good if i != query)
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in got} == want


def test_empty_table(spark):
    vectors = vector_search.quantize(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), "vec_id", "embedding")
    assert vector_search.top_k(vectors, vectors).collect() == []


def test_small_partitions_are_dealt_evenly(spark):
    vectors = spark.range(8000).select("id", F.array(F.lit(1).cast("bigint")).alias("v")).repartition(160)
    blocks = vector_search.with_share(vector_search.pack(vectors, 1), 16)
    sizes = [r["count"] for r in blocks.groupBy("_share").count().collect()]
    assert len(sizes) == 16
    assert max(sizes) <= 30
