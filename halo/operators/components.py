"""Connected components by alternating star contractions.

Each round points every vertex's larger neighbors, then its smaller ones, at
the smallest id around it.  Paths shrink by a constant factor per round, and no
step gathers a vertex's neighbors in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halo.operators.ordering import materialize


def _smallest_neighbor(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connects each vertex's larger neighbors to the smallest id around it."""
    both = edges.select(F.inline(F.array(F.struct(F.col("u").alias("u"), F.col("v").alias("v")),
                                         F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    return (both.join(_smallest_neighbor(both), "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connects each vertex and its smaller neighbors to the smallest of them; needs ``v < u``."""
    joined = edges.join(_smallest_neighbor(edges), "u")
    return joined.select(F.inline(F.array(
        F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
        F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))).where(F.col("u") != F.col("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every vertex on an edge between two different vertices.

    ``edges(u, v)`` may hold repeats, loops and both directions.  ``component``
    is the smallest id of the component.
    """
    now = materialize(edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0))).first()
        if mark == seen:
            break
        seen = mark
        now = materialize(_small_star(_large_star(now).distinct()).distinct())
    ends = now.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
    return ends.unionByName(now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
