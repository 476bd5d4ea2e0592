"""Circles: overlapping groups of vertices held together by triangles.

Two triangles with a link in common belong to the same circle, and so on along
any chain of them.  So circles are the connected components of the links, where
the three links of a triangle are connected.  A vertex may be in several circles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halo.operators.components import connected_components
from halo.operators.triangles import list_triangles


def triangle_circles(simple: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., size, members)`` of every circle of the simple graph ``(keys..., u, v)``."""
    ks = list(keys or [])

    def link(x: str, y: str) -> Column:
        return F.struct(*ks, F.least(x, y).alias("x"), F.greatest(x, y).alias("y"))

    # Two of a triangle's three pairs of links connect all three.
    chained = list_triangles(simple, ks).select(F.inline(F.array(
        F.struct(link("a", "b").alias("u"), link("a", "c").alias("v")),
        F.struct(link("a", "b").alias("u"), link("b", "c").alias("v")))))
    return (connected_components(chained)
            .select(*[F.col(f"id.{k}").alias(k) for k in ks], "component",
                    F.explode(F.array("id.x", "id.y")).alias("member"))
            .groupBy(*ks, "component").agg(F.sort_array(F.collect_set("member")).alias("members"))
            .select(*ks, F.size("members").cast("bigint").alias("size"), "members"))
