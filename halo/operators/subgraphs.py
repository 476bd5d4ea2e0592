"""Structure inside neighborhoods: induced edges and triangles.

These go beyond the star edges of a neighborhood.  They take long-form
``members(center, member)`` and the undirected simple edge set ``(u, v)``
with ``u < v``; edges are oriented by ``(degree, id)`` (see
:mod:`halo.operators.triangles`) so that every join step is bounded by
``sqrt(2m)`` rows per key, even when a hub belongs to most neighborhoods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halo.operators.ordering import materialize
from halo.operators.pairs import pairs_within_groups
from halo.operators.triangles import oriented_edges


def induced_oriented(members: DataFrame, simple: DataFrame, oriented: DataFrame | None = None) -> DataFrame:
    """``(center, a, b, deg_a, deg_b)``: oriented edges with both ends among a center's members.

    Each member ``a`` is joined only with its out-edges under degree order,
    so a hub member contributes its few out-edges, not its whole degree.
    """
    o = oriented if oriented is not None else oriented_edges(simple)
    m = members.select("center", F.col("member").alias("a"))
    ends = members.select("center", F.col("member").alias("b"))
    return (m.join(o, "a").join(ends, ["center", "b"], "left_semi")
            .select("center", "a", "b", "deg_a", "deg_b"))


def induced_edges(members: DataFrame, simple: DataFrame) -> DataFrame:
    """``(center, u, v)``: every linked pair of a neighborhood's members, ``u < v``."""
    io = induced_oriented(members, simple)
    return io.select("center", F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))


def neighborhood_triangles(members: DataFrame, simple: DataFrame) -> DataFrame:
    """``(center, triangles, through_center)`` for every center in ``members``.

    Triangles inside the closed neighborhood are listed per center with the
    degree-ordered wedge join; those through the center are the induced
    edges between two other members, since the center is linked to all.
    """
    io = materialize(induced_oriented(members, simple))  # used four times
    wedges = pairs_within_groups(
        io, ["center", "a"], {"b": "b", "deg_b": "db"}, {"b": "c", "deg_b": "dc"},
        lambda: (F.col("db") < F.col("dc")) | ((F.col("db") == F.col("dc")) & (F.col("b") < F.col("c"))),
        size_bound="deg_a")
    closing = io.select("center", F.col("a").alias("b"), F.col("b").alias("c"))
    tri = (wedges.join(closing, ["center", "b", "c"], "left_semi")
           .groupBy("center").agg(F.count(F.lit(1)).alias("triangles")))
    through = (io.where((F.col("a") != F.col("center")) & (F.col("b") != F.col("center")))
               .groupBy("center").agg(F.count(F.lit(1)).alias("through_center")))
    centers = members.select("center").distinct()
    return (centers.join(tri, "center", "left").join(through, "center", "left")
            .select("center", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
                    F.coalesce("through_center", F.lit(0)).cast("bigint").alias("through_center")))


def approx_distinct_members(members: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct member ids over all neighborhoods.

    HyperLogLog++ sketches are merged from every task, so no distinct set is
    ever shuffled; the relative standard deviation is ``rsd``.
    """
    return members.agg(F.approx_count_distinct("member", rsd).cast("double").alias("member_estimate"))
