"""Triangles and weak ties of undirected simple graphs.

Input is a distinct loop-free edge set ``(keys..., u, v)`` with ``u < v``
(see :func:`halo.sources.tables.simple_undirected_edges`).

Triangles are listed with degree ordering: each edge points from the endpoint
of lower ``(degree, id)`` to the higher one, and a triangle is found once, at
its lowest vertex, as two out-edges closed by a third.  Every vertex has at
most ``sqrt(2m)`` out-edges under this order, so a hub of any degree yields
no quadratic pair set and the total work is ``O(m^1.5)``; a vertex whose
out-edges are still many has its wedges spread over several tasks (see
:mod:`halo.operators.pairs`).

Weak ties of a vertex are the pairs of its neighbors that are not linked:
``d(d-1)/2`` minus the triangles through it, so non-adjacent pairs are never
listed.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halo.operators.ordering import materialize
from halo.operators.pairs import pairs_within_groups


def pairs_among(n: Column) -> Column:
    """Pairs among ``n`` things, ``n * (n - 1) / 2``, in exact 64-bit arithmetic."""
    return F.shiftright(n.cast("bigint") * (n.cast("bigint") - 1), 1)


def _k(keys):
    return list(keys or [])


def endpoint_pairs(simple: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., vertex_id, neighbor)``: both directions of each simple edge."""
    ks = _k(keys)
    both = F.array(
        F.struct(F.col("u").alias("vertex_id"), F.col("v").alias("neighbor")),
        F.struct(F.col("v").alias("vertex_id"), F.col("u").alias("neighbor")),
    )
    return simple.select(*ks, F.inline(both))


def degrees(simple: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., vertex_id, degree)`` for every vertex on an edge."""
    ks = _k(keys)
    return endpoint_pairs(simple, ks).groupBy(*ks, "vertex_id").agg(F.count(F.lit(1)).alias("degree"))


def oriented_edges(simple: DataFrame, keys: Sequence[str] | None = None,
                   deg: DataFrame | None = None) -> DataFrame:
    """``(keys..., a, b, deg_a, deg_b)``: each edge from its lower to its higher ``(degree, id)``."""
    ks = _k(keys)
    deg = deg if deg is not None else degrees(simple, ks)
    du = deg.select(*ks, F.col("vertex_id").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(*ks, F.col("vertex_id").alias("v"), F.col("degree").alias("dv"))
    e = simple.join(du, on=ks + ["u"]).join(dv, on=ks + ["v"])
    u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    return e.select(
        *ks,
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("a"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("b"),
        F.when(u_first, F.col("du")).otherwise(F.col("dv")).alias("deg_a"),
        F.when(u_first, F.col("dv")).otherwise(F.col("du")).alias("deg_b"),
    )


def list_triangles(simple: DataFrame, keys: Sequence[str] | None = None,
                   oriented: DataFrame | None = None) -> DataFrame:
    """``(keys..., a, b, c)``: every triangle once, ``a`` its lowest-ranked vertex."""
    ks = _k(keys)
    o = oriented if oriented is not None else oriented_edges(simple, ks)
    # A vertex's degree bounds its out-edges, so it sizes the salting directly.
    wedges = pairs_within_groups(
        o.select(*ks, "a", "b", "deg_a", "deg_b"), ks + ["a"], {"b": "b", "deg_b": "db"},
        {"b": "c", "deg_b": "dc"},
        lambda: (F.col("db") < F.col("dc")) | ((F.col("db") == F.col("dc")) & (F.col("b") < F.col("c"))),
        size_bound="deg_a")
    closing = o.select(*ks, F.col("a").alias("b"), F.col("b").alias("c"))
    return wedges.join(closing, on=ks + ["b", "c"], how="left_semi").select(*ks, "a", "b", "c")


def triangle_count(simple: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Number of triangles; one row without keys (0 for an empty graph)."""
    ks = _k(keys)
    t = list_triangles(simple, ks)
    if ks:
        return t.groupBy(*ks).agg(F.count(F.lit(1)).alias("triangle_count"))
    return t.agg(F.count(F.lit(1)).alias("triangle_count"))


def vertex_triangles(simple: DataFrame, keys: Sequence[str] | None = None,
                     triangles: DataFrame | None = None) -> DataFrame:
    """``(keys..., vertex_id, triangles)`` for vertices on at least one triangle."""
    ks = _k(keys)
    t = triangles if triangles is not None else list_triangles(simple, ks)
    return (t.select(*ks, F.explode(F.array("a", "b", "c")).alias("vertex_id"))
            .groupBy(*ks, "vertex_id").agg(F.count(F.lit(1)).alias("triangles")))


def weak_ties(vertices: DataFrame, simple: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., vertex_id, degree, weak_ties)`` for every vertex of ``vertices(vertex_id)``.

    Vertices on no edge get 0 and 0.
    """
    ks = _k(keys)
    deg = degrees(simple, ks)
    tri = vertex_triangles(simple, ks, list_triangles(simple, ks, oriented_edges(simple, ks, deg)))
    d = F.coalesce(F.col("degree"), F.lit(0)).cast("bigint")
    t = F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint")
    return (vertices.select(*ks, "vertex_id").distinct()
            .join(deg, on=ks + ["vertex_id"], how="left")
            .join(tri, on=ks + ["vertex_id"], how="left")
            .select(*ks, "vertex_id", d.alias("degree"),
                    (pairs_among(d) - t).alias("weak_ties")))


def single_vertex_weak_ties(simple: DataFrame, vertex_id: int) -> DataFrame:
    """Weak ties of one vertex: ``d(d-1)/2`` minus the edges among its neighbors.

    The neighbor set is a table, so a hub's neighborhood is joined, never
    collected; a vertex on no edge gives 0.
    """
    nbrs = (simple.where((F.col("u") == vertex_id) | (F.col("v") == vertex_id))
            .select(F.when(F.col("u") == vertex_id, F.col("v")).otherwise(F.col("u")).alias("x")))
    among = (simple.join(nbrs.withColumnRenamed("x", "u"), "u", "left_semi")
             .join(nbrs.withColumnRenamed("x", "v"), "v", "left_semi"))
    t = among.agg(F.count(F.lit(1))).scalar()
    return nbrs.agg(F.count(F.lit(1)).alias("d")).select(
        F.lit(vertex_id).cast("bigint").alias("vertex_id"),
        (pairs_among(F.col("d")) - t).alias("weak_ties"))


def approx_triangle_count(simple: DataFrame, min_triangles: int = 4_000, first_wedges: int = 200_000,
                          seed: int | None = None) -> DataFrame:
    """Estimate of the triangle count from a sample of degree-ordered wedges.

    Each triangle is closed from exactly one wedge.  A vertex's wedges are numbered,
    and only every ``step``-th from a random first one is built.  About
    ``first_wedges`` are tried first; the step shrinks until ``min_triangles`` are
    found or every wedge is built, which gives the exact count.  4,000 triangles put
    the standard error at 1.6%.
    """
    o = materialize(oriented_edges(simple))
    # Out-edges of a vertex number at most sqrt(2m), so the arrays stay small.
    outs = materialize(o.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("deg_b", "b"))).alias("outs"))
                       .withColumn("n", pairs_among(F.size("outs"))).where("n > 0"))
    closing = o.select(F.col("a").alias("b"), F.col("b").alias("c"))
    seed = random.randrange(1 << 30) if seed is None else seed
    step = max(1, (outs.agg(F.sum("n")).first()[0] or 0) // first_wedges)
    while True:
        first = F.pmod(F.xxhash64("a", F.lit(seed)), F.lit(step))
        picked = outs.withColumn("first", first).where("first < n").select(
            "outs", F.explode(F.sequence("first", F.col("n") - 1, F.lit(step).cast("bigint"))).alias("k"))
        high = F.floor((1 + F.sqrt(1 + 8 * F.col("k"))) / 2)  # wedge k joins out-edge ``high`` with a lower one
        low = F.col("k") - pairs_among(high)
        wedges = picked.select(F.get("outs", low.cast("int"))["b"].alias("b"), F.get("outs", high.cast("int"))["b"].alias("c"))
        found = wedges.join(closing, ["b", "c"], "left_semi").count()
        if step == 1 or found >= min_triangles:
            break
        step = max(1, int(step / max(2.0, 1.2 * min_triangles / max(found, 1))))
    return simple.sparkSession.createDataFrame([(float(found * step),)], "triangle_estimate double")
