"""1-hop neighborhoods of selected center vertices.

Inputs are ``vertices(id, attrs)`` and a directed edge bag ``edges(src, dst)``
(use :func:`halo.sources.tables.symmetrize` for a mutual graph).  Every
function takes optional graph-key columns (``keys``, e.g. ``["dataset",
"ego_id"]``) so that many graphs run in one job; rows of different graphs
never meet.

Neighborhoods are kept in long form, ``members(center, member)`` and
``star(center, dst)``, so that the heavy steps are joins and partial
aggregations that Spark spreads over many tasks even when one center (a hub)
owns a large share of the edges.  Arrays are built only where an array is the
requested output.

A neighborhood exists only for a center that is the source of at least one
edge.  Its members are the center and the targets of the edges leaving it;
its star edges are exactly those edges, repeats included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _k(keys: Sequence[str] | None) -> list[str]:
    return list(keys or [])


def select_centers(vertices: DataFrame, predicate: Column) -> DataFrame:
    """Vertices passing a predicate over their columns (``id``, ``attrs``, ...)."""
    return vertices.where(predicate)


def star_edges(centers: DataFrame, edges: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., center, dst)``: every edge row whose source is a center.

    A left-semi join keeps the edge bag's repeats and self-loops.  When the
    center table is small at run time, adaptive execution broadcasts it; when
    it is not, the sort-merge join splits the partitions of skewed sources.
    """
    ks = _k(keys)
    ids = centers.select(*ks, F.col("id").alias("src"))
    return (edges.join(ids, on=ks + ["src"], how="left_semi")
            .select(*ks, F.col("src").alias("center"), "dst"))


def closed_neighborhoods(star: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., center, member)``: distinct members, the center included.

    One generator pass yields the center itself and each target; the
    distinct is partially aggregated before its shuffle and is hashed on the
    pair, so a hub center's members spread over all tasks.
    """
    ks = _k(keys)
    pair = F.array(
        F.struct(F.col("center").alias("center"), F.col("dst").alias("member")),
        F.struct(F.col("center").alias("center"), F.col("center").alias("member")),
    )
    return star.select(*ks, F.inline(pair)).distinct()


def subgraph_sizes(members: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., center, size)``: distinct members per neighborhood."""
    ks = _k(keys)
    return members.groupBy(*ks, "center").agg(F.count(F.lit(1)).alias("size"))


def total_subgraph_size(members: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Sum of neighborhood sizes: a vertex counts once per neighborhood.

    Without keys the result is one row, 0 when there is no neighborhood.
    """
    ks = _k(keys)
    if ks:
        return members.groupBy(*ks).agg(F.count(F.lit(1)).alias("total_subgraph_size"))
    return members.agg(F.count(F.lit(1)).alias("total_subgraph_size"))


def center_adjacency(centers: DataFrame, star: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., center, attrs, neighbors)``: out-neighbors, repeats kept, sorted."""
    ks = _k(keys)
    lists = star.groupBy(*ks, "center").agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    attrs = centers.select(*ks, F.col("id").alias("center"), "attrs")
    return lists.join(attrs, on=ks + ["center"], how="inner").select(*ks, "center", "attrs", "neighbors")


def subgraph_weights(centers: DataFrame, star: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., center, attr_count, out_edge_count, weight)``.

    Weight is the center's attribute count plus its out-edge rows, repeats
    and self-loops included.  Counting rows is partially aggregated, so no
    edge list is ever collected.
    """
    ks = _k(keys)
    counts = star.groupBy(*ks, "center").agg(F.count(F.lit(1)).alias("out_edge_count"))
    attrs = centers.select(*ks, F.col("id").alias("center"),
                           F.size("attrs").cast("bigint").alias("attr_count"))
    return (counts.join(attrs, on=ks + ["center"], how="inner")
            .select(*ks, "center", "attr_count", "out_edge_count",
                    (F.col("attr_count") + F.col("out_edge_count")).alias("weight")))


def assemble_subgraphs(members: DataFrame, star: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One record per neighborhood: sorted member list and star edge list."""
    ks = _k(keys)
    m = members.groupBy(*ks, "center").agg(F.sort_array(F.collect_list("member")).alias("members"))
    e = star.groupBy(*ks, "center").agg(
        F.sort_array(F.collect_list(F.struct(F.col("center").alias("src"), F.col("dst").alias("dst"))))
        .alias("edges"))
    return m.join(e, on=ks + ["center"], how="inner").select(*ks, "center", "members", "edges")


def subgraph_edge_lists(star: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., center, edge_count, edges)``: the star edge bag per center."""
    ks = _k(keys)
    return star.groupBy(*ks, "center").agg(
        F.count(F.lit(1)).alias("edge_count"),
        F.sort_array(F.collect_list(F.struct(F.col("center").alias("src"), F.col("dst").alias("dst"))))
        .alias("edges"))


def member_attribute_maps(members: DataFrame, vertices: DataFrame,
                          keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., center, member, attrs)``: each member's attributes, ``[]`` if unknown.

    The rows of one center form its id-to-attributes map.
    """
    ks = _k(keys)
    v = vertices.select(*ks, F.col("id").alias("member"), F.col("attrs").alias("_attrs"))
    return (members.join(v, on=ks + ["member"], how="left")
            .select(*ks, "center", "member",
                    F.coalesce("_attrs", F.array().cast("array<string>")).alias("attrs")))


def filter_members(members: DataFrame, passing: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep members listed in ``passing(id)``, and always the center itself.

    The member predicate runs after neighborhoods are formed, so it never
    removes a center and never changes a weight.
    """
    ks = _k(keys)
    ok = passing.select(*ks, F.col("id").alias("member")).distinct().withColumn("_ok", F.lit(True))
    return (members.join(ok, on=ks + ["member"], how="left")
            .where(F.col("_ok") | (F.col("member") == F.col("center")))
            .select(*ks, "center", "member"))


def restrict_neighborhoods(members: DataFrame, star: DataFrame, passing: DataFrame,
                           keys: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Members and star edges after :func:`filter_members`: edges to removed members go too."""
    ks = _k(keys)
    edges = star.select(*ks, "center", F.col("dst").alias("member"))
    kept = filter_members(edges, passing, ks).withColumnRenamed("member", "dst")
    return filter_members(members, passing, ks), kept


def map_of_empty_attrs(members: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Member rows with the empty attribute set user code receives by default."""
    ks = _k(keys)
    return members.select(*ks, "center", "member", F.array().cast("array<string>").alias("attrs"))
