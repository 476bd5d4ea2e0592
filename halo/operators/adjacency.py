"""Adjacency lists and sets.

Lists are built from long-form edges with ``collect_list`` only where the
list itself is the requested output; the distinct steps run first as
partially aggregated shuffles hashed on the whole pair, so a hub's targets
are spread over all tasks before the final list is assembled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjacency_lists(edges: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., src, degree, neighbors)``: every target per source, repeats kept."""
    ks = list(keys or [])
    return edges.groupBy(*ks, "src").agg(
        F.count(F.lit(1)).alias("degree"),
        F.sort_array(F.collect_list("dst")).alias("neighbors"))


def adjacency_sets(edges: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., src, target_count, targets)``: distinct targets per source."""
    ks = list(keys or [])
    pairs = edges.select(*ks, "src", "dst").distinct()
    return pairs.groupBy(*ks, "src").agg(
        F.count(F.lit(1)).alias("target_count"),
        F.sort_array(F.collect_list("dst")).alias("targets"))


def undirected_pairs(edges: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., vertex_id, neighbor)``: distinct neighbors ignoring direction.

    A self-loop makes a vertex its own neighbor.
    """
    ks = list(keys or [])
    both = F.array(
        F.struct(F.col("src").alias("vertex_id"), F.col("dst").alias("neighbor")),
        F.struct(F.col("dst").alias("vertex_id"), F.col("src").alias("neighbor")),
    )
    return edges.where(F.col("dst").isNotNull()).select(*ks, F.inline(both)).distinct()


def undirected_adjacency(edges: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., vertex_id, neighbors)``: sorted distinct undirected neighbors."""
    ks = list(keys or [])
    return undirected_pairs(edges, ks).groupBy(*ks, "vertex_id").agg(
        F.sort_array(F.collect_list("neighbor")).alias("neighbors"))
