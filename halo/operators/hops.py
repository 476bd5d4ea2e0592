"""How many vertices lie 1, 2, ... k hops from each of many centers.

A vertex with very many links puts most of the graph within two hops of most
centers, so listing what each center reaches would grow with the square of the
graph.  The vertices with the most links therefore serve as landmarks: one search
gives every vertex's distance to each.  A path over a landmark is as long as the two
distances together, so what a center reaches that way is counted from how many
vertices have which distances.  Only pairs that are closer than any landmark
connects them are listed, and the search goes on from these alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halo.operators.ordering import materialize
from halo.operators.triangles import degrees, endpoint_pairs

LANDMARKS = 4
DISTANCE_BITS = 16  # the distances to all landmarks share one 64-bit number
MAX_HOPS = (1 << (DISTANCE_BITS - 1)) - 2


def landmark_distances(links: DataFrame, landmarks: list[int], k: int) -> DataFrame:
    """``(vertex_id, far)``: each vertex's distances to the landmarks in one number, ``k + 1`` if above ``k``."""
    names = [f"d{i}" for i in range(LANDMARKS)]
    places = [*landmarks, *[None] * (LANDMARKS - len(landmarks))]
    state = materialize(links.select("vertex_id").distinct().select("vertex_id", *[
        F.when(F.col("vertex_id") == F.lit(at), 0).otherwise(k + 1).alias(name) for at, name in zip(places, names)]))
    for hop in range(1, k + 1):
        ahead = state.where(reduce(Column.__or__, [F.col(name) == hop - 1 for name in names])).join(links, "vertex_id").select(
            F.col("neighbor").alias("vertex_id"), *[F.least(F.col(name) + 1, F.lit(k + 1)).alias(name) for name in names])
        state = materialize(state.unionByName(ahead).groupBy("vertex_id").agg(*[F.min(name).alias(name) for name in names]))
    packed = reduce(Column.__add__, [F.shiftleft(F.col(name).cast("bigint"), i * DISTANCE_BITS) for i, name in enumerate(names)])
    return state.select("vertex_id", packed.alias("far"))


def over_landmarks(a: str, b: str) -> Column:
    """Length of the shortest path over a landmark between vertices with these distances."""
    def distance(far: str, i: int) -> Column:
        return F.shiftright(far, i * DISTANCE_BITS).bitwiseAND(F.lit((1 << DISTANCE_BITS) - 1))

    return F.least(*[distance(a, i) + distance(b, i) for i in range(LANDMARKS)])


def direct_pairs(starts: DataFrame, aimed: DataFrame, k: int) -> list[DataFrame]:
    """``(center, center_far, vertex_id, far)`` for each hop from 0 to ``k``: pairs that far apart, and farther over any landmark.

    ``starts(center, center_far)`` lists the centers, ``aimed(vertex_id, neighbor, far)`` the links with their targets' distances.
    """
    columns = ["center", "center_far", "vertex_id", "far"]
    levels = [starts.select("center", "center_far", F.col("center").alias("vertex_id"), F.col("center_far").alias("far"))
              .where(over_landmarks("center_far", "far") > 0)]
    for hop in range(1, k + 1):
        # Links from the last hop lead back by one hop at most, so only the last two can come up again.
        ahead = levels[-1].drop("far").join(aimed, "vertex_id").where(over_landmarks("center_far", "far") > hop).select(
            "center", "center_far", F.col("neighbor").alias("vertex_id"), "far", F.lit(hop).alias("hop"))
        known = [level.withColumn("hop", F.lit(hop - 1)) for level in levels[-2:]]
        found = reduce(DataFrame.unionByName, known, ahead).groupBy(*columns).agg(F.min("hop").alias("hop")).where(F.col("hop") == hop)
        levels.append(found.select(*columns) if hop == k else materialize(found.select(*columns)))
    return levels


def hop_sizes(centers: DataFrame, simple: DataFrame, k: int) -> DataFrame:
    """``(center, hop1, ..., hopk)``: vertices whose shortest path from the center has exactly that many edges.

    ``centers(center)`` gives one row per distinct center, with zeros where it
    has no edge; ``simple`` is the undirected simple edge set ``(u, v)``.
    """
    if not 1 <= k <= MAX_HOPS:
        raise ValueError(f"k must be at least 1 and at most {MAX_HOPS}")
    simple = materialize(simple)
    links = endpoint_pairs(simple)
    landmarks = [r[0] for r in degrees(simple).orderBy(F.desc("degree"), "vertex_id").limit(LANDMARKS).collect()]
    near = materialize(landmark_distances(links, landmarks, k))
    nowhere = sum((k + 1) << (i * DISTANCE_BITS) for i in range(LANDMARKS))
    starts = materialize(centers.select("center").distinct().join(near.withColumnRenamed("vertex_id", "center"), "center", "left").select(
        "center", F.coalesce("far", F.lit(nowhere)).alias("center_far")))
    # Landmarks are never searched from: whatever lies behind one is reached over it.
    aimed = links.where(~F.col("vertex_id").isin(landmarks)).join(near.withColumnRenamed("vertex_id", "neighbor"), "neighbor")
    aimed = materialize(aimed.select("vertex_id", "neighbor", "far")) if k > 1 else aimed

    hops = range(1, k + 1)
    listed = reduce(DataFrame.unionByName, [
        level.select("center", F.lit(hop).alias("hop"), over_landmarks("center_far", "far").alias("over"))
        for hop, level in enumerate(direct_pairs(starts, aimed, k))])
    listed = listed.groupBy("center").agg(*[F.count_if((F.col("hop") <= h) & (F.col("over") > h)).alias(f"listed{h}") for h in hops])
    # One entry for each combination of distances, of which there are few.
    kinds = near.groupBy("far").agg(F.count(F.lit(1)).alias("n")).agg(F.collect_list(F.struct("far", "n"))).scalar()
    reached = starts.select("center_far").distinct().select("center_far", F.inline(kinds)).groupBy("center_far").agg(*[
        F.sum(F.when(over_landmarks("center_far", "far") <= h, F.col("n")).otherwise(0)).alias(f"reached{h}") for h in hops])
    within = [F.lit(1), *[F.coalesce(f"listed{h}", F.lit(0)) + F.coalesce(f"reached{h}", F.lit(0)) for h in hops]]
    return starts.join(reached, "center_far", "left").join(listed, "center", "left").select(
        "center", *[(within[h] - within[h - 1]).cast("bigint").alias(f"hop{h}") for h in hops])
