"""Vertices reached along links whose labels follow a pattern.

A pattern is a sequence of labels, each taken once or one or more times.  The search
walks the graph and the pattern together: a place is a vertex and how much of the
pattern leads there.  All starts are searched at once, one link per round, and a place
keeps the length and the smallest start of its shortest paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halo.operators.ordering import materialize
from halo.operators.spread import common_values, copied, dealt


def pattern_moves(pattern: Sequence[tuple[str, bool]]) -> list[tuple[str, int, int]]:
    """``(label, done, next)``: from ``done`` finished labels, a link with ``label`` leads to ``next``."""
    moves = []
    for i, (label, repeats) in enumerate(pattern):
        moves.append((label, i, i + 1))
        if repeats:
            moves.append((label, i + 1, i + 1))
    return moves


def reached_by_pattern(starts: DataFrame, edges: DataFrame, pattern: Sequence[tuple[str, bool]]) -> DataFrame:
    """``(vertex_id, length, start)`` of every vertex at the end of a matching path.

    ``starts(start)`` lists vertices, ``edges(src, dst, label)`` directed links;
    labels compare exactly, a null label fits none, and paths may pass vertices
    and links again.  ``length`` is that of the shortest matching path from any
    start, ``start`` the smallest start of such a path.
    """
    if not pattern:
        raise ValueError("the pattern needs at least one label")
    moves = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(done).alias("done"), F.lit(then).alias("next"))
                      for label, done, then in pattern_moves(pattern)])
    fitting = edges.where(F.col("label").isin(*{label for label, _ in pattern}))
    common = common_values(fitting, "src")
    # Each link looks up its own moves: joined by label, all links of a label would meet in one task.
    own = F.filter(moves, lambda move: move["label"] == F.col("label"))
    steps = (fitting.select("src", "dst", F.explode(own).alias("move"))
             .select(F.col("src").alias("vertex_id"), "move.done", "dst", "move.next").distinct())
    steps = materialize(dealt(steps, "vertex_id", "dst", common))
    zero = F.lit(0)
    places = materialize(starts.select(F.col("start").alias("vertex_id"), zero.alias("done"), zero.cast("bigint").alias("length"), "start").distinct())
    length = 0
    while not places.where(F.col("length") == length).isEmpty():
        length += 1
        last = places.where(F.col("length") == length - 1).select("vertex_id", "done", "start")
        ahead = copied(last, "vertex_id", common).join(steps, ["vertex_id", "done", "part"]).select(
            F.col("dst").alias("vertex_id"), F.col("next").alias("done"), F.lit(length).cast("bigint").alias("length"), "start")
        # A place found earlier is nearer than all that are found now.
        found = places.unionByName(ahead).groupBy("vertex_id", "done").agg(
            F.min("length").alias("length"), F.min(F.when(F.col("length") < length, F.col("start"))).alias("known"), F.min("start").alias("start"))
        places = materialize(found.select("vertex_id", "done", "length", F.coalesce("known", "start").alias("start")))
    return places.where(F.col("done") == len(pattern)).select("vertex_id", "length", "start")
