"""Pairs of rows within groups, with hot groups split over many tasks.

Listing every pair of values inside a group is a self-join on the group key.
A group of ``d`` rows yields about ``d^2 / 2`` pairs, and a plain join makes
one task produce all of them.  Here groups above ``hot_rows`` rows are
salted: each left row of such a group goes to one of ``(d / hot_rows)^2``
buckets (by a hash of its value) and the right rows are copied to every
bucket, so each pair is still produced exactly once and no task produces more
than about ``hot_rows^2`` of them.  Only hot groups are salted; their
list has at most ``rows / hot_rows`` entries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 20_000


def pairs_within_groups(df: DataFrame, keys: Sequence[str], left: dict[str, str], right: dict[str, str],
                        condition: Callable[[], Column], hot_rows: int = DEFAULT_HOT_ROWS,
                        size_bound: str | None = None) -> DataFrame:
    """Join ``df`` with itself on ``keys`` and keep the pairs passing ``condition``.

    ``left`` and ``right`` map each value column to its name on that side;
    ``condition()`` is built over the renamed columns (for example
    ``F.col("p") < F.col("q")``).  Returns ``keys`` plus both sides' columns.

    ``size_bound`` names a column that already holds an upper bound of the
    group's row count, equal on all rows of a group (such as a vertex
    degree).  No group sizes are aggregated then, and the buckets grow with the
    bound itself, since it may be far above the size.
    """
    ks = list(keys)
    if size_bound:
        tagged = df.withColumn(
            "_buckets", F.greatest(F.lit(1), F.ceil(F.col(size_bound) / F.lit(hot_rows)).cast("int")))
    else:
        sizes = df.groupBy(*ks).agg(F.count(F.lit(1)).alias("_n"))
        hot = sizes.where(F.col("_n") > hot_rows).select(
            *ks, F.ceil(F.pow(F.col("_n") / F.lit(hot_rows), 2)).cast("int").alias("_buckets"))
        tagged = df.join(hot, ks, "left").withColumn(
            "_buckets", F.coalesce(F.col("_buckets"), F.lit(1)))
    first_value = F.col(next(iter(left)))
    lhs = tagged.select(*ks, *[F.col(c).alias(n) for c, n in left.items()],
                        F.pmod(F.xxhash64(first_value), F.col("_buckets")).cast("int").alias("_salt"))
    rhs = tagged.select(*ks, *[F.col(c).alias(n) for c, n in right.items()],
                        F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_salt"))
    return lhs.join(rhs, ks + ["_salt"]).where(condition()).drop("_salt")
