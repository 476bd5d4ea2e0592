"""Near copies of texts by 64-bit fingerprints that differ in few bits.

A text's fingerprint holds the majority of each bit over the hashes of its
shingles, so texts that share most shingles get fingerprints close together.

Close fingerprints are found by meeting in the middle: two of them differ in at
most ``radius`` bits exactly when some value differs from each in at most half
as many.  Every fingerprint therefore stands for all values within half the
radius, and those that share a value are linked.  Values meet by their leading
bits: a fingerprint is sent once to each range of values it reaches, and its
values are spelled out there.  Ranges that more values reach than a task should
hold are split by further bits first.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halo.operators.components import connected_components
from halo.operators.ordering import materialize

BITS = 64
SEED = 42
SPLIT_BITS = 8
VALUES_PER_RANGE = 1 << 22

_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))  # A-Z as a-z


def fingerprint(text: bytes, size: int = 4) -> int:
    """Fingerprint of a UTF-8 text, as a signed integer; 0 without words.

    Shingles are ``size`` words joined by a space, repeats included; a shorter
    text is one shingle.  A bit is set if more than half the hashes have it.
    """
    words = text.translate(_CLEAN).split()  # splits at the six ASCII white-space characters
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = ends[min(size, len(words)) - 1:] if words else []
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column) -> Column:
    """Fingerprint of a text column; a null text counts as empty."""
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint).astype("int64")

    return F.pandas_udf(run, "bigint")(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _split(ranges: DataFrame, depth: int, bits: int, half: int) -> DataFrame:
    """Send each row on to the ranges with ``bits`` more leading bits that its values reach.

    Rows have ``id``, ``near`` (the fingerprint with the flips made so far),
    ``left`` (the flips still allowed); a range is its ``depth`` and ``leading`` bits.
    """
    flips = [(0, 0)] + [(_signed(sum(1 << (BITS - 1 - depth - i) for i in chosen)), n)
                        for n in range(1, half + 1) for chosen in combinations(range(bits), n)]
    table = F.array(*[F.struct(F.lit(mask).cast("bigint").alias("mask"), F.lit(cost).alias("cost")) for mask, cost in flips])
    reached = ranges.withColumn("flip", F.explode(F.filter(table, lambda f: f["cost"] <= F.col("left"))))
    near = F.col("near").bitwiseXOR(F.col("flip.mask"))
    leading = F.shiftrightunsigned(near, BITS - depth - bits)
    return reached.select("id", near.alias("near"), (F.col("left") - F.col("flip.cost")).alias("left"),
                          F.lit(depth + bits).alias("depth"), leading.alias("leading"))


def _values(left: int, free: int) -> int:
    """Number of values within ``left`` flips of ``free`` bits."""
    total, ways = 1, 1
    for i in range(left):
        ways = ways * (free - i) // (i + 1)
        total += ways
    return total


def _bounded_ranges(prints: DataFrame, half: int, limit: int) -> list[DataFrame]:
    """Ranges of values, each reached by at most ``limit`` values; crowded ones are split again."""
    open_ranges = prints.select("id", F.col("fp").alias("near"), F.lit(half).alias("left"))
    done, depth = [], 0
    while depth < BITS:
        split = _split(open_ranges, depth, SPLIT_BITS, half)
        depth += SPLIT_BITS
        weight = F.element_at(F.array(*[F.lit(_values(n, BITS - depth)).cast("bigint") for n in range(half + 1)]), F.col("left") + 1)
        sizes = split.groupBy("leading").agg(F.sum(weight).alias("values"))
        crowded = materialize(sizes.where(F.col("values") > limit).select("leading"))
        if crowded.isEmpty():
            return [*done, split]
        done.append(split.join(crowded, "leading", "left_anti"))
        open_ranges = split.join(crowded, "leading", "left_semi")
    return [*done, open_ranges]


def _links_in_range(half: int):
    """Links between the fingerprints whose values coincide in one range."""

    def spelled(near: np.ndarray, left: int, free: int) -> np.ndarray:
        masks = [sum(1 << i for i in chosen) for n in range(left + 1) for chosen in combinations(range(free), n)]
        return near[:, None] ^ np.array(masks, dtype=np.int64)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        free = BITS - int(key[0])
        values, owners = [], []
        for left in range(half + 1):
            part = rows[rows["left"] == left]
            found = spelled(part["near"].to_numpy(), min(left, free), free)
            values.append(found.ravel())
            owners.append(np.repeat(part["id"].to_numpy(), found.shape[1]))
        value, owner = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(value)
        value, owner = value[order], owner[order]
        first = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
        sizes = np.diff(np.append(first, len(value)))
        met = np.repeat(sizes > 1, sizes)
        least = np.repeat(np.minimum.reduceat(owner, first), sizes)[met]
        links = pd.DataFrame({"u": owner[met], "v": least})
        return links[links["u"] != links["v"]].drop_duplicates()

    return run


def close_links(prints: DataFrame, radius: int = 4, limit: int = VALUES_PER_RANGE) -> DataFrame:
    """``(u, v)``: links that connect all fingerprints at most ``radius`` bits apart, directly or in steps.

    ``prints(id, fp)`` has one row per fingerprint; ``radius`` is even.  Fingerprints
    that share a value are at most ``radius`` apart, so each is linked to the
    smallest id there instead of to all others; the distance is checked once more.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    half = radius // 2
    links = None
    for ranges in _bounded_ranges(prints, half, limit):
        found = ranges.groupBy("depth", "leading").applyInPandas(_links_in_range(half), "u bigint, v bigint")
        links = found if links is None else links.unionByName(found)
    u, v = (prints.select(F.col("id").alias(side), F.col("fp").alias(f"fp_{side}")) for side in "uv")
    checked = links.distinct().join(u, "u").join(v, "v")
    return checked.where(F.bit_count(F.col("fp_u").bitwiseXOR(F.col("fp_v"))) <= radius).select("u", "v")


def similar_by_fingerprint(docs: DataFrame, radius: int = 4, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest
    id reachable over fingerprints at most ``radius`` bits apart, the row's own
    included.  Texts without words, null ones included, share fingerprint 0.
    Repeated rows are kept.  A row without an id gets the component of its
    fingerprint, or null if no row with an id has that fingerprint.
    """
    prints = materialize(docs.select(F.col(id_column).alias("id"), fingerprint_column(F.col(text)).alias("fp")))
    classes = materialize(prints.groupBy("fp").agg(F.min("id").alias("id")).where(F.col("id").isNotNull()))
    groups = connected_components(close_links(classes, radius))
    placed = classes.join(groups, "id", "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(placed, "fp", "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
