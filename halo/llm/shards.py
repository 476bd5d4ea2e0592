"""Shards of near-equal bytes by histogram sort.

Rows get a 63-bit sort key that puts equal texts next to each other.  The
borders between shards are found without sorting: exact bytes below a grid of
candidate keys are counted over all partitions, and only the grid cells that
hold a border are refined, until every border is within the tolerance.  Then the
rows are exchanged once, each to its place in its shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halo.llm.columns import running_total, with_row_id
from halo.operators.ordering import materialize

KEY_BITS = 63
STEP_BITS = 12  # candidate borders per refined cell: 2 ** 12
TEXT_BITS, ID_BITS = 27, 26  # the rest of the key parts equal rows


def sort_key(text: Column, row_id: Column, salt: Column) -> Column:
    """Sort key: text hash, then id hash, then ``salt`` so that repeated rows can be parted."""
    rest = KEY_BITS - TEXT_BITS - ID_BITS

    def top(value: Column, bits: int) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 64 - bits)

    return (F.shiftleft(top(text, TEXT_BITS), KEY_BITS - TEXT_BITS)
            .bitwiseOR(F.shiftleft(top(row_id, ID_BITS), rest)).bitwiseOR(top(salt, rest)))


@dataclass
class Cell:
    """A range of keys that holds one or more borders."""

    low: int
    bytes_below: int


def find_borders(keyed: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Smallest key of each shard but the first, so that shards hold near-equal ``size``.

    Each round counts bytes in the cells that still hold a border.  At most
    ``(shards - 1) * 2 ** 12`` sums reach the driver, whatever the input.  A
    border is settled when it misses its target by at most ``tolerance`` of a
    shard, or when its keys cannot be parted further.
    """
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = {i: total * i / shards for i in range(1, shards)}
    borders = dict.fromkeys(targets, 1 << KEY_BITS)
    cells = [Cell(0, 0)] if total else []
    shift = KEY_BITS
    open_borders = set(targets) if total else set()
    while cells and open_borders:
        width, shift = shift, max(0, shift - STEP_BITS)
        lows = [cell.low >> width for cell in cells]
        parent = F.shiftright("key", width) if width < KEY_BITS else F.lit(0).cast("bigint")
        sums: dict[int, list[tuple[int, int]]] = {low: [] for low in lows}
        for part, size in (keyed.where(parent.isin(lows)).groupBy(F.shiftright("key", shift).alias("part"))
                           .agg(F.sum("size")).collect()):
            sums[part >> (width - shift)].append((part, size))
        following = []
        for cell in cells:
            below = cell.bytes_below
            for part, size in sorted(sums[cell.low >> width]):
                inside = [i for i in sorted(open_borders) if below <= targets[i] < below + size]
                for i in inside:
                    miss, key = min((targets[i] - below, part << shift), (below + size - targets[i], (part + 1) << shift))
                    borders[i] = key
                    if miss <= tolerance * total / shards or shift == 0:
                        open_borders.discard(i)
                if any(i in open_borders for i in inside):
                    following.append(Cell(part << shift, below))
                below += size
        cells = following
    return [borders[i] for i in sorted(borders)]


def shard_of(key: Column, borders: list[int], first: int = 0) -> Column:
    """Number of borders at or below ``key``, by binary search."""
    if not borders:
        return F.lit(first)
    middle = len(borders) // 2
    if borders[middle] >= 1 << KEY_BITS:
        return shard_of(key, borders[:middle], first)
    return F.when(key < borders[middle], shard_of(key, borders[:middle], first)).otherwise(
        shard_of(key, borders[middle + 1:], first + middle + 1))


def shard_documents(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text: str = "text",
                    overhead: int = 16, tolerance: float = 0.001) -> DataFrame:
    """The stored documents with all their columns, each with its ``shard`` and ``slot``.

    Shards hold near-equal bytes; a document counts as its text's UTF-8 bytes
    plus ``overhead``.  ``slot`` numbers a shard's documents from 0 in key order,
    without gaps.  Only keys and sizes are read to find the borders; then the
    documents are exchanged once.  With fewer documents than shards some stay empty.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    numbered = with_row_id(docs, "_tie")
    keyed = numbered.withColumn("_key", sort_key(value, F.col(id_column), F.col("_tie")))
    sizes = materialize(keyed.select(F.col("_key").alias("key"), (F.octet_length(value) + overhead).cast("bigint").alias("size")))
    placed = keyed.withColumns({
        "shard": shard_of(F.col("_key"), find_borders(sizes, shards, tolerance)).cast("int"),
        "_chunk": F.shiftright("_key", KEY_BITS - 16), "_one": F.lit(1).cast("bigint")})
    return running_total(placed, ["shard"], "_chunk", ["_key", "_tie"], "_one", "slot").drop("_key", "_tie", "_chunk", "_one")


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> DataFrame:
    """Write the stored documents to ``path``, one folder per shard, and return the written table."""
    placed = shard_documents(docs, shards)
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
