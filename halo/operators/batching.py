"""Exact next-fit batching of ordered weighted rows, in parallel.

Next-fit walks the rows in order: the first row opens batch 0, and each
later row joins the open batch when the batch's weight plus its own stays at
most the capacity, otherwise it opens the next batch.  An exact fit is
allowed, earlier batches are never reopened, and a row heavier than the
capacity stands alone.  Batch ids are dense from 0.  With ``keys``, every
key (graph) is batched on its own, from batch 0.

Each boundary depends on the previous one, but the only state crossing a row
is the open batch's fill; fills above the capacity all mean that the next row
opens a batch.  For every row, a jump table holds the first row of the next batch
if a batch starts there; running sums give it for all rows at once.  Following
the jumps, doubled in each round, marks the rows that open batches.  The job runs
in three passes over range-partitioned blocks:

1. per block, in parallel: for every row at which the first batch of the block
   may start, the fills that lead there, the fill at the end and the batches opened;
2. one small task chains these tables in block order, giving each block its true
   entry fill and first batch id; a block's table has at most ``capacity + 2`` rows;
3. per block, in parallel: assign the batch ids from the entry state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halo.operators.ordering import block_offsets, ordered_blocks

DEFAULT_CAPACITY = 100

_TRANSFER_SCHEMA = "_blk long, least_fill long, exit_fill long, opens long, first_key string, last_key string"


def _jump_table(weights: np.ndarray, keys: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight up to each row, the end of its key's rows, and the next batch's first row if a batch starts at it."""
    total = np.cumsum(weights)
    bounds = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    ends = np.repeat(bounds, np.diff(bounds, prepend=0))
    after = np.searchsorted(total, total - weights + cap, side="right")
    return total, ends, np.clip(after, np.arange(1, len(keys) + 1), ends)


def _first_opened(total: np.ndarray, end: int, fill: int, cap: int) -> int:
    """First row that does not fit a batch already filled to ``fill``; ``end`` if the key's rows all fit."""
    return 0 if fill > cap else min(int(np.searchsorted(total, cap - fill, side="right")), end)


def _opened(jumps: np.ndarray, first: int) -> np.ndarray:
    """Which rows open a batch when row ``first`` does."""
    n = len(jumps)
    opened = np.zeros(n + 1, dtype=bool)
    opened[first] = True
    jumps = np.append(jumps, n)
    while True:
        opened[jumps[opened]] = True
        if jumps[first] == n:
            return opened[:n]
        jumps = jumps[jumps]


def _block_transfer(weights: np.ndarray, keys: np.ndarray, cap: int) -> pd.DataFrame:
    """How a block's entry fill decides its exit fill and the batches opened.

    A row holds for entry fills from ``least_fill`` up to the next row's; where no
    batch is opened, ``exit_fill`` is what the block adds.  A block that ends with
    another key than it starts with has one row, about the last key.
    """
    total, ends, jumps = _jump_table(weights, keys, cap)
    n = len(weights)
    last, opens, ahead = np.arange(n), np.ones(n, dtype=np.int64), jumps.copy()
    start = 0 if ends[0] == n else int(ends[ends < n].max())
    while len(more := np.flatnonzero(ahead < n)):
        to = ahead[more]
        opens[more], last[more], ahead[more] = opens[more] + opens[to], last[to], ahead[to]
    exits = np.minimum(total[-1] - total[last] + weights[last], cap + 1)
    if start:
        table = pd.DataFrame({"least_fill": [0], "exit_fill": exits[[start]], "opens": opens[[start]]})
    else:
        reach = min(int(np.searchsorted(total, cap, side="right")) + 1, n)
        table = pd.DataFrame({"least_fill": np.maximum(cap + 1 - total[:reach], 0), "exit_fill": exits[:reach], "opens": opens[:reach]})
        if total[-1] <= cap:
            table.loc[n] = [0, total[-1], 0]
        table = table.drop_duplicates("least_fill").iloc[::-1]
        table = table[(table["opens"] == 0) | (table[["exit_fill", "opens"]].diff() != 0).any(axis=1)]
    return table.assign(first_key=keys[0], last_key=keys[-1])


def _blocks_of(frame: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    yield from frame.groupby("_blk", sort=False)


def _transfer_fn(cap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def finished() -> pd.DataFrame:
            keys, weights = map(np.concatenate, zip(*parts))
            table = _block_transfer(weights, keys, cap)
            table.insert(0, "_blk", blk)
            return table

        blk, parts = None, []
        for batch in batches:
            for at, rows in _blocks_of(batch):
                if at != blk and parts:
                    yield finished()
                    parts = []
                blk = at
                parts.append((rows["_key"].to_numpy(), np.minimum(rows["_w"].to_numpy(), cap + 1)))
        if parts:
            yield finished()
    return run


def _chain_fn(cap: int):
    def run(tables: pd.DataFrame) -> pd.DataFrame:
        out, key, fill, base = [], None, cap + 1, 0
        for blk, table in tables.sort_values(["_blk", "least_fill"]).groupby("_blk"):
            if table["first_key"].iloc[0] != key:
                fill, base = cap + 1, 0
            out.append((blk, fill, base))
            row = table.iloc[table["least_fill"].searchsorted(fill, side="right") - 1]
            same = row["first_key"] == row["last_key"]
            fill = int(row["exit_fill"]) + (0 if row["opens"] else fill)
            key, base = row["last_key"], int(row["opens"]) + (base if same else 0)
        return pd.DataFrame(out, columns=["_blk", "_entry_fill", "_entry_base"])
    return run


def _assign_fn(cap: int, out_col: str, columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blk, key, fill, count = None, None, cap + 1, 0  # count: batches opened for the key so far
        for batch in batches:
            for at, rows in _blocks_of(batch):
                keys, weights = rows["_key"].to_numpy(), np.minimum(rows["_w"].to_numpy(), cap + 1)
                if at != blk:
                    fill, count = int(rows["_entry_fill"].iloc[0]), int(rows["_entry_base"].iloc[0])
                elif keys[0] != key:
                    fill, count = cap + 1, 0
                blk, key = at, keys[-1]
                total, ends, jumps = _jump_table(weights, keys, cap)
                opened = _opened(jumps, _first_opened(total, ends[0], fill, cap))
                so_far = np.cumsum(opened)
                starts = np.concatenate(([0], ends[:-1][ends[:-1] != ends[1:]]))
                base = np.repeat(so_far[starts] - 1, np.diff(np.append(starts, len(keys))))
                base[:ends[0]] = -count
                ids = so_far - base - 1
                last = np.flatnonzero(opened)[-1:]
                fill = int(total[-1]) + (int((weights - total)[last[0]]) if len(last) else fill)
                fill, count = min(fill, cap + 1), int(ids[-1]) + 1
                yield rows[columns].assign(**{out_col: ids})
    return run


def capacity_batches(df: DataFrame, order: Sequence[Column | str], weight: str = "weight",
                     capacity: int = DEFAULT_CAPACITY, keys: Sequence[str] | None = None,
                     out_col: str = "batch_id", blocks: int | None = None,
                     pos: str | None = None) -> DataFrame:
    """Add ``batch_id``: next-fit batches of ``df`` in the order of ``order``.

    ``order`` (together with ``keys``) must be unique per row.  Weights must
    be non-negative and not null; a violation fails the job with a clear
    message.  Batch ids start at 0 within each key.  With ``pos``, also add
    the 1-based global position of each row in that order.
    """
    if capacity < 0:
        raise ValueError("capacity must be non-negative")
    ks = list(keys or [])
    checked = df.withColumn(
        "_w", F.when(F.col(weight).isNull() | (F.col(weight) < 0),
                     F.raise_error(F.lit("batch weights must be non-negative and not null")))
        .otherwise(F.col(weight)).cast("bigint"))
    key_col = F.to_json(F.struct(*[F.col(k) for k in ks])) if ks else F.lit("")
    checked = checked.withColumn("_key", key_col)
    order_cols = [F.col(k) for k in ks] + [F.col(c) if isinstance(c, str) else c for c in order]
    blocks_df = ordered_blocks(checked, order_cols, blocks)

    transfer = blocks_df.select("_blk", "_idx", "_key", "_w").mapInPandas(
        _transfer_fn(capacity), _TRANSFER_SCHEMA)
    entries = transfer.groupBy(F.lit(0).alias("_one")).applyInPandas(
        _chain_fn(capacity),
        "_blk long, _entry_fill long, _entry_base long")

    joined = blocks_df.join(F.broadcast(entries), "_blk")
    keep = [c for c in df.columns] + ["_blk", "_idx"]
    schema = T.StructType([joined.schema[c] for c in keep] + [T.StructField(out_col, T.LongType())])
    out = joined.mapInPandas(_assign_fn(capacity, out_col, keep), schema)
    if pos:
        off = block_offsets(blocks_df)
        out = (out.join(F.broadcast(off), "_blk")
               .withColumn(pos, F.col("_off_n") + F.col("_idx") + 1).drop("_off_n"))
    return out.drop("_blk", "_idx")


def next_fit_sequential(weights: Sequence[int], capacity: int = DEFAULT_CAPACITY) -> list[int]:
    """Sequential next-fit on a small list, for checks."""
    ids, fill, count = [], capacity + 1, 0
    for w in weights:
        if fill + w > capacity:
            count += 1
            fill = w
        else:
            fill += w
        ids.append(count - 1)
    return ids
