"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate, block by block.  The k-th best
score of each query is located by counting: a first round counts scores in
coarse bins over all blocks, and each further round counts only inside the bin
that holds the k-th score, until the score itself is known.  A last round keeps
the candidates at or above it, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halo.operators.ordering import materialize

VECTORS_PER_BLOCK = 1024
BIN_BITS = 10
MIN_SHARES = 16
BLOCKS_PER_SHARE = 64  # candidate blocks that one copy of a query block meets, on average
EXACT_DOUBLE = 1 << 52

BLOCK = "width int, ids array<bigint>, parts array<bigint>"


def quantize(vectors: DataFrame, id_column: str, vector: str, scale: int = 256) -> DataFrame:
    """``(id, v)`` with ``floor(scale * x)`` of every component.

    Rows with a null id or vector, or a null or non-finite component, are left out.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_column).cast("bigint").alias("id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def pack(vectors: DataFrame, width: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Blocks of up to ``VECTORS_PER_BLOCK`` vectors, one per row; shorter vectors are filled with zeros."""
    columns = [pa.field(name, pa.list_(pa.int64())) for name in extra]
    schema = ", ".join([BLOCK, *(f"{name} array<bigint>" for name in extra)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, VECTORS_PER_BLOCK):
                rows = batch.slice(at, VECTORS_PER_BLOCK)
                v = rows.column("v")
                sizes = np.diff(v.offsets.to_numpy())
                full = np.zeros((rows.num_rows, width), dtype=np.int64)
                full[np.arange(width) < sizes[:, None]] = v.flatten().to_numpy(zero_copy_only=False)
                lists = [pa.array([rows.column(name).to_numpy(zero_copy_only=False)], pa.list_(pa.int64()))
                         for name in ("id", *extra)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([width], pa.int32()), lists[0], pa.array([full.ravel()], pa.list_(pa.int64())), *lists[1:]],
                    schema=pa.schema([("width", pa.int32()), ("ids", pa.list_(pa.int64())),
                                      ("parts", pa.list_(pa.int64())), *columns]))

    return vectors.mapInArrow(run, schema)


def _matrix(batch: pa.RecordBatch, row: int, parts: str) -> np.ndarray:
    values = batch.column(parts)[row].values.to_numpy(zero_copy_only=False)
    return values.reshape(-1, batch.column("width")[row].as_py())


def _scores(batch: pa.RecordBatch, row: int, top_bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids, scores shifted to be non-negative, and which pairs count."""
    q, c = _matrix(batch, row, "q_parts"), _matrix(batch, row, "parts")
    q_ids = batch.column("q_ids")[row].values.to_numpy()
    ids = batch.column("ids")[row].values.to_numpy()
    if top_bit <= 52:
        products = (q.astype(np.float64) @ c.T.astype(np.float64)).astype(np.int64)
    else:
        products = q @ c.T
    return q_ids, ids, products.astype(np.uint64) + np.uint64(1 << top_bit), q_ids[:, None] != ids[None, :]


def with_share(blocks: DataFrame, shares: int) -> DataFrame:
    """Deal blocks to ``shares`` shares by a hash of their ids, however the input was partitioned."""
    return blocks.withColumn("_share", F.pmod(F.xxhash64("ids"), F.lit(shares)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best inner products of every query.

    Both inputs hold ``(id, v)`` with integer components.  A vector is never a
    candidate for a query with its own id.  Scores that are equal rank by
    smaller id; a query with fewer than ``k`` candidates returns them all.
    Repeated candidate rows count separately.  Of queries that share an id the
    smallest vector is used.  Scores must fit 64 bits.
    """
    stats = vectors.agg(
        F.max(F.size("v")), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))),
        F.count(F.lit(1))).first()
    width, top_bit = max(1, stats[0] or 0), min(63, int(stats[1] or 0).bit_length())
    shares = max(MIN_SHARES, stats[2] // (BLOCKS_PER_SHARE * VECTORS_PER_BLOCK))
    candidates = materialize(with_share(pack(vectors, width), shares))
    wanted = queries.groupBy("id").agg(F.min("v").alias("v"))
    wanted = materialize(wanted.withColumn("_block", F.pmod(F.xxhash64("id"), F.lit(1 + stats[2] // (50 * VECTORS_PER_BLOCK)))))

    def pairs(state: DataFrame) -> DataFrame:
        """Every query block with every candidate block, one pair of bounded size per row."""
        known = wanted.join(state, "id").repartition("_block").sortWithinPartitions("id")
        blocks = pack(known, width, ("prefix", "need"))
        spread = blocks.select(
            F.col("ids").alias("q_ids"), F.col("parts").alias("q_parts"), "prefix", "need",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))).alias("_share"))
        return spread.join(candidates, "_share").drop("_share")

    state = wanted.select("id", F.lit(0).cast("bigint").alias("prefix"), F.lit(k).cast("bigint").alias("need"))
    below = top_bit + 1
    while below:
        shift = max(0, below - BIN_BITS)
        counts = pairs(state).mapInArrow(_counter(top_bit, below, shift), "id bigint, bin bigint, n bigint")
        state = materialize(_narrow(counts, state, below - shift))
        below = shift
    found = pairs(state).mapInArrow(_collector(top_bit, k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _counter(top_bit: int, below: int, shift: int):
    """Counts scores by bin inside each query's current range.

    A block reports its bins from the top until it has as many scores as the
    query still needs: the bin sought cannot lie below.
    """
    bins = 1 << (below - shift)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, _, scores, counted = _scores(batch, row, top_bit)
                prefix = batch.column("prefix")[row].values.to_numpy().astype(np.uint64)
                need = batch.column("need")[row].values.to_numpy()
                part = scores >> np.uint64(shift)
                if below <= top_bit:
                    counted &= (part >> np.uint64(below - shift)) == prefix[:, None]
                at = (part & np.uint64(bins - 1)).astype(np.int64) + bins * np.arange(len(ids))[:, None]
                table = np.bincount(at[counted], minlength=bins * len(ids)).reshape(-1, bins)
                above = np.cumsum(table[:, ::-1], axis=1)[:, ::-1] - table
                q, b = np.nonzero((table > 0) & (above < need[:, None]))
                yield pa.RecordBatch.from_pydict({"id": ids[q], "bin": b.astype(np.int64), "n": table[q, b].astype(np.int64)})

    return run


def _narrow(counts: DataFrame, state: DataFrame, bits: int) -> DataFrame:
    """The bin of each query that holds its k-th score, and how many scores it still needs there.

    A query with fewer candidates than it needs keeps its lowest bin.
    """
    total = counts.groupBy("id", "bin").agg(F.sum("n").alias("n"))
    down = Window.partitionBy("id").orderBy(F.desc("bin"))
    above = F.coalesce(F.sum("n").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = (total.withColumn("above", above).join(state, "id").where(F.col("above") < F.col("need"))
               .groupBy("id").agg(F.min_by(F.struct("bin", "above", "prefix", "need"), "bin").alias("b")))
    return reached.select("id", F.shiftleft("b.prefix", bits).bitwiseOR(F.col("b.bin")).alias("prefix"),
                          (F.col("b.need") - F.col("b.above")).alias("need"))


def _collector(top_bit: int, k: int):
    """Candidates at or above each query's k-th score; of ties at it, a block's ``k`` smallest ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, ids, scores, counted = _scores(batch, row, top_bit)
                least = batch.column("prefix")[row].values.to_numpy().astype(np.uint64)[:, None]
                order = np.argsort(ids, kind="stable")
                tied = (counted & (scores == least))[:, order]
                tied &= np.cumsum(tied, axis=1) <= k
                keep = counted & (scores > least)
                keep[:, order] |= tied
                q, c = np.nonzero(keep)
                yield pa.RecordBatch.from_pydict({
                    "query_id": q_ids[q], "vec_id": ids[c],
                    "score": (scores[q, c] - np.uint64(1 << top_bit)).astype(np.int64)})

    return run
