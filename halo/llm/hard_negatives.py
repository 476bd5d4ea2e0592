"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Each positive of an anchor opens a window of scores that ends at its own score,
and the windows overlap.  The positives' scores, which are the upper limits,
split an anchor's scores into disjoint slots.  Every task keeps only the best
rows of each slot, and so does the merge of all tasks.  A window is then
answered from the slots at and below its limit, read in descending order, so
no score is looked at once per window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halo.llm.vector_search import pack
from halo.operators.ordering import LOCAL_MASK, materialize

VECTORS_PER_SHARE = 1 << 16
ANCHORS_PER_TASK = 1 << 10
EXACT_DOUBLE = 1 << 53
LOWEST = np.iinfo(np.int64).min


def labelled_vectors(table: DataFrame, id_column: str, vector: str, label: Column, scale: int = 256) -> DataFrame:
    """``(id, label, v)`` with ``floor(scale * x)`` of every component.

    Rows with a null id, label or vector, or a null or non-finite component, are left out.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return table.where(F.col(id_column).isNotNull() & label.isNotNull() & x.isNotNull() & finite).select(
        F.col(id_column).cast("bigint").alias("id"), label.cast("bigint").alias("label"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def in_shares(blocks: DataFrame, shares: int) -> DataFrame:
    """Deal blocks of vectors evenly over ``shares`` keys."""
    place = F.spark_partition_id() + F.monotonically_increasing_id().bitwiseAND(F.lit(LOCAL_MASK))
    return blocks.withColumn("_share", F.pmod(place, F.lit(shares)).cast("int"))


def _column(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` highest scores of every row as ``(row, id, score)``; columns are in id order, so ties go to the smaller id.

    Overwrites ``scores``; ``LOWEST`` marks what doesn't take part.
    """
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        best = scores[rows, at]
        found = best > LOWEST
        if not found.any():
            return
        yield rows[found], ids[at[found]], best[found]
        scores[rows, at] = LOWEST


def _each_pair(exact: bool, columns: tuple[str, ...], select: Callable) -> Callable:
    """Scores every anchor block against the vector block in its row; ``select`` yields what to keep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width = batch.column("width")[row].as_py()
                kind = np.float64 if exact else np.int64
                order = np.argsort(_column(batch, "ids", row), kind="stable")
                ids, labels = _column(batch, "ids", row)[order], _column(batch, "label", row)[order]
                v = _column(batch, "parts", row).reshape(-1, width)[order].astype(kind)
                anchors = _column(batch, "a_parts", row).reshape(-1, width).astype(kind)
                scores = (anchors @ v.T).astype(np.int64)
                a_ids, same = _column(batch, "a_ids", row), _column(batch, "a_label", row)[:, None] == labels
                limits = [_column(batch, name, row)[:, None] for name in columns]
                for at, *kept in select(scores, same, a_ids[:, None] == ids, ids, limits):
                    yield pa.RecordBatch.from_arrays([pa.array(a_ids[at]), *map(pa.array, kept)],
                                                     names=["anchor_id", *(f"c{i}" for i in range(len(kept)))])

    return run


def _positives(k: int) -> Callable:
    def select(scores, same, itself, ids, limits):
        yield from _best(np.where(same & ~itself, scores, LOWEST), ids, k)

    return select


def _negatives(k: int) -> Callable:
    """The best rows of each slot; slot ``i`` holds the scores that exactly ``i`` positives reach."""

    def select(scores, same, itself, ids, limits):
        *uppers, lower = limits
        slots = sum((scores <= upper).astype(np.int8) for upper in uppers)
        wanted = ~same & (scores >= lower)
        for slot in range(1, len(uppers) + 1):
            for at, found, best in _best(np.where(wanted & (slots == slot), scores, LOWEST), ids, k):
                yield at, np.full(len(at), slot, dtype=np.int32), found, best

    return select


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each key by score, ties to the smaller id; tasks drop the others before the shuffle."""
    best = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("place", best).where(F.col("place") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both inputs hold ``(id, label, v)`` with integer components.  An anchor's
    positives are the first ``positives`` other rows of its label by inner
    product; for each, the first ``negatives`` rows of other labels are returned
    whose score lies between ``least_percent`` percent of the positive's score
    and that score, both included.  Higher scores come first, ties by smaller
    id.  A positive without such rows, as any with a negative score, gives
    none.  Rows that repeat an id count separately, but never for an anchor
    with that id; of repeated anchors the smallest is used.  Shorter vectors are
    filled with zeros.  Scores must fit 64 bits.
    """
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    count, width, largest = vectors.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(norm)).first()
    width, exact = max(1, width or 0), (largest or 0) < EXACT_DOUBLE
    shares = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-count // VECTORS_PER_SHARE))
    blocks = materialize(in_shares(pack(vectors, width, ("label",)), shares))
    chosen = materialize(anchors.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"))
    tasks = 1 + chosen.count() // ANCHORS_PER_TASK

    def score(known: DataFrame, columns: tuple[str, ...], select: Callable, schema: str) -> DataFrame:
        packed = pack(known.repartition(tasks, "id"), width, ("label", *columns)).select(
            F.col("ids").alias("a_ids"), F.col("parts").alias("a_parts"), F.col("label").alias("a_label"), *columns,
            F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("_share"))
        found = packed.join(blocks, "_share").drop("_share").mapInArrow(
            _each_pair(exact, columns, select), "anchor_id bigint, " + schema)
        return found

    near = score(chosen, (), _positives(positives), "c0 bigint, c1 bigint").toDF("anchor_id", "id", "score")
    near = materialize(_ranked(near, ["anchor_id"], positives).withColumn("low", _lower_limit(least_percent)))

    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list("score"), asc=False).alias("uppers"), F.min("low").alias("low"))
    uppers = [F.coalesce(F.get("uppers", F.lit(i)), F.lit(int(LOWEST))).alias(f"upper{i}") for i in range(positives)]
    known = chosen.join(limits, "id").select("id", "label", "v", *uppers, "low")
    kept = score(known, (*(f"upper{i}" for i in range(positives)), "low"), _negatives(negatives),
                 "c0 int, c1 bigint, c2 bigint").toDF("anchor_id", "slot", "id", "score")
    kept = _ranked(kept, ["anchor_id", "slot"], negatives)

    # Slots count upwards as scores fall, so one sorted list holds every suffix of slots in order.
    suffixes = kept.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "place", "id", "score"))).alias("best"))
    window = F.slice(F.filter("best", lambda b: (b["slot"] >= F.col("place")) & (b["score"] >= F.col("low"))), 1, negatives)
    return near.withColumnsRenamed({"id": "positive_id", "score": "positive_score"}).join(suffixes, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("at", "negative")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", F.col("negative.score").alias("negative_score"))


def _lower_limit(percent: int) -> Column:
    """The least integer not below ``percent`` percent of ``score``, without leaving 64 bits."""
    rest = 100 - percent
    return F.expr(f"score - (score - pmod(score, 100)) div 100 * {rest} - pmod(score, 100) * {rest} div 100")
