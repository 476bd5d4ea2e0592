"""Signatures and a distributed global order.

A neighborhood's signature is its ``k`` smallest member ids.  Ordering the
neighborhoods by signature puts similar ones next to each other; ties are
broken by center id so that the order is total and reproducible.

:func:`number_rows` numbers rows 1..n in a global order without moving them
to one task: rows are range-partitioned on the order key and sorted within
each partition, the result is checkpointed (range bounds come from sampling
and must not change between uses), and each row's position is its
partition's offset plus its index inside the partition.  The offsets table has
one row per partition, so its broadcast is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halo.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
JOINED_PARTITIONS = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
TASK_BYTES = "16m"  # compressed; sorted or hashed rows take some fifteen times as much memory
LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
LOCAL_MASK = (1 << LOCAL_BITS) - 1
ROWS_PER_BLOCK = 250_000


def signatures(members: DataFrame, k: int = 4, keys: Sequence[str] | None = None) -> DataFrame:
    """``(keys..., center, signature)``: the ``k`` smallest member ids, ascending.

    The rank filter lets Spark keep only ``k`` rows per center in each task
    before the shuffle, so a hub's members are never gathered in one place.
    """
    ks = list(keys or [])
    w = Window.partitionBy(*ks, "center").orderBy("member")
    top = members.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy(*ks, "center").agg(F.sort_array(F.collect_list("member")).alias("signature"))


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder.

    The shuffle files behind it are of no more use and are removed at once, or a job of
    many rounds would keep those of every round.
    """
    spark = df.sparkSession
    work_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let jobs run inside deal ``rows`` rows over so many tasks that none gets much more than a block.

    The session's own number of shuffle partitions is kept where it is higher.  Adaptive
    execution may join small partitions, but only up to ``TASK_BYTES``.
    """
    before = {name: spark.conf.get(name) for name in (SHUFFLE_PARTITIONS, JOINED_PARTITIONS)}
    spark.conf.set(SHUFFLE_PARTITIONS, str(max(int(before[SHUFFLE_PARTITIONS]), -(-rows // ROWS_PER_BLOCK))))
    spark.conf.set(JOINED_PARTITIONS, TASK_BYTES)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def block_count(df: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """Blocks for ``df`` so that each holds about ``rows_per_block`` rows."""
    n = df.count()
    return max(1, -(-n // rows_per_block))


def ordered_blocks(df: DataFrame, order: Sequence[Column | str], blocks: int | None = None,
                   rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged and checkpointed.

    Adds ``_blk`` (block number, in order) and ``_idx`` (0-based index in
    the block).  ``order`` must be unique per row.  Partition ``i`` of the
    result is block ``i``, sorted.
    """
    # The input is evaluated once: counting, sampling the range bounds and
    # writing the blocks all read the persisted copy.
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nblk = blocks or block_count(src, rows_per_block)
        ranged = src.repartitionByRange(nblk, *order).sortWithinPartitions(*order)
        rid = F.monotonically_increasing_id()
        tagged = ranged.withColumn("_rid", rid).select(
            "*", F.shiftright(F.col("_rid"), LOCAL_BITS).alias("_blk"),
            F.col("_rid").bitwiseAND(F.lit(LOCAL_MASK)).alias("_idx")).drop("_rid")
        return materialize(tagged)
    finally:
        src.unpersist()


def block_offsets(blocks: DataFrame, weight: str | None = None) -> DataFrame:
    """``(_blk, _off_n[, _off_w])``: rows (and weight) in all earlier blocks.

    The input of the window is one row per block, so the single-partition
    window runs over a table bounded by the block count.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    if weight:
        aggs.append(F.sum(weight).alias("_w"))
    per = blocks.groupBy("_blk").agg(*aggs)
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col("_blk"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n")]
    if weight:
        cols.append(F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_off_w"))
    return per.select(*cols)


def number_rows(df: DataFrame, order: Sequence[Column | str], pos: str = "pos",
                blocks: int | None = None) -> DataFrame:
    """Add ``pos``: 1..n in the global order given by unique ``order`` columns.

    Returns the checkpointed block table with ``_blk`` and ``_idx`` kept, so
    later passes can work block by block.
    """
    b = ordered_blocks(df, order, blocks)
    off = block_offsets(b)
    return (b.join(F.broadcast(off), "_blk")
            .withColumn(pos, F.col("_off_n") + F.col("_idx") + 1).drop("_off_n"))
