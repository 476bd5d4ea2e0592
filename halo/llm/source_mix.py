"""Mixes sources to target weights with a low-discrepancy schedule.

Each source gets a token target.  The mix is a sequence of slots, one block of
equally many tokens each.  Slots follow van der Corput points mapped through the
sources' cumulative shares, so that any stretch of the mix already has the
target proportions.  A source's documents, in shuffled order, form a stream of
blocks that repeats when it ends; the source's k-th slot takes its k-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halo.llm.columns import first_words, running_total, with_row_id, word_count
from halo.operators.ordering import materialize, number_rows

BLOCK_WORDS = 1024
SLOTS_PER_ROW = 1 << 16
CHUNK_BITS = 12


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total_share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """Add ``source_no``, ``weight`` and ``target`` to ``(source, source_size)`` rows.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` of all sizes.  A target stops at ``max_repeats`` times its
    source's size; what is left is shared again by weight until none is above.
    """
    numbered = number_rows(sources.withColumn("_null", F.col("source").isNull()), ["_null", "source"], "_pos")
    turn = F.col("_pos") % len(weights)  # positions count from 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.when(turn == 0, len(weights)).otherwise(turn).cast("int"))
    ranked = numbered.select("source", "source_size", F.col("_pos").alias("source_no"),
                             weight.cast("double").alias("weight"))
    most = F.col("source_size") * max_repeats
    total = total_share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    rate, stopped = 0.0, -1
    while True:  # ends: each round stops at least one more source
        full = F.col("weight") * rate >= most
        now = ranked.agg(F.count_if(full), F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)),
                         F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if now[0] == stopped or not now[2]:
            break
        stopped, rate = now[0], (total - now[1]) / now[2]
    return ranked.withColumn("target", F.least(most, F.col("weight") * rate))


def van_der_corput(index: Column, bits: int) -> Column:
    """Place of point ``index`` of ``2 ** bits`` van der Corput points: its bits reversed."""
    return F.conv(F.reverse(F.lpad(F.bin(index), bits, "0")), 2, 10).cast("bigint")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(position, source_no, block)``: which block of which source each slot takes.

    ``position`` orders the mix.  A source owns a range of points as long as its
    number of blocks, and ranks its own slots by position.
    """
    blocks = F.ceil(F.floor("target") / block_words).cast("bigint")
    counted = targets.select("source_no", blocks.alias("blocks"), F.shiftright("source_no", 16).alias("_chunk"),
                             F.lit(0).alias("_all"))
    starts = materialize(running_total(counted, ["_all"], "_chunk", ["source_no"], "blocks", "first"))
    bits = max(CHUNK_BITS, int(starts.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]).bit_length())
    pieces = starts.where(F.col("blocks") > 0).select(
        "source_no", "first", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1, F.lit(SLOTS_PER_ROW))).alias("at"))
    slots = pieces.repartition("source_no", "at").select("source_no", F.explode(F.sequence(
        F.col("first") + F.col("at"),
        F.col("first") + F.least(F.col("at") + SLOTS_PER_ROW, F.col("blocks")) - 1)).alias("point"))
    placed = slots.select("source_no", van_der_corput(F.col("point"), bits).alias("position"), F.lit(1).alias("_one"))
    return running_total(placed.withColumn("_chunk", F.shiftright("position", bits - CHUNK_BITS)),
                         ["source_no"], "_chunk", ["position"], "_one", "block").select("position", "source_no", "block")


def mix(docs: DataFrame, seed: int = 17, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs(_row, doc_id, source, size)``: its documents and its blocks.

    The first frame adds ``source_no``, ``source_size``, ``target`` and
    ``stream_start`` to each document.  The second lists, for each slot, the
    document parts its block holds: ``position, _row, begin, first_word, words``, with
    ``first_word`` counted from the document's start.  ``begin`` is where the document starts in
    its source's stream, and tells its repeats apart.  A source's last block ends at its target.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes))
    key = F.xxhash64(F.lit(seed), "doc_id")
    known = docs.join(targets.drop("weight").withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    chunked = known.withColumns({"_key": key, "_chunk": F.shiftrightunsigned(key, 64 - CHUNK_BITS)})
    placed = materialize(running_total(chunked, ["source_no"], "_chunk", ["_key", "_row"], "size", "stream_start")
                         .drop("_key", "_chunk"))
    limit = F.floor("target")
    rounds = placed.where(F.col("size") > 0).withColumn(
        "begin", F.explode(F.array(F.col("stream_start"), F.col("stream_start") + F.col("source_size"))))
    taken = rounds.withColumn("end", F.least(F.col("begin") + F.col("size"), limit)).where(F.col("begin") < F.col("end"))
    block_of = F.explode(F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(end - 1) div {block_words}")))
    parts = taken.select("source_no", "_row", "begin", "end", block_of.alias("block"))
    start = F.greatest("begin", F.col("block") * block_words)
    stop = F.least("end", (F.col("block") + 1) * block_words)
    blocks = parts.join(schedule(targets, block_words), ["source_no", "block"]).select(
        "position", "_row", "begin", (start - F.col("begin")).alias("first_word"), (stop - start).alias("words"))
    return placed, blocks


def _sized(docs: DataFrame, text: str) -> DataFrame:
    """``(_row, doc_id, source, size)`` of stored documents, with ``size`` in words."""
    return materialize(with_row_id(docs.select("doc_id", "source", text)).select(
        "_row", "doc_id", "source", word_count(F.coalesce(F.col(text), F.lit(""))).alias("size")))


def words_taken(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(_row, doc_id, source, size, source_size, target, taken)`` for stored documents.

    ``taken`` is how many of a document's words the mix takes, repeats counted:
    between 0 and twice its ``size``.  Null and empty texts have size 0.
    """
    placed, blocks = mix(_sized(docs, text))
    used = blocks.groupBy("_row").agg(F.sum("words").alias("taken"))
    return placed.join(used, "_row", "left").select(
        "_row", "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The stored documents as the mix takes them, each 0, 1 or 2 times, in the order of the schedule.

    A document stands where its first block does.  The one that reaches its
    source's target is cut there, after a whole word.  Documents without words are left out.
    """
    placed, blocks = mix(_sized(docs, text))
    copies = blocks.groupBy("_row", "begin").agg(F.min("position").alias("_position"), F.sum("words").alias("_words"))
    copies = copies.join(placed.select("_row", F.col("size").alias("_size")), "_row").select(
        "_row", "_position", F.col("begin").alias("_begin"),
        F.when(F.col("_words") < F.col("_size"), F.col("_words").cast("int")).alias("_cut"))
    taken = with_row_id(docs).join(copies, "_row").orderBy("_position", "_begin")
    whole = F.when(F.col("_cut").isNull(), F.col(text)).otherwise(first_words(F.col(text), F.col("_cut")))
    return taken.withColumn(text, whole).select(*docs.columns)
