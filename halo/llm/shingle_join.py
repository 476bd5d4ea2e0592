"""Exact Jaccard self-join of texts on word shingles, with a token-group matrix.

Equal sets become one node.  Similar nodes are partitioned into groups, and a
matrix keeps each group's token union (as a bitmap).  A set can only be similar
to a member of a group if nearly all of its tokens are in that union, so the
matrix bounds the overlap of a query set with a whole group at once, and only the
groups that pass are opened and compared set by set.

Candidates come from prefixes: when the tokens of every set are ordered alike,
two similar sets share one of their first few.  Rare words come first in that
order, so that common passages do not bring unrelated texts together.  A first
pass groups each set with one neighbor per shared token; the components it finds
are the groups of the second pass, which compares what is still apart.  No pass
lists the pairs inside a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halo.llm import shingle_sets as sets
from halo.llm.columns import with_row_id
from halo.operators.components import connected_components
from halo.operators.ordering import materialize

COUNTER_SLICE = 4096
GROUP_TOKENS = 1_000_000  # tokens of a group's members, and of its queries, compared in one block
TASK_TOKENS = 4_000_000
BLOCK = ["grp", "piece", "part"]
ID_SLOT_BITS = 23


@dataclass(frozen=True)
class Rule:
    """Sets are linked when ``100 * intersection >= percent * union``."""

    size: int = 5
    percent: int = 80

    def prefix(self, n: int) -> int:
        """Tokens to look up: a similar set of any size has one of them."""
        return n - -(-self.percent * n // 100) + 1

    def reach(self, n: Column, pos: Column) -> Column:
        """Size of the largest similar set whose first shared token is this set's token at ``pos``."""
        return F.floor(((n - pos) * (100 + self.percent) - n * self.percent) / self.percent)

    def sizes_fit(self, a: Column, b: Column) -> Column:
        return 100 * F.least(a, b) >= self.percent * F.greatest(a, b)


def word_counters(docs: DataFrame, text: str) -> np.ndarray:
    """Occurrences of all words of all texts, in ``2 ** COUNTER_BITS`` hashed counters.

    The result has the same size for any input.  Partitions add up their own
    counters first, and slices of the counters are summed in parallel.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << sets.COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                words = sets.word_hashes(value.as_py() or "") >> np.uint64(64 - sets.COUNTER_BITS)
                np.add.at(total, words.astype(np.int64), 1)
        slices = total.reshape(-1, COUNTER_SLICE)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(slices)), pa.int32()),
                                          "counts": pa.array([s.tobytes() for s in slices], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()),
                                          "counts": pa.array([c.tobytes() for c in total.values()], pa.binary())})

    schema = "part int, counts binary"
    summed = docs.select(text).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    out = np.zeros((1 << sets.COUNTER_BITS) // COUNTER_SLICE * COUNTER_SLICE, dtype=np.int64)
    for part, counts in summed.collect():
        out[part * COUNTER_SLICE:(part + 1) * COUNTER_SLICE] = np.frombuffer(counts, dtype=np.int64)
    return out


def describe_sets(docs: DataFrame, text: str, rule: Rule) -> DataFrame:
    """``(_row, doc_id, n, digest, prefix, bits)`` of every text's shingle set.

    ``prefix`` holds the set's rarest tokens, rarest first.  A text without
    words has ``n = 0``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(word_counters(docs, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = shared.value
        for batch in batches:
            n, digests, prefixes, bits = [], [], [], []
            for value in batch.column("text"):
                words = sets.word_hashes(value.as_py() or "")
                all_tokens = sets.shingles(words, rule.size)
                tokens, first = np.unique(all_tokens, return_index=True)
                counts = counters[(words >> np.uint64(64 - sets.COUNTER_BITS)).astype(np.int64)]
                width = min(rule.size, len(words))
                rarest = counts[first]
                for i in range(1, width):
                    rarest = np.minimum(rarest, counts[first + i])
                order = np.lexsort((tokens, rarest))
                n.append(len(tokens))
                digests.append(sets.digest(tokens))
                prefixes.append(tokens[order[:rule.prefix(len(tokens))]].view(np.int64) if len(tokens) else [])
                bits.append(sets.bitmap(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                names=["_row", "doc_id", "n", "digest", "prefix", "bits"])

    return docs.select("_row", F.col("doc_id").cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "_row bigint, doc_id bigint, n bigint, digest binary, prefix array<bigint>, bits array<bigint>")


def _shared_tokens(nodes: DataFrame, rule: Rule) -> DataFrame:
    """``(token, node, n, reach, near, near_n)``: prefix tokens that several nodes share.

    ``near`` is the node in which the token comes earliest: the one with the
    fewest rare tokens of its own, so the likeliest original of a family.
    """
    tokens = nodes.select("node", "n", F.posexplode("prefix").alias("pos", "token"))
    nearest = tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("_nodes"), F.min(F.struct("pos", "node", "n")).alias("_near")).where("_nodes > 1")
    return tokens.join(nearest, "token").select(
        "token", "node", "n", rule.reach(F.col("n"), F.col("pos")).alias("reach"),
        F.col("_near.node").alias("near"), F.col("_near.n").alias("near_n"))


def _qualifying(candidates: DataFrame, nodes: DataFrame, members: DataFrame, rule: Rule) -> DataFrame:
    """The ``(query, grp)`` candidates whose overlap bound reaches the threshold.

    The matrix row of a group is the union of its members' bitmaps.  Positions
    of the query outside the union are tokens that no member has.
    """
    bits = nodes.select("node", "n", "bits")
    matrix = (members.join(bits, "node").select("grp", "n", F.posexplode("bits").alias("i", "w"))
              .groupBy("grp", "i").agg(F.bit_or("w").alias("w"), F.min("n").alias("n"))
              .groupBy("grp").agg(F.array_sort(F.collect_list(F.struct("i", "w"))).alias("union"), F.min("n").alias("least")))
    outside = F.aggregate(F.zip_with("bits", "union", lambda q, u: F.bit_count(q.bitwiseAND(F.bitwise_not(u["w"])))),
                          F.lit(0), lambda total, b: total + b)
    # intersection >= percent / (100 + percent) * (n + least member), and at least percent of n.
    needed = F.greatest(rule.percent * (F.col("n") + F.col("least")) / (100 + rule.percent), rule.percent * F.col("n") / 100)
    return (candidates.join(bits.withColumnRenamed("node", "query"), "query").join(matrix, "grp")
            .where(F.col("n") - outside >= needed - 1e-6).select("query", "grp"))


def _marked(ids: DataFrame) -> np.ndarray:
    """Bits set for the hash slots of ``node`` ids; ``2 ** ID_SLOT_BITS`` of them for any input."""
    slot = _slot(F.col("node"))
    maps = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    marked = np.zeros(1 << ID_SLOT_BITS, dtype=bool)
    for part, bits in maps:  # parts count from 1
        held = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little")
        marked[(part - 1) * len(held):part * len(held)] = held
    return marked


def _slot(row: Column) -> Column:
    return F.pmod(F.xxhash64(row), F.lit(1 << ID_SLOT_BITS)) + 1


def _tokens_of(ids: DataFrame, docs: DataFrame, text: str, rule: Rule) -> DataFrame:
    """``(node, tokens)`` of some nodes, made again from their texts.

    A bit filter of fixed size leaves out nearly all other texts where they are
    read, so that no text is shuffled; the join then drops the rest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(_marked(ids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            wanted = batch.filter(pa.array(marked[batch.column("slot").to_numpy() - 1]))
            tokens = [np.unique(sets.shingles(sets.word_hashes(t.as_py() or ""), rule.size)).tobytes()
                      for t in wanted.column("text")]
            yield pa.RecordBatch.from_arrays([wanted.column("node"), pa.array(tokens, pa.binary())], names=["node", "tokens"])

    read = docs.select(F.col("_row").alias("node"), _slot(F.col("_row")).alias("slot"), F.col(text).alias("text"))
    return read.mapInArrow(run, "node bigint, tokens binary").join(ids, "node", "left_semi")


def _open_groups(candidates: DataFrame, members: DataFrame, docs: DataFrame, text: str, rule: Rule) -> DataFrame:
    """Links ``(u, v)`` between queries and the members of their groups.

    Large groups are opened block by block: a block holds one piece of the
    group's members and one part of its queries, both of a bounded number of
    tokens, and every member meets every query in one block.
    """
    used = members.join(candidates.select("grp").distinct(), "grp", "left_semi")
    ids = candidates.select(F.col("query").alias("node")).unionByName(used.select("node")).distinct()
    known = materialize(_tokens_of(materialize(ids), docs, text, rule))
    asking = candidates.withColumnRenamed("query", "node")
    sizes = known.select("node", (F.octet_length("tokens") / 8).alias("size"))
    held = used.join(sizes, "node").groupBy("grp").agg(F.sum("size").alias("held"))
    asked = asking.join(sizes, "node").groupBy("grp").agg(F.sum("size").alias("asked"))
    grid = materialize(held.join(asked, "grp").select(
        "grp", "held", "asked", F.ceil(F.col("held") / GROUP_TOKENS).cast("int").alias("pieces"),
        F.ceil(F.col("asked") / GROUP_TOKENS).cast("int").alias("parts")))
    total = grid.agg(F.coalesce(F.sum(F.col("held") * F.col("parts") + F.col("asked") * F.col("pieces")), F.lit(0.0))).first()[0]
    tasks = 1 + int(2 * total / TASK_TOKENS)

    def placed(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        """Rows in their own share of the group, once for each share of the other side."""
        dealt = rows.join(grid, "grp").select(
            "grp", "node", F.pmod(F.xxhash64("node"), F.col(own_count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other_count) - 1)).alias(other))
        return dealt.join(known, "node").select(
            F.pmod(F.xxhash64(*BLOCK), F.lit(tasks)).alias("task"),
            *[F.col(name).alias(name) for name in ("node", *BLOCK, "tokens")])  # new columns: both sides share their sources

    return (placed(used, "piece", "pieces", "part", "parts").groupBy("task")
            .cogroup(placed(asking, "part", "parts", "piece", "pieces").groupBy("task"))
            .applyInPandas(_compare(rule), "u bigint, v bigint"))


def _compare(rule: Rule):
    """Compares each query of a block with all its members at once."""

    def run(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int]] = []
        asked = dict(list(queries.groupby(BLOCK, sort=False)))
        for key, group in members.groupby(BLOCK, sort=False):
            if key not in asked:
                continue
            nodes = group["node"].to_numpy()
            held = [np.frombuffer(t, dtype=np.uint64) for t in group["tokens"]]
            sizes = np.array([len(t) for t in held])
            owner, tokens = np.repeat(np.arange(len(held)), sizes), np.concatenate(held)
            if len(held) > 1:
                order = np.argsort(tokens, kind="stable")
                owner, tokens = owner[order], tokens[order]
            for node, raw in zip(asked[key]["node"], asked[key]["tokens"], strict=True):
                query = np.frombuffer(raw, dtype=np.uint64)
                low, high = np.searchsorted(tokens, query), np.searchsorted(tokens, query, side="right")
                runs = high - low
                if np.count_nonzero(runs) * 100 < rule.percent * len(query):
                    continue  # too many tokens that no member has
                at = np.repeat(low - np.concatenate(([0], np.cumsum(runs)[:-1])), runs) + np.arange(runs.sum())
                common = np.bincount(owner[at], minlength=len(held))
                alike = 100 * common >= rule.percent * (sizes + len(query) - common)
                out += [(node, other) for other in nodes[alike] if other != node]
        return pd.DataFrame(out, columns=["u", "v"]).astype("int64")

    return run


def similar_texts(docs: DataFrame, rule: Rule = Rule(), text: str = "text") -> DataFrame:
    """``(_row, doc_id, n_shingles, component_row, component_id)`` of every document.

    ``docs`` must be a stored table with ``_row`` ids.  Texts belong to one
    component when a chain of links joins them; ``component_id`` is its smallest
    ``doc_id`` and ``component_row`` its smallest row.  A text without words, or a null text, has no
    shingles and is alone.  Words are parted by ASCII white space and compared with A-Z in lower case.
    """
    described = materialize(describe_sets(docs, text, rule))
    firsts = described.where("n > 0").groupBy("digest").agg(F.min("_row").alias("node"))
    rows = materialize(described.select("_row", "doc_id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest"))
                       .join(firsts, "digest", "left")
                       .select("_row", "doc_id", "n", F.coalesce("node", "_row").alias("node")))
    alone = rows.where("n > 0 and _row = node").select("node")
    nodes = described.drop("doc_id", "digest").withColumnRenamed("_row", "node").join(alone, "node", "left_semi")
    shared = materialize(_shared_tokens(nodes, rule))

    stars = shared.where((F.col("node") != F.col("near")) & rule.sizes_fit(F.col("n"), F.col("near_n"))).select(
        F.col("node").alias("query"), F.col("near").alias("grp")).groupBy("query", "grp").agg(F.count(F.lit(1)).alias("shares"))
    stars = materialize(stars)
    centers = stars.select("grp").distinct().select("grp", F.col("grp").alias("node"))
    near = materialize(_qualifying(stars.drop("shares"), nodes, centers, rule))
    first = materialize(_open_groups(near, centers, docs, text, rule))
    linked = connected_components(first)

    # Groups of the second pass: a component, and with it the unlinked sets that share several rare
    # tokens with one of its members.  Other sets are groups of their own.
    beside = (stars.where("shares > 1").join(linked.withColumnRenamed("id", "grp"), "grp", "left")
              .groupBy(F.col("query").alias("node"))
              .agg(F.max_by(F.coalesce("component", "grp"), F.struct("shares", "grp")).alias("beside")))
    grouped = (shared.join(linked.withColumnRenamed("id", "node"), "node", "left").join(beside, "node", "left")
               .select("token", "node", "n", "reach", F.coalesce("component", "node").alias("part"),
                       F.coalesce("component", "beside", "node").alias("own")))
    apart = grouped.groupBy("token").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b").select("token")
    lists = materialize(grouped.join(apart, "token", "left_semi"))
    held = lists.groupBy("token", F.col("own").alias("grp")).agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.max("reach").alias("far"),
        F.min("part").alias("first_part"), F.max("part").alias("last_part"))
    fits = ((100 * F.col("high") >= rule.percent * F.col("n")) & (100 * F.col("n") >= rule.percent * F.col("low"))
            & (F.col("reach") >= F.col("low")) & (F.col("far") >= F.col("n")))
    # Of two groups the lower one asks; inside a group, the sets outside its own component do.
    asks = (F.col("own") < F.col("grp")) | ((F.col("own") == F.col("grp")) & (F.col("part") != F.col("grp")))
    other = (F.col("first_part") != F.col("part")) | (F.col("last_part") != F.col("part"))
    across = lists.join(held, "token").where(asks & other & fits).select(F.col("node").alias("query"), "grp").distinct()
    members = linked.select(F.col("component").alias("grp"), F.col("id").alias("node")).unionByName(
        lists.select(F.col("own").alias("grp"), "node")).distinct()
    second = _open_groups(materialize(_qualifying(across, nodes, members, rule)), members, docs, text, rule)
    final = connected_components(first.unionByName(second))

    placed = materialize(rows.join(final.withColumnRenamed("id", "node"), "node", "left").select(
        "_row", "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_row")))
    smallest = placed.groupBy("component_row").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component_row")


def one_per_group(docs: DataFrame, rule: Rule = Rule(), text: str = "text") -> DataFrame:
    """The stored documents without near copies: of each component the first row stays."""
    numbered = with_row_id(docs)
    kept = similar_texts(numbered, rule, text).where(F.col("_row") == F.col("component_row")).select("_row")
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)
