"""What each filter of a chain removes, for every order of the filters.

Documents are reduced to failure masks and counted, so the audit of a part
needs at most one row per mask, however many documents the part has.  These
counts form a decision diagram: one level per filter, a passing and a failing
branch at each node, and the documents below it as its weight.  Swapping two
adjacent levels gives the diagram of the next order, and the branch that passes
every filter reads off what each step keeps and removes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halo.llm.columns import words_of

STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")
TALLIES = ("docs", "good", "toxic")


class Node(NamedTuple):
    """Documents split by one filter; absent branches, as below the last filter, hold none."""

    weight: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


EMPTY = Node((0,) * len(TALLIES))  # shared by all branches without documents


def _branches(node: Node) -> tuple[Node, Node]:
    return node.passed or EMPTY, node.failed or EMPTY


def _join(passed: Node, failed: Node) -> Node:
    if passed is failed is EMPTY:
        return EMPTY
    return Node(tuple(a + b for a, b in zip(passed.weight, failed.weight)), passed, failed)


def diagram(counts: Mapping[int, tuple[int, ...]], filters: int, mask: int = 0, level: int = 0) -> Node:
    """The diagram of masks in which bit ``i`` marks a failure of filter ``i``, filter 0 on top."""
    if level == filters:
        return Node(counts[mask]) if mask in counts else EMPTY
    return _join(diagram(counts, filters, mask, level + 1), diagram(counts, filters, mask | 1 << level, level + 1))


def swap_levels(node: Node, level: int) -> Node:
    """The same documents with the filters of ``level`` and ``level + 1`` in the other order."""
    passed, failed = _branches(node)
    if node is EMPTY:
        return node
    if level:
        return Node(node.weight, swap_levels(passed, level - 1), swap_levels(failed, level - 1))
    return Node(node.weight, *map(_join, _branches(passed), _branches(failed)))


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions whose swaps with their right neighbor lead through all orders of ``n`` things, each once."""
    if n < 2:
        return
    down = True
    inner = adjacent_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        at = next(inner, None)
        if at is None:
            return
        yield at + down  # the last thing now stands in front of the others, or behind them
        down = not down


def audit_steps(counts: Mapping[int, tuple[int, ...]], filters: str) -> list[tuple]:
    """A row per order and step, in the columns of ``STEPS`` after ``part``."""
    n = len(filters)
    fails = {f: sum(w[0] for mask, w in counts.items() if mask >> i & 1) for i, f in enumerate(filters)}
    alone = {f: counts.get(1 << i, (0,))[0] for i, f in enumerate(filters)}
    total = dict.fromkeys(filters, 0)
    order, root, steps = list(filters), diagram(counts, n), []
    swaps = adjacent_swaps(n)
    while True:
        node = root
        for step, name in enumerate(order, 1):
            node, out = _branches(node)
            removed, good, toxic = out.weight
            total[name] += removed
            steps.append(("".join(order), step, node.weight[0], removed, fails[name] - removed, alone[name], good, toxic, name))
        at = next(swaps, None)
        if at is None:
            return [(*row[:-1], total[row[-1]]) for row in steps]
        order[at], order[at + 1] = order[at + 1], order[at]
        root = swap_levels(root, at)


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Failure conditions on one text and its words: A short, B repetitive, C in capitals, D with symbols."""
    count = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": count < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * count,
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_masks(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask, digest)`` of ``docs(doc_id, part, text)``: bit ``i`` marks a failure of text filter ``i``."""
    text = F.col("text")
    fails = text_failures(text, F.col("words"))
    mask = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(fails.values())), F.lit(0))
    return docs.withColumn("words", words_of(text)).select(
        "doc_id", "part", mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))


def mask_counts(masks: DataFrame, copy_bit: int) -> DataFrame:
    """``(part, mask, docs, good, toxic)``: documents by part and by the set of filters they fail.

    ``masks`` has ``doc_id, part, mask, digest, good, toxic``.  ``copy_bit`` is set
    here, for a text that a smaller ``doc_id`` has anywhere in the table; of rows
    repeated whole, one counts as the original.  Copies are summed by part before they meet.
    """
    row = F.struct("doc_id", "good", "toxic")
    same = masks.groupBy("digest", "part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), F.min(row).alias("first"))
    first = F.row_number().over(Window.partitionBy("digest").orderBy("first", "part")) == 1
    one = {"docs": F.lit(1), "good": F.col("first.good"), "toxic": F.col("first.toxic")}
    split = same.withColumn("is_first", first).withColumns({
        f"first_{t}": F.when(F.col("is_first"), one[t]).otherwise(0).cast("bigint") for t in TALLIES})
    both = F.array(
        F.struct("mask", *[F.col(f"first_{t}").alias(t) for t in TALLIES]),
        F.struct(F.col("mask").bitwiseOR(F.lit(copy_bit)).alias("mask"), *[(F.col(t) - F.col(f"first_{t}")).alias(t) for t in TALLIES]))
    return split.select("part", F.inline(both)).groupBy("part", "mask").agg(*[F.sum(t).alias(t) for t in TALLIES])


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """Every order and step of every part; ``counts`` comes from :func:`mask_counts`.

    ``filters`` has one letter per filter, ascending.  The result has
    ``len(filters)`` factorial orders, so it suits chains of up to about seven filters.
    """
    def run(part: pd.DataFrame) -> pd.DataFrame:
        by_mask = {int(mask): tuple(int(x) for x in tallies)
                   for mask, *tallies in part[["mask", *TALLIES]].itertuples(index=False)}
        steps = pd.DataFrame(audit_steps(by_mask, filters), columns=[c.split()[0] for c in STEPS.split(", ")[1:]])
        steps.insert(0, "part", part["part"].iloc[0])
        return steps

    assert math.factorial(len(filters)) <= 5040, "too many filters to try every order"
    return counts.groupBy("part").applyInPandas(run, STEPS)


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit filters A to D of :func:`text_failures` and E, which removes later copies of a text.

    ``docs`` has ``doc_id, part, text`` without null texts or parts; ``labels``
    has ``doc_id, good, toxic`` with 0 or 1, one row per document at most.  A part
    gets a row for each of the 120 orders and five steps; an empty table gives none.
    """
    known = failure_masks(docs).join(labels, "doc_id", "left").fillna(0, ["good", "toxic"])
    return audit_orders(mask_counts(known, copy_bit=1 << 4), "ABCDE")
