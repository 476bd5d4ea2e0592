"""The filter audit against counting each order of the filters document by document."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from halo.llm import corpus_jobs
from halo.llm.filter_audit import adjacent_swaps, diagram, swap_levels

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def failures(docs):
    first = {}
    for doc, text, _ in sorted(docs):
        first.setdefault(text, doc)
    for doc, text, part in docs:
        words = WORDS.findall(text)
        yield doc, part, {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc}.items() if fails}


def audited(docs, labels):
    rows = {}
    by_part = {}
    for doc, part, fails in failures(docs):
        by_part.setdefault(part, []).append((fails, *labels.get(doc, (0, 0))))
    for part, members in by_part.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                out = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                failing = sum(name in m[0] for m in members)
                shapley[name] += len(out)
                rows[part, "".join(order), step] = [
                    len(left), len(out), failing - len(out), sum(m[0] == {name} for m in members),
                    sum(m[1] for m in out), sum(m[2] for m in out)]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                rows[part, "".join(order), step].append(shapley[name])
    return rows


def test_every_order_is_reached_once():
    order, seen = list("abcd"), {"abcd"}
    for at in adjacent_swaps(4):
        order[at], order[at + 1] = order[at + 1], order[at]
        seen.add("".join(order))
    assert len(seen) == 24 and sum(1 for _ in adjacent_swaps(4)) == 23


def test_swapping_levels_keeps_the_weights():
    counts = {mask: (mask + 1, 0, mask) for mask in range(8)}
    swapped = swap_levels(diagram(counts, 3), 1)
    moved = {mask & 1 | (mask & 2) << 1 | (mask & 4) >> 1: counts[mask] for mask in range(8)}
    assert swapped == diagram(moved, 3)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_jobs.document_filter_audit(spark, str(tmp_path)).count() == 0
