"""Fingerprints and their groups against plain Python."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from halo.llm.fingerprints import close_links, fingerprint, similar_by_fingerprint


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """Smallest reachable id by comparing all pairs; ``prints`` maps ids to fingerprints."""
    found = {i: i for i in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= radius]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != found[b]
            found[a] = found[b] = low
    return found


def test_long_text_is_read_whole():
    words = [f"w{i}" for i in range(70_000)]
    text = " ".join(words)
    assert fingerprint(text.encode()) & (1 << 64) - 1 == slow_fingerprint(text)


@pytest.mark.parametrize("radius", [2, 4])
@pytest.mark.parametrize("limit", [1 << 22, 3000])
def test_links_join_exactly_the_close_fingerprints(spark, radius, limit):
    """Chains and clusters around a few values; a low limit makes crowded ranges split."""
    pick = random.Random(radius)
    values = []
    for _ in range(6):
        value = pick.getrandbits(64)
        for _ in range(12):
            values.append(value)
            for bit in pick.sample(range(64), pick.randint(1, radius + 1)):
                value ^= 1 << bit
    prints = dict(enumerate(dict.fromkeys(values)))
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()]
    links = close_links(spark.createDataFrame(rows, "id bigint, fp bigint"), radius, limit).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= radius for a, b in links)
    found = {i: i for i in prints}
    for _ in prints:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    assert found == components(prints, radius)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(5, "a b"), (5, "a b"), (None, "A  b"), (None, "alone here"), (3, None), (2, " \t")], "doc_id bigint, text string")
    got = sorted(map(tuple, similar_by_fingerprint(docs).collect()), key=repr)
    ab, alone = (f"{slow_fingerprint(t):016x}" for t in ("a b", "alone here"))
    zero = "0" * 16
    assert got == sorted([(5, ab, 5), (5, ab, 5), (None, ab, 5), (None, alone, None), (3, zero, 2), (2, zero, 2)], key=repr)
    assert similar_by_fingerprint(docs.limit(0)).count() == 0
