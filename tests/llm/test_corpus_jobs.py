"""Every corpus job against a brute-force version in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from halo.llm import corpus_jobs
from tests.conftest import sf

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(frame):
    rows = frame.collect()
    found = {r["doc_id"]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def quality(text):
    words = WORDS.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_embedding_neighbors(spark):
    base = sf("sf0.001")
    vectors = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]]
               for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()}
    want = set()
    for query in (v for v in vectors if v % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v, strict=True)), i)
                        for i, v in vectors.items() if i != query)
        want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in corpus_jobs.embedding_neighbors(spark, base).collect()} == want


def test_toxicity_finds_held_out_labels(spark):
    base = sf("sf0.1")
    scored = corpus_jobs.document_toxicity(spark, base)
    rows = scored.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == label] for label in (1, 0))
    above = sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean) / len(toxic) / len(clean)
    assert above > 0.85
    assert all(r["predicted"] == (r["score"] >= 0.5) for r in rows)
