"""The written mix of sources: its order and its exact amounts."""

from __future__ import annotations

from collections import Counter

import pytest

from halo.llm import source_mix

# Invented sources: many short documents, and one very long document.
SHORT, LONG = 300, 60_000


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('mix')}/documents.parquet"
    rows = [(i, source, " ".join(f"{source}{i}\n w{j}" for j in range(100)))
            for i, source in enumerate(["a"] * SHORT + ["b"] * SHORT)]
    rows.append((2 * SHORT, "c", "  ".join(f"c{j}" for j in range(LONG)) + " "))
    spark.createDataFrame(rows, "doc_id bigint, source string, text string").write.parquet(path)
    return spark.read.parquet(path)


def test_mix_meets_targets_and_is_interleaved(docs):
    targets = {r["source"]: int(r["target"]) for r in source_mix.words_taken(docs).select("source", "target").distinct().collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    mixed = source_mix.mixed_documents(docs).collect()
    words = Counter()
    for row in mixed:
        words[row["source"]] += len(row["text"].split())
        assert texts[row["doc_id"]].startswith(row["text"])
    assert words == targets
    assert 0 < targets["c"] < LONG
    assert sum(texts[r["doc_id"]] != r["text"] for r in mixed) <= 3

    short = [r["source"] for r in mixed if r["source"] != "c"]
    share = targets["a"] / (targets["a"] + targets["b"])
    for start in range(0, len(short) - 100, 100):
        assert abs(short[start:start + 100].count("a") / 100 - share) < 0.15
