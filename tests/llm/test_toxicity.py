"""Toxicity model: what it learns, and odd rows."""

import random

import pytest

from halo.llm import toxicity

# Made-up wording: harmless stand-ins for insults.
MARKS = ("grumblewort", "snorfle")


def made_up_texts(count, seed):
    rng = random.Random(seed)
    syllables = ["ta", "lo", "min", "ser", "u", "den", "ka", "ri"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(300)]
    for i in range(count):
        text = rng.choices(words, k=60)
        if i % 4 == 0:
            for at in rng.sample(range(60), 4):
                text[at] = rng.choice(MARKS)
        yield i, " ".join(text), int(i % 4 == 0)


def test_finds_marked_texts_it_never_saw(spark):
    rows = list(made_up_texts(600, 1))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400], "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels)
    gains = model.gains()
    right = [(model.score(gains(t)) >= 0.5) == bool(y) for i, t, y in rows if i >= 400]
    assert sum(right) >= 0.97 * len(right)


def test_sample_is_bounded_and_repeats(spark, monkeypatch):
    rows = list(made_up_texts(200, 2))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int")
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda *sample: seen.append(sample))
    toxicity.fit(docs, labels, max_per_label=20)
    toxicity.fit(docs.repartition(7), labels.union(labels).repartition(5), max_per_label=20)
    assert seen[0] == seen[1]
    assert seen[0][1] == [0] * 20 + [1] * 20
    assert set(seen[0][2]) == {150 / 20, 50 / 20}


@pytest.mark.parametrize("labelled", [[], [(1, 1)], [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (9, 0)]])
def test_odd_rows(spark, labelled):
    rows = [(1, "a b"), (1, "a b"), (2, ""), (3, None), (None, "c"), (4, "word " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labelled, "doc_id bigint, toxic int"))
    scored = docs.withColumn("score", toxicity.score_column(model, docs["text"])).collect()
    assert len(scored) == len(rows)
    assert all(0 <= r["score"] < 0.5 for r in scored)
