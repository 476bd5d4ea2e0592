"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one that also
holds the wording of toxic text.  Each window of a few words is compressed with
both: a window that the toxic one shortens more holds such wording.  How often
and how strongly a document's windows do so gives its score, with thresholds
calibrated on labelled documents that trained neither dictionary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_WORDS = 3
LEVEL = 9
DICTIONARY_BYTES = 8192
# Ends both dictionaries and starts every window.  Without a sure match zstandard would store
# short windows as they are, and the dictionaries would not differ.
ANCHOR = b"<window of a few words of a text>"
GRAM = 6
GRAM_SLOTS_BITS = 22
SIGNIFICANCE = 14.0  # log likelihood ratio of a passage's spread over both labels; about one in a million by chance
MIN_ODDS = 4.0
GAINS = (2, 3, 4, 5, 6, 8)  # bytes saved in a window, from which it counts


def _lowered(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def _spaced(text: str) -> bytes:
    """Lower-case words, each between single spaces."""
    return b" %b " % b" ".join(_lowered(text).split())


def _gram_slots(data: bytes) -> np.ndarray:
    """A hash slot for each run of ``GRAM`` bytes."""
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint64)
    count = max(0, len(codes) - GRAM + 1)
    slots = np.zeros(count, dtype=np.uint64)
    for i in range(GRAM):
        slots = (slots ^ codes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        slots ^= slots >> np.uint64(29)
    return (slots >> np.uint64(64 - GRAM_SLOTS_BITS)).astype(np.int64)


def telling_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words with a run of bytes that is spread over toxic texts and rare in ordinary ones, the commonest last.

    Whole words make longer matches, which set a telling stem apart from the
    syllables that ordinary words share with it.
    """
    holders = []
    for texts in (ordinary, toxic):
        seen = np.zeros(1 << GRAM_SLOTS_BITS, dtype=np.int32)
        for data in texts:
            seen[np.unique(_gram_slots(data))] += 1
        holders.append(seen)
    plain, marked = holders
    share, expected = (marked + 0.5) / (marked + plain + 1), len(toxic) / (len(toxic) + len(ordinary))
    evidence = marked * np.log(share / expected) + plain * np.log((1 - share) / (1 - expected))
    odds = (marked + 0.5) / (plain + 0.5) * (len(ordinary) + 1) / (len(toxic) + 1)
    telling = (odds > MIN_ODDS) & (evidence > SIGNIFICANCE)
    found: Counter[bytes] = Counter()
    for data in toxic:
        before = np.concatenate([[0], np.cumsum(telling[_gram_slots(data)])])
        spaces = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == ord(" "))
        start, end = spaces[:-1], np.maximum(spaces[:-1], spaces[1:] + 2 - GRAM)
        holds = before[np.minimum(end, len(before) - 1)] > before[np.minimum(start, len(before) - 1)]
        found.update({data[a:b + 1] for a, b in zip(start[holds], spaces[1:][holds], strict=True)})
    return [word for _, word in sorted((n, word) for word, n in found.items() if n > 1)]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Content of a dictionary trained by zstandard; the samples themselves if they are too few to select from."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionary contents for toxic and for ordinary text.

    Toxic text is mostly ordinary words, so its dictionary holds those as well
    and differs by the passages typical of toxic texts.
    """
    plain, marked = [_spaced(t) for t in ordinary], [_spaced(t) for t in toxic]
    common = _dictionary([data[i:i + 200] for data in plain for i in range(0, len(data), 200)], DICTIONARY_BYTES) or b" " * 8
    special = b"".join(telling_words(marked, plain))
    return common + special + ANCHOR, common + ANCHOR


@dataclass
class Model:
    """Dictionaries, the window threshold and the weights of a document's features."""

    toxic: bytes = b" " * 8
    ordinary: bytes = b" " * 8
    weights: np.ndarray = field(default_factory=lambda: np.array([-4.0] + [0.0] * (2 * len(GAINS))))

    def gains(self) -> Callable[[str], np.ndarray]:
        """A function giving, for each window of a text, the bytes the toxic dictionary saves."""
        import zstandard

        def compressor(content: bytes) -> Callable[[bytes], bytes]:
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False)
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(dict_data=known, compression_params=settings).compress

        by_toxic, by_ordinary = compressor(self.toxic), compressor(self.ordinary)

        def gains(text: str) -> np.ndarray:
            words = _lowered(text).split()
            windows = [b"%b %b " % (ANCHOR, b" ".join(words[i:i + WINDOW_WORDS])) for i in range(0, len(words), WINDOW_WORDS)]
            return np.array([len(by_ordinary(w)) - len(by_toxic(w)) for w in windows] or [0])

        return gains

    def features(self, gains: np.ndarray) -> np.ndarray:
        """A constant, then the number and the share of windows at each gain."""
        over = np.array([(gains >= least).sum() for least in GAINS])
        return np.array([1.0, *np.log1p(over), *np.sqrt(over / len(gains))])

    def score(self, gains: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(gains) @ self.weights, -30, 30))))


def _fit_weights(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton steps."""
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [0.05] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ w)
    return w


def train(texts: list[str], toxic: list[int], weight: list[float]) -> Model:
    """Fit on labelled texts: even places of each label train the dictionaries, odd ones the thresholds.

    ``weight`` is how many labelled documents a text stands for.  With fewer than
    two texts of either label the model gives every text the same low score.
    """
    y = np.array(toxic, dtype=int)
    places = {label: np.flatnonzero(y == label) for label in (1, 0)}
    if min(map(len, places.values())) < 2:
        return Model()
    model = Model(*train_dictionaries(*([texts[i] for i in places[label][::2]] for label in (1, 0))))
    measure = model.gains()
    odd = np.concatenate([places[label][1::2] for label in (1, 0)])
    model.weights = _fit_weights(np.stack([model.features(measure(texts[i])) for i in odd]), y[odd], np.array(weight)[odd])
    return model


def fit(docs: DataFrame, labels: DataFrame, max_per_label: int = 3000) -> Model:
    """Fit on documents ``(doc_id, text)`` with labels ``(doc_id, toxic)``.

    At most ``max_per_label`` ids of each label are used, chosen by a hash of the
    id from the labels alone, so the sample and the model have the same size for
    any input and texts outside the sample never leave their scan.  Repeated
    labels count once, an id with both labels as toxic; of documents that share an
    id one text is used.  Null ids, texts and labels take no part.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [(r["doc_id"], label) for label in (0, 1) for r in known.where(F.col("toxic") == label)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_label).collect()]
    sample = docs.sparkSession.createDataFrame(
        chosen, T.StructType([T.StructField("doc_id", labels.schema["doc_id"].dataType), T.StructField("toxic", T.IntegerType())]))
    rows = (docs.where(F.col("text").isNotNull()).join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect())
    rows.sort(key=lambda r: (r["toxic"], r["doc_id"]))
    taken = Counter(r["toxic"] for r in rows)
    return train([r["text"] for r in rows], [r["toxic"] for r in rows], [totals[r["toxic"]] / taken[r["toxic"]] for r in rows])


def score_column(model: Model, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts score as texts without a toxic window."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        gains = model.gains()
        return pd.Series([model.score(gains(t or "")) for t in texts], dtype="float64")

    return run(text)
