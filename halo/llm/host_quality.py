"""Quality rules for documents, judged together with the host they come from.

Every document is measured by rules on its own text.  Rule failures are then
counted by host, and each host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to them, so that a host with few documents is not
judged by chance.  The verdict goes back to the host's documents: a poor host's
documents must pass stricter limits, a clean host's single odd document is kept.
Everything is column expressions; no text leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halo.llm.columns import SPACES, let, words_of
from halo.operators.ordering import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Limits:
    """A document fails when a measure passes its limit."""

    min_words: int = 20
    max_repeat_share: float = 0.30
    max_symbols_per_word: float = 0.20
    max_dup_lines_per_word: float = 0.05
    max_word_chars: float = 14.0
    poor_host_rate: float = 0.5
    clean_host_rate: float = 0.02
    strict_factor: float = 0.5


def repeated_window_words(words: Column) -> Column:
    """Words inside windows of eight words that occur more than once in the text.

    Windows are compared by a 64-bit hash, made by joining hashes of 1, 2 and
    4 words.  Only texts with a repeated window sort their windows.
    """
    def joined(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeats(ordered: Column) -> Column:
        at = F.transform(ordered, lambda w, i: F.when(
            (F.get(ordered, i + 1)["h"] == w["h"]) | ((i > 0) & (F.get(ordered, i - 1)["h"] == w["h"])), w["i"]))
        return let(F.sort_array(F.filter(at, lambda i: i.isNotNull())), covered)

    def counted(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(ordered, repeats))

    def windows(ones: Column) -> Column:
        eights = let(joined(ones, 1), lambda twos: let(joined(twos, 2), lambda fours: joined(fours, 4)))
        return let(F.slice(eights, F.lit(1), F.size(ones) - (WINDOW - 1)), counted)

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, let(hashed, windows)).otherwise(F.lit(0))


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every whole text as ``bigint``; a null text has none of anything."""
    value = F.coalesce(F.col(text), F.lit(""))
    both = let(words_of(value), lambda words: F.struct(
        F.size(words).alias("n"), repeated_window_words(words).alias("repeats")))
    measured = df.withColumn("_words", both)
    return measured.withColumns({
        "n_words": F.col("_words.n").cast("bigint"),
        "word_chars": F.length(F.translate(value, SPACES, "")).cast("bigint"),
        "n_symbols": (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": duplicate_lines(value).cast("bigint"),
        "n_repeat_words": F.col("_words.repeats").cast("bigint"),
    }).drop("_words")


def _failures(limits: Limits, factor: float) -> Column:
    """True where a document fails a rule with its limit scaled by ``factor``."""
    words = F.col("n_words")
    return ((F.col("n_symbols") > limits.max_symbols_per_word * factor * words)
            | (F.col("n_dup_lines") > limits.max_dup_lines_per_word * factor * words)
            | (F.col("word_chars") > limits.max_word_chars * words))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the hosts' failure rates, by the method of moments.

    Hosts weigh by their documents.  The spread expected from chance alone is
    taken off first; without any more spread the prior is as strong as the mean host.
    """
    rate = F.col("failed") / F.col("docs")
    m = hosts.agg(
        F.sum("failed").alias("failed"), F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("docs") * rate * rate).alias("squares")).first()
    if not m["docs"]:
        return 1.0, 1.0
    mean = (m["failed"] + 1) / (m["docs"] + 2)
    per_host = m["docs"] / m["hosts"]
    chance = mean * (1 - mean)
    spread = max(0.0, m["squares"] / m["docs"] - (m["failed"] / m["docs"]) ** 2 - chance / per_host)
    strength = chance / spread - 1 if spread * (per_host + 1) > chance else per_host
    strength = max(strength, 1.0)
    return mean * strength, (1 - mean) * strength


def judge(measured: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """Add ``base_failed``, ``host_rate`` and ``kept`` to measured documents.

    ``measured`` is read twice and should be stored.  Documents without a host
    form one host.  Few words or many repeated ones always reject a document.
    """
    base = ((F.col("n_words") < limits.min_words)
            | (100 * F.col("n_repeat_words") > round(100 * limits.max_repeat_share) * F.col("n_words")))
    docs = measured.withColumns({"base_failed": base, "_failed": base | _failures(limits, 1.0)})
    hosts = docs.groupBy(F.col(host).alias("_host")).agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("_failed").alias("failed"))
    alpha, beta = beta_prior(hosts)
    rates = hosts.select("_host", ((F.col("failed") + alpha) / (F.col("docs") + alpha + beta)).alias("host_rate"))
    passed = (F.when(F.col("host_rate") > limits.poor_host_rate, ~_failures(limits, limits.strict_factor))
              .when(F.col("host_rate") < limits.clean_host_rate, F.lit(True))
              .otherwise(~F.col("_failed")))
    return (docs.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left")
            .withColumn("kept", ~F.col("base_failed") & passed).drop("_host", "_failed"))


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source",
                    limits: Limits = Limits()) -> DataFrame:
    """``(id, host, measures..., base_failed, host_rate, kept)`` of every document row.

    Texts are read once; their measures are checkpointed before hosts are judged.
    """
    narrow = measure(docs.select(id_column, host, text), text).drop(text)
    return judge(materialize(narrow), host, limits)
