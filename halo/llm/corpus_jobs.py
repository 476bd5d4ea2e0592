"""The corpus operators applied to whole tables.

Every job takes ``(spark, base)``, with ``base`` the folder of the tables, and
returns its result in long, flat columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halo.llm import (bpe_transducer, filter_audit, fingerprints, hard_negatives, host_quality, personal_data,
                      secret_scan, shards, shingle_join, source_mix, toxicity, vector_search)
from halo.llm.columns import with_row_id, words_of
from halo.llm.spans import count_of, written
from halo.session import fresh_path
from halo.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out fifth of the labels."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, base, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    scored = docs.withColumn("score", toxicity.score_column(model, F.col("text")))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """The five best inner-product matches of every fiftieth vector: ``(query_id, rank, vec_id, score)``."""
    vectors = vector_search.quantize(read_table(spark, base, "embeddings"), "vec_id", "embedding")
    return vector_search.top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 percent or more."""
    docs = with_row_id(read_table(spark, base, "documents"))
    return shingle_join.similar_texts(docs, shingle_join.Rule(size=3, percent=90)).select(
        "doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return host_quality.judge_documents(read_table(spark, base, "documents")).select(
        "doc_id", *host_quality.MEASURES, "base_failed", "kept", "host_rate")


def mixed_words(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return source_mix.words_taken(read_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes, read from the written shards."""
    written_shards = shards.write_shards(read_table(spark, base, "documents"), fresh_path(spark, "document-shards"), 40)
    text = F.coalesce("text", F.lit(""))
    return written_shards.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = personal_data.scan_personal_data(read_table(spark, base, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    return found.select(
        "doc_id", *[count_of(spans, kind).alias(f"n_{kind}") for kind in personal_data.PATTERN_KINDS],
        F.sha2(written(spans, personal_data.PATTERN_KINDS), 256).alias("base_sha256"), written(spans).alias("spans"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secret_scan.scan_secrets(read_table(spark, base, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    return found.select(
        "doc_id", *[count_of(spans, kind).alias(f"n_{kind}") for kind in secret_scan.PATTERN_KINDS],
        F.sha2(written(spans, secret_scan.PATTERN_KINDS), 256).alias("base_sha256"), written(spans).alias("spans"))


def read_vocabulary(folder: str | None = None) -> bytes:
    """A rank file's content; ``folder`` defaults to the environment variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of their decoding."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return bpe_transducer.round_trip_digests(docs, read_vocabulary()).select("doc_id", "digests.*")


def embedding_hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector is relabelled, as a noisy labeller would."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.labelled_vectors(read_table(spark, base, "embeddings"), "vec_id", "embedding", label)
    return hard_negatives.mine_hard_negatives(vectors, vectors.where(F.col("id") % 100 == 0))


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """What each of five text filters removes from every source, in all 120 orders of the filters."""
    labels = read_table(spark, base, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    docs = read_table(spark, base, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    return filter_audit.audit_documents(docs, labels)


def fingerprint_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits, directly or in steps."""
    return fingerprints.similar_by_fingerprint(read_table(spark, base, "documents"), radius=4)
