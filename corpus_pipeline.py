"""Prepares a document corpus for training: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halo.llm import bpe_transducer, host_quality, secret_scan, shingle_join, source_mix
from halo.llm.columns import with_row_id
from halo.llm.corpus_jobs import read_vocabulary
from halo.session import fresh_path
from halo.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules and their host's verdict keep."""
    numbered = with_row_id(docs)
    kept = host_quality.judge_documents(numbered, "_row").where("kept").select("_row")
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.one_per_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated, cut or left out so that sources meet their target weights, interleaved by source."""
    mixed = source_mix.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe_transducer.encode_texts(docs.select("doc_id", "source", "text"), read_vocabulary())
    return encoded.select("doc_id", "source", "encoded.n_tokens", "encoded.ids")


STAGES = [
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply the stages to the ``documents`` table; each result is written to the session's work folder."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
