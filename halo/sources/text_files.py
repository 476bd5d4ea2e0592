"""Strict readers of single whitespace-separated text files.

These read one file the way a loader of trusted input does: a line that
breaks the format fails the job with a message naming it, instead of being
skipped.  To list every bad line without failing, read the folder with
:func:`halo.sources.ego_files.read_ego_folder` and run
:func:`halo.sources.ego_files.validate_ego_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halo.functions.attributes import decode_flags
from halo.functions.tokens import all_integers, to_long, tokens


def read_edge_list(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """``(src, dst)`` from lines of two integers; repeats and self-loops are kept.

    With ``strict``, a line that is not exactly two integers (a blank line, a
    leading space, a word, one or three tokens) fails the job; otherwise such
    lines are dropped.
    """
    t = spark.read.text(path).select(F.col("value").alias("line"), tokens(F.col("value")).alias("_t"))
    ok = (F.size("_t") == 2) & all_integers(F.col("_t"))
    t = t.where(_required(ok, "an edge line") if strict else ok)
    return t.select(to_long(F.col("_t")[0]).alias("src"), to_long(F.col("_t")[1]).alias("dst"))


def _required(ok: Column, what: str) -> Column:
    """True where ``ok`` holds; any other line fails the job and is named."""
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit(f"not {what}: '"), F.col("line"), F.lit("'"))))


def _whole_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a small file, numbered from 0."""
    text = F.regexp_replace("value", r"\r?\n$", "")
    return (spark.read.text(path, wholetext=True).where(F.length("value") > 0)
            .select(F.posexplode(F.split(text, r"\r?\n")).alias("line_no", "line")))


def read_feature_names(spark: SparkSession, path: str) -> DataFrame:
    """``(feature_idx, name)`` from lines ``<index> <name>``; an index that isn't its line's place fails the job."""
    rows = _whole_lines(spark, path)
    numbered = F.substring_index("line", " ", 1) == F.col("line_no").cast("string")
    return rows.where(_required(numbered, "the next feature name")).select(
        F.col("line_no").alias("feature_idx"), F.regexp_extract("line", r"^[^ ]* ([\s\S]*)$", 1).alias("name"))


def _decoded(rows: DataFrame, names: DataFrame, ids: int, what: str) -> DataFrame:
    """Lines of ``ids`` leading numbers and a flag per name, with ``_t`` and the ``attrs`` whose flag is 1."""
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("feature_idx", "name"))), lambda n: n["name"])
    t = rows.withColumns({"_t": tokens(F.col("line")), "_names": names.agg(in_order).scalar()})
    ok = (F.size("_t") == F.size("_names") + ids) & all_integers(F.col("_t"))
    flags = F.transform(F.slice("_t", ids + 1, F.size("_names")), to_long)
    return t.where(_required(ok, what)).withColumn("attrs", decode_flags(F.col("_names"), flags))


def read_node_features(spark: SparkSession, path: str, names: DataFrame) -> DataFrame:
    """``(vertex_id, attrs)`` from lines ``<id> <flag> ...``; ``names`` comes from :func:`read_feature_names`.

    A line without exactly one flag per name, or with anything but integers, fails the job.
    """
    rows = _decoded(spark.read.text(path).withColumnRenamed("value", "line"), names, 1, "a vertex and its flags")
    return rows.select(to_long(F.col("_t")[0]).alias("vertex_id"), "attrs")


def read_ego_features(spark: SparkSession, path: str, names: DataFrame) -> DataFrame:
    """``attrs`` of the ego from its one line of flags; a wrong width or a second line fails the job."""
    rows = _decoded(_whole_lines(spark, path), names, 0, "a line of flags")
    return rows.where(_required(F.col("line_no") == 0, "the only line")).select("attrs")
