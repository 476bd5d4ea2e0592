"""Data-quality reports and small decoders over the raw tables.

Every report is an aggregate over the whole table, so each rule costs one
partially aggregated pass and the report has one row per rule, present even
when its count is 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halo.functions.attributes import decode_flags
from halo.sources.tables import read_table

LINK_RULES = ["null_dst", "self_loop", "repeated_row", "repeated_pair", "reversed_pair", "dangling_endpoint"]
FLAG_RULES = ["null_flags", "wrong_width", "null_element", "bad_value", "repeated_row", "repeated_account"]


def _report(spark: SparkSession, rules: list[str], parts: list[DataFrame]) -> DataFrame:
    """One row per rule: the counted parts, with 0 for rules that have no row."""
    names = spark.createDataFrame([(r,) for r in rules], "rule string")
    counted = reduce(DataFrame.unionByName, parts)
    return (names.join(counted, "rule", "left")
            .select("rule", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def _count(df: DataFrame, rule: str, value=None) -> DataFrame:
    v = F.count(F.lit(1)) if value is None else F.coalesce(value, F.lit(0))
    return df.agg(v.cast("bigint").alias("row_count")).select(F.lit(rule).alias("rule"), "row_count")


def link_table_audit(spark: SparkSession, base: str) -> DataFrame:
    """How dirty the link table is, one row per rule."""
    links = read_table(spark, base, "links").select("src", "dst", "label", "seen_at")
    ids = read_table(spark, base, "accounts").select(F.col("account_id").alias("_id"))
    has_dst = links.where(F.col("dst").isNotNull())
    repeated_row = links.groupBy("src", "dst", "label", "seen_at").count()
    repeated_pair = has_dst.groupBy("src", "dst").count()
    pairs = (has_dst.where(F.col("src") != F.col("dst"))
             .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .agg(F.max((F.col("src") < F.col("dst")).cast("int")).alias("fwd"),
                  F.min((F.col("src") < F.col("dst")).cast("int")).alias("bwd")))
    src_ok = ids.withColumnRenamed("_id", "src").withColumn("_s", F.lit(1))
    dst_ok = ids.withColumnRenamed("_id", "dst").withColumn("_d", F.lit(1))
    # Pair counts (shared with the repeated-pair rule) are joined instead of
    # raw rows, so repeats do not travel through the two joins.
    dangling = (repeated_pair.join(src_ok, "src", "left").join(dst_ok, "dst", "left")
                .where(F.col("_s").isNull() | F.col("_d").isNull()))
    parts = [
        _count(links.where(F.col("dst").isNull()), "null_dst"),
        _count(links.where(F.col("src") == F.col("dst")), "self_loop"),
        _count(repeated_row, "repeated_row", F.sum(F.col("count") - 1)),
        _count(repeated_pair, "repeated_pair", F.sum(F.col("count") - 1)),
        _count(pairs.where((F.col("fwd") == 1) & (F.col("bwd") == 0)), "reversed_pair"),
        _count(dangling, "dangling_endpoint", F.sum("count")),
    ]
    return _report(spark, LINK_RULES, parts)


LINK_AUDIT_SQL = """
WITH r AS (
  SELECT 'null_dst' AS rule, count(*) AS n FROM links WHERE dst IS NULL
  UNION ALL SELECT 'self_loop', count(*) FROM links WHERE src = dst
  UNION ALL SELECT 'repeated_row', coalesce(sum(c - 1), 0) FROM (
    SELECT count(*) AS c FROM links GROUP BY src, dst, label, seen_at)
  UNION ALL SELECT 'repeated_pair', coalesce(sum(c - 1), 0) FROM (
    SELECT count(*) AS c FROM links WHERE dst IS NOT NULL GROUP BY src, dst)
  UNION ALL SELECT 'reversed_pair', count(*) FROM (
    SELECT DISTINCT a.src, a.dst FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src
    WHERE a.src < a.dst)
  UNION ALL SELECT 'dangling_endpoint', count(*) FROM links
    WHERE dst IS NOT NULL AND (src NOT IN (SELECT account_id FROM accounts)
                               OR dst NOT IN (SELECT account_id FROM accounts)))
SELECT rule, n::BIGINT AS row_count FROM r"""


def dangling_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Ids used by links that have no account row, with their row counts.

    Occurrences are counted first (partially aggregated), so the anti-join
    against the accounts sees one row per id instead of one per link.
    """
    links = read_table(spark, base, "links").select("src", "dst").where(F.col("dst").isNotNull())
    ids = read_table(spark, base, "accounts").select(F.col("account_id").alias("vertex_id"))
    uses = links.select(F.inline(F.array(
        F.struct(F.col("src").alias("vertex_id"), F.lit(1).alias("s"), F.lit(0).alias("d")),
        F.struct(F.col("dst").alias("vertex_id"), F.lit(0).alias("s"), F.lit(1).alias("d")))))
    per = uses.groupBy("vertex_id").agg(F.sum("s").cast("bigint").alias("as_src"),
                                        F.sum("d").cast("bigint").alias("as_dst"))
    return per.join(ids, "vertex_id", "left_anti")


DANGLING_SQL = """
WITH u AS (SELECT src AS vertex_id, 1 AS s, 0 AS d FROM links WHERE dst IS NOT NULL
           UNION ALL SELECT dst, 0, 1 FROM links WHERE dst IS NOT NULL)
SELECT vertex_id, sum(s)::BIGINT AS as_src, sum(d)::BIGINT AS as_dst FROM u
WHERE vertex_id NOT IN (SELECT account_id FROM accounts) GROUP BY vertex_id"""


def account_flags_validation(spark: SparkSession, base: str) -> DataFrame:
    """Survey rows breaking the feature-vector rules, counted by rule."""
    flags = read_table(spark, base, "account_flags").select("account_id", "surveyed_at", "flags")
    width = read_table(spark, base, "flag_names").agg(F.count(F.lit(1))).scalar()
    f = flags.withColumn("_w", width)
    present = F.col("flags").isNotNull()
    parts = [
        _count(f.where(~present), "null_flags"),
        _count(f.where(present & (F.size("flags") != F.col("_w"))), "wrong_width"),
        _count(f.where(F.exists("flags", lambda x: x.isNull())), "null_element"),
        _count(f.where(F.exists("flags", lambda x: x.isNotNull() & ~x.isin(0, 1))), "bad_value"),
        _count(flags.groupBy("account_id", "surveyed_at", "flags").count(), "repeated_row",
               F.sum(F.col("count") - 1)),
        _count(flags.groupBy("account_id").agg(F.count_distinct("surveyed_at").alias("n"))
               .where(F.col("n") > 1), "repeated_account"),
    ]
    return _report(spark, FLAG_RULES, parts)


FLAG_VALIDATION_SQL = """
WITH w AS (SELECT count(*) AS w FROM flag_names),
r AS (
  SELECT 'null_flags' AS rule, count(*) AS n FROM account_flags WHERE flags IS NULL
  UNION ALL SELECT 'wrong_width', count(*) FROM account_flags, w WHERE flags IS NOT NULL AND len(flags) <> w.w
  UNION ALL SELECT 'null_element', count(*) FROM account_flags
    WHERE len(list_filter(flags, lambda x: x IS NULL)) > 0
  UNION ALL SELECT 'bad_value', count(*) FROM account_flags
    WHERE len(list_filter(flags, lambda x: x IS NOT NULL AND x NOT IN (0, 1))) > 0
  UNION ALL SELECT 'repeated_row', coalesce(sum(c - 1), 0) FROM (
    SELECT count(*) AS c FROM account_flags GROUP BY account_id, surveyed_at, flags)
  UNION ALL SELECT 'repeated_account', count(*) FROM (
    SELECT account_id FROM account_flags GROUP BY account_id HAVING count(DISTINCT surveyed_at) > 1))
SELECT rule, n::BIGINT AS row_count FROM r"""


def decode_account_flags(spark: SparkSession, base: str) -> DataFrame:
    """Each well-formed survey row as its set of attribute names.

    The dictionary is one value, the names in index order, computed once as
    a scalar subquery; its size is fixed by the survey's design.
    """
    flags = read_table(spark, base, "account_flags").select("account_id", "surveyed_at", "flags")
    names = read_table(spark, base, "flag_names").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("flag_idx", "name"))), lambda s: s["name"])).scalar()
    return (flags.withColumn("_names", names)
            .where(F.col("flags").isNotNull() & (F.size("flags") == F.size("_names")))
            .select("account_id", "surveyed_at", decode_flags(F.col("_names"), F.col("flags")).alias("attrs")))


DECODED_FLAGS_SQL = """
WITH d AS (SELECT list(name ORDER BY flag_idx) AS names, count(*) AS w FROM flag_names)
SELECT account_id, surveyed_at,
       list_sort(list_distinct(list_filter(names, lambda n, i: coalesce(flags[i] = 1, false)))) AS attrs
FROM account_flags, d WHERE flags IS NOT NULL AND len(flags) = d.w"""


def link_triplets(spark: SparkSession, base: str) -> DataFrame:
    """Every link rendered as source name, relation label and target name."""
    links = read_table(spark, base, "links").select("src", "dst", "label").where(F.col("dst").isNotNull())
    names = read_table(spark, base, "accounts").select("account_id", "name")
    s = names.select(F.col("account_id").alias("src"), F.col("name").alias("src_name"))
    d = names.select(F.col("account_id").alias("dst"), F.col("name").alias("dst_name"))
    return (links.join(s, "src", "left").join(d, "dst", "left")
            .select("src", "dst", "label", "src_name", "dst_name",
                    F.concat("src_name", F.lit("--"), "label", F.lit("-->"), "dst_name").alias("triplet")))


TRIPLETS_SQL = """
SELECT l.src, l.dst, l.label, s.name AS src_name, d.name AS dst_name,
       s.name || '--' || l.label || '-->' || d.name AS triplet
FROM links l LEFT JOIN accounts s ON s.account_id = l.src LEFT JOIN accounts d ON d.account_id = l.dst
WHERE l.dst IS NOT NULL"""
