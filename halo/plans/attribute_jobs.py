"""What the links of the account graph say about the accounts' attributes.

Both jobs use the undirected simple link graph: direction, labels and repeats
are ignored and self-loops dropped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halo.operators.ordering import materialize, shuffles_for
from halo.operators.triangles import degrees, endpoint_pairs
from halo.sources.tables import account_vertices, read_table, simple_undirected_edges

HOMETOWN = "hometown;id"


def _accounts_and_links(spark, base):
    accounts = account_vertices(read_table(spark, base, "accounts").select("account_id", "attrs"))
    return accounts, simple_undirected_edges(read_table(spark, base, "links").select("src", "dst"))


def numbered_attributes(accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(attribute, number)``, and ``(id, numbers)`` with the numbers of each account's attributes."""
    held = accounts.select("id", F.explode("attrs").alias("attribute"))
    names = materialize(held.select("attribute").distinct().withColumn("number", F.monotonically_increasing_id()))
    return names, materialize(held.join(names, "attribute").groupBy("id").agg(F.collect_list("number").alias("numbers")))


def attribute_homophily(spark: SparkSession, base: str) -> DataFrame:
    """How much more often than chance the holders of each attribute are linked.

    Chance keeps every account's number of neighbors and draws the links at random.
    """
    accounts, simple = _accounts_and_links(spark, base)
    simple = simple.persist(StorageLevel.MEMORY_AND_DISK)
    accounts = accounts.where(F.size("attrs") > 0)
    ends = (accounts.join(degrees(simple).withColumnRenamed("vertex_id", "id"), "id", "left")
            .select(F.explode("attrs").alias("attribute"), F.coalesce("degree", F.lit(0)).alias("degree"))
            .groupBy("attribute").agg(F.count(F.lit(1)).alias("account_count"), F.sum("degree").alias("link_ends")))
    # Links carry numbers, which are much shorter than the attributes' names.
    names, numbered = numbered_attributes(accounts)
    shared = (simple.join(numbered.select(F.col("id").alias("u"), F.col("numbers").alias("of_u")), "u")
              .join(numbered.select(F.col("id").alias("v"), F.col("numbers").alias("of_v")), "v")
              .select(F.explode(F.array_intersect("of_u", "of_v")).alias("number"))
              .groupBy("number").agg(F.count(F.lit(1)).alias("shared_pairs")).join(names, "number").drop("number"))
    links = simple.agg(F.count(F.lit(1))).scalar()
    expected = F.pow(F.col("link_ends").cast("double"), 2) / (4 * links)
    try:
        return materialize(ends.join(shared, "attribute", "left").na.fill(0, ["shared_pairs"])
                           .select("attribute", "account_count", "link_ends", "shared_pairs",
                                   F.when(F.col("link_ends") > 0, F.col("shared_pairs") / expected).alias("lift")))
    finally:
        simple.unpersist()


HOMOPHILY_SQL = """
WITH simple AS (
  SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM links WHERE dst IS NOT NULL AND src <> dst),
held AS (
  SELECT DISTINCT account_id AS id, a AS attribute FROM (SELECT account_id, unnest(attrs) AS a FROM accounts)
  WHERE a IS NOT NULL),
deg AS (SELECT id, count(*) AS d FROM (SELECT u AS id FROM simple UNION ALL SELECT v FROM simple) GROUP BY id),
ends AS (SELECT attribute, count(*) AS n, coalesce(sum(d), 0) AS e FROM held LEFT JOIN deg USING (id) GROUP BY attribute),
shared AS (
  SELECT a.attribute, count(*) AS s FROM simple JOIN held a ON a.id = u JOIN held b ON b.id = v AND b.attribute = a.attribute
  GROUP BY a.attribute)
SELECT attribute, n::BIGINT AS account_count, e::BIGINT AS link_ends, coalesce(s, 0)::BIGINT AS shared_pairs,
       CASE WHEN e > 0 THEN coalesce(s, 0) / (e::DOUBLE * e / (4 * (SELECT count(*) FROM simple))) END AS lift
FROM ends LEFT JOIN shared USING (attribute)"""


def infer_hometowns(spark: SparkSession, base: str) -> DataFrame:
    """A hometown for every account that states none: the one most of its neighbors state.

    Ties go to the first hometown in code point order.
    """
    accounts, simple = _accounts_and_links(spark, base)
    towns = accounts.select("id", F.filter("attrs", lambda a: a.contains(HOMETOWN)).alias("towns"))
    stated = towns.where(F.size("towns") > 0).withColumnRenamed("id", "neighbor")
    silent = towns.where(F.size("towns") == 0).select(F.col("id").alias("vertex_id"))
    heard = endpoint_pairs(simple).join(silent, "vertex_id", "left_semi").join(stated, "neighbor")
    # An empty name counts the voters; every other row is a vote.
    counted = (heard.select("vertex_id", F.explode(F.concat(F.array(F.lit(None).cast("string")), "towns")).alias("town"))
               .groupBy("vertex_id", "town").agg(F.count(F.lit(1)).alias("n")))
    is_vote = F.col("town").isNotNull()
    best = F.min(F.when(is_vote, F.struct((-F.col("n")).alias("rank"), "town")))
    winners = (counted.groupBy("vertex_id").agg(best.alias("best"), F.max(F.when(~is_vote, F.col("n"))).alias("voters"))
               .select(F.col("vertex_id").alias("account_id"), F.col("best.town").alias("hometown"),
                       (-F.col("best.rank")).alias("votes"), "voters"))
    # Every link is heard at both ends.
    with shuffles_for(spark, 2 * read_table(spark, base, "links").count()):
        return materialize(winners)


HOMETOWNS_SQL = """
WITH simple AS (
  SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM links WHERE dst IS NOT NULL AND src <> dst),
pairs AS (SELECT u AS id, v AS other FROM simple UNION ALL SELECT v, u FROM simple),
stated AS (
  SELECT DISTINCT account_id AS other, a AS town FROM (SELECT account_id, unnest(attrs) AS a FROM accounts)
  WHERE contains(a, 'hometown;id')),
heard AS (
  SELECT id, other, town FROM pairs JOIN stated USING (other)
  WHERE id IN (SELECT account_id FROM accounts) AND id NOT IN (SELECT other FROM stated)),
votes AS (SELECT id, town, count(*) AS n FROM heard GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, town) AS r FROM votes)
SELECT id AS account_id, town AS hometown, n::BIGINT AS votes,
       (SELECT count(DISTINCT other) FROM heard WHERE heard.id = ranked.id)::BIGINT AS voters
FROM ranked WHERE r = 1"""
