"""Weigh, sign, order and batch the neighborhoods of the account graph.

A neighborhood's weight is its center's attribute count plus its out-edge
rows; its signature is its four smallest member ids.  Neighborhoods are
ordered by signature (element by element, a prefix first, ties by center id)
so that similar ones are adjacent, and next-fit packs them into batches of
capacity 100.  The plan is written as a table; because the order is total,
a rerun reproduces the same batch ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halo.operators import neighborhoods as nb
from halo.operators.batching import DEFAULT_CAPACITY, capacity_batches
from halo.operators.ordering import number_rows, signatures
from halo.operators.graph import CenteredGraph
from halo.plans.accounts import ACCOUNT_GRAPH_SQL, account_graph
from halo.session import fresh_path

SIGNATURE_LENGTH = 4


def neighborhood_table(g: CenteredGraph, keys=None) -> DataFrame:
    """``(center, weight, signature)`` for every neighborhood of ``g``."""
    w = nb.subgraph_weights(g.centers, g.star, keys).select(*(keys or []), "center", "weight")
    sig = signatures(g.members, SIGNATURE_LENGTH, keys)
    return w.join(sig, on=list(keys or []) + ["center"])


def plan_batches(g: CenteredGraph, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """``(center, pos, weight, signature, batch_id)`` of ``g``'s neighborhoods."""
    t = neighborhood_table(g)
    out = capacity_batches(t, ["signature", "center"], "weight", capacity, pos="pos")
    return out.select("center", "pos", "weight", "signature", "batch_id")


def write_batch_plan(spark: SparkSession, base: str, path: str,
                     capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Write the batch plan of the account graph to ``path`` and read it back."""
    plan_batches(account_graph(spark, base).with_stored_star(), capacity).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def account_batch_plan(spark: SparkSession, base: str) -> DataFrame:
    """The batch assignment table, written under the session's work folder."""
    return write_batch_plan(spark, base, fresh_path(spark, "batch_plan"))


BATCH_PLAN_SQL_BODY = ACCOUNT_GRAPH_SQL + """,
weights AS (
  SELECT s.center, any_value(len(c.attrs)) + count(*) AS weight
  FROM star s JOIN centers c ON c.id = s.center GROUP BY s.center),
signatures AS (SELECT center, list(member ORDER BY member)[1:4] AS sig FROM members GROUP BY center),
ordered AS (
  SELECT center, weight, sig, row_number() OVER (ORDER BY sig, center) AS pos
  FROM weights JOIN signatures USING (center)),
batches AS (
  SELECT pos, center, weight AS fill, 0::BIGINT AS batch_id FROM ordered WHERE pos = 1
  UNION ALL
  SELECT o.pos, o.center, CASE WHEN fill + weight > 100 THEN weight ELSE fill + weight END,
         batch_id + (fill + weight > 100)::BIGINT
  FROM batches b JOIN ordered o ON o.pos = b.pos + 1),
plan AS (
  SELECT o.center, o.pos::BIGINT AS pos, o.weight::BIGINT AS weight, o.sig AS signature, b.batch_id
  FROM ordered o JOIN batches b USING (pos))
"""

BATCH_PLAN_SQL = "WITH RECURSIVE " + BATCH_PLAN_SQL_BODY + "SELECT * FROM plan"


def account_batch_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of neighborhoods and of capacity-100 batches."""
    p = plan_batches(account_graph(spark, base).with_stored_star())
    return p.agg(F.count(F.lit(1)).alias("neighborhood_count"),
                 F.coalesce(F.max("batch_id") + 1, F.lit(0)).cast("bigint").alias("batch_count"))


BATCH_COUNT_SQL = "WITH RECURSIVE " + BATCH_PLAN_SQL_BODY + """
SELECT count(*)::BIGINT AS neighborhood_count, coalesce(max(batch_id) + 1, 0)::BIGINT AS batch_count FROM plan"""


def batch_fill_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per batch: neighborhoods, summed weight and position range."""
    p = plan_batches(account_graph(spark, base).with_stored_star())
    return p.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("centers"), F.sum("weight").cast("bigint").alias("fill"),
        F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))


BATCH_FILL_SQL = "WITH RECURSIVE " + BATCH_PLAN_SQL_BODY + """
SELECT batch_id, count(*)::BIGINT AS centers, sum(weight)::BIGINT AS fill,
       min(pos)::BIGINT AS first_pos, max(pos)::BIGINT AS last_pos
FROM plan GROUP BY batch_id"""


def oversize_neighborhoods(spark: SparkSession, base: str) -> DataFrame:
    """Neighborhoods heavier than the capacity, with size and batch."""
    g = account_graph(spark, base).with_stored_star()
    p = plan_batches(g).where(F.col("weight") > DEFAULT_CAPACITY)
    sizes = nb.subgraph_sizes(g.members)
    return p.join(sizes, "center").select("center", "weight", "size", "batch_id")


OVERSIZE_SQL = "WITH RECURSIVE " + BATCH_PLAN_SQL_BODY + """,
sizes AS (SELECT center, count(*) AS size FROM members GROUP BY center)
SELECT center, weight, size::BIGINT AS size, batch_id FROM plan JOIN sizes USING (center)
WHERE weight > 100"""


def batch_members(spark: SparkSession, base: str) -> DataFrame:
    """Members of each neighborhood keyed by its batch."""
    g = account_graph(spark, base).with_stored_star()
    p = plan_batches(g).select("center", "batch_id")
    return g.members.join(p, "center").select("batch_id", "center", "member")


BATCH_MEMBERS_SQL = "WITH RECURSIVE " + BATCH_PLAN_SQL_BODY + """
SELECT batch_id, center, member FROM members JOIN plan USING (center)"""


def batched_subgraph_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Member and star-edge counts of each neighborhood, grouped by batch.

    Members and star edges are keyed by ``(batch_id, center)`` before the
    per-neighborhood counts, which are partial aggregations, so a batch that
    holds one huge neighborhood still spreads over many tasks.
    """
    g = account_graph(spark, base).with_stored_star()
    p = plan_batches(g).select("center", "batch_id")
    m = (g.members.join(p, "center").groupBy("batch_id", "center")
         .agg(F.count(F.lit(1)).alias("member_count")))
    e = (g.star.join(p, "center").groupBy("batch_id", "center")
         .agg(F.count(F.lit(1)).alias("star_edge_count")))
    return m.join(e, ["batch_id", "center"]).select("center", "batch_id", "member_count", "star_edge_count")


BATCHED_SIZES_SQL = "WITH RECURSIVE " + BATCH_PLAN_SQL_BODY + """,
m AS (SELECT center, count(*)::BIGINT AS member_count FROM members GROUP BY center),
e AS (SELECT center, count(*)::BIGINT AS star_edge_count FROM star GROUP BY center)
SELECT center, batch_id, member_count, star_edge_count FROM plan JOIN m USING (center) JOIN e USING (center)"""


def neighborhood_signatures(spark: SparkSession, base: str) -> DataFrame:
    """The four smallest member ids of each neighborhood."""
    return signatures(account_graph(spark, base).members, SIGNATURE_LENGTH)


SIGNATURES_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """
SELECT center, list(member ORDER BY member)[1:4] AS signature FROM members GROUP BY center"""


def signature_order(spark: SparkSession, base: str) -> DataFrame:
    """Position of each neighborhood in signature order."""
    sig = signatures(account_graph(spark, base).members, SIGNATURE_LENGTH)
    return number_rows(sig, ["signature", "center"]).select("center", "pos")


SIGNATURE_ORDER_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """,
signatures AS (SELECT center, list(member ORDER BY member)[1:4] AS sig FROM members GROUP BY center)
SELECT center, row_number() OVER (ORDER BY sig, center)::BIGINT AS pos FROM signatures"""


def running_weight(spark: SparkSession, base: str) -> DataFrame:
    """Inclusive running sum of weights in signature order.

    Each block's rows add their in-block running sum to the weight of all
    earlier blocks, so no window runs over all rows at once.
    """
    t = neighborhood_table(account_graph(spark, base).with_stored_star())
    b = number_rows(t, ["signature", "center"])
    per = b.groupBy("_blk").agg(F.sum("weight").alias("_w"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    off = per.select("_blk", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_off_w"))
    inside = Window.partitionBy("_blk").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    return (b.join(F.broadcast(off), "_blk")
            .select("center", "pos", "weight",
                    (F.col("_off_w") + F.sum("weight").over(inside)).cast("bigint").alias("running_weight")))


RUNNING_WEIGHT_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """,
weights AS (
  SELECT s.center, any_value(len(c.attrs)) + count(*) AS weight
  FROM star s JOIN centers c ON c.id = s.center GROUP BY s.center),
signatures AS (SELECT center, list(member ORDER BY member)[1:4] AS sig FROM members GROUP BY center),
ordered AS (
  SELECT center, weight, row_number() OVER (ORDER BY sig, center) AS pos
  FROM weights JOIN signatures USING (center))
SELECT center, pos::BIGINT AS pos, weight::BIGINT AS weight,
       sum(weight) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_weight
FROM ordered"""


def center_order_batches(spark: SparkSession, base: str) -> DataFrame:
    """Next-fit batches of the neighborhoods in center id order."""
    g = account_graph(spark, base)
    w = nb.subgraph_weights(g.centers, g.star).select("center", "weight")
    return capacity_batches(w, ["center"], "weight").select("center", "weight", "batch_id")


CENTER_ORDER_BATCHES_SQL = "WITH RECURSIVE " + ACCOUNT_GRAPH_SQL + """,
weights AS (
  SELECT s.center, any_value(len(c.attrs)) + count(*) AS weight
  FROM star s JOIN centers c ON c.id = s.center GROUP BY s.center),
ordered AS (SELECT center, weight, row_number() OVER (ORDER BY center) AS pos FROM weights),
batches AS (
  SELECT pos, center, weight AS fill, 0::BIGINT AS batch_id FROM ordered WHERE pos = 1
  UNION ALL
  SELECT o.pos, o.center, CASE WHEN fill + weight > 100 THEN weight ELSE fill + weight END,
         batch_id + (fill + weight > 100)::BIGINT
  FROM batches b JOIN ordered o ON o.pos = b.pos + 1)
SELECT o.center, o.weight::BIGINT AS weight, b.batch_id FROM ordered o JOIN batches b USING (pos)"""
