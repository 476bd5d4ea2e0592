"""Neighborhood structure jobs on the account graph.

Induced edges and triangles use the undirected simple link graph (direction,
labels and repeats ignored, self-loops dropped) restricted to each closed
neighborhood of the mutual graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halo.operators import subgraphs as sg
from halo.operators.hops import hop_sizes
from halo.plans.accounts import ACCOUNT_GRAPH_SQL, account_graph
from halo.sources.tables import read_table, simple_undirected_edges


def _simple(spark, base):
    return simple_undirected_edges(read_table(spark, base, "links").select("src", "dst"))


def induced_neighborhood_edges(spark: SparkSession, base: str) -> DataFrame:
    """All links among each neighborhood's members."""
    return sg.induced_edges(account_graph(spark, base).members, _simple(spark, base))


SIMPLE_SQL = """,
simple AS (
  SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v
  FROM links WHERE dst IS NOT NULL AND src <> dst),
induced AS (
  SELECT m1.center, s.u, s.v FROM simple s
  JOIN members m1 ON m1.member = s.u JOIN members m2 ON m2.member = s.v AND m2.center = m1.center)
"""

INDUCED_EDGES_SQL = "WITH " + ACCOUNT_GRAPH_SQL + SIMPLE_SQL + "SELECT center, u, v FROM induced"


def neighborhood_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Triangles inside each closed neighborhood, and those through its center."""
    return sg.neighborhood_triangles(account_graph(spark, base).with_stored_star().members, _simple(spark, base))


NEIGHBORHOOD_TRIANGLES_SQL = "WITH " + ACCOUNT_GRAPH_SQL + SIMPLE_SQL + """,
tri AS (
  SELECT i1.center, i1.u AS a, i1.v AS b, i2.v AS c,
         (i1.u = i1.center OR i1.v = i1.center OR i2.v = i1.center) AS through
  FROM induced i1 JOIN induced i2 ON i1.center = i2.center AND i1.u = i2.u AND i1.v < i2.v
  JOIN induced i3 ON i3.center = i1.center AND i3.u = i1.v AND i3.v = i2.v),
per AS (SELECT center, count(*) AS t, count(*) FILTER (WHERE through) AS tc FROM tri GROUP BY center)
SELECT c.center, coalesce(t, 0)::BIGINT AS triangles, coalesce(tc, 0)::BIGINT AS through_center
FROM (SELECT DISTINCT center FROM members) c LEFT JOIN per USING (center)"""


def _hop_sizes(spark: SparkSession, base: str, k: int) -> DataFrame:
    """Vertices first reached at each hop from each center with an edge."""
    return hop_sizes(account_graph(spark, base).star.select("center"), _simple(spark, base), k)


def k_hop_sizes(spark: SparkSession, base: str) -> DataFrame:
    """How many vertices lie one and two hops from each center."""
    return _hop_sizes(spark, base, 2)


def k_hop_sizes_k3(spark: SparkSession, base: str) -> DataFrame:
    """How many vertices lie one, two and three hops from each center."""
    return _hop_sizes(spark, base, 3)


K_HOP_SQL = "WITH " + ACCOUNT_GRAPH_SQL + SIMPLE_SQL + """,
adj AS (SELECT u AS x, v AS y FROM simple UNION ALL SELECT v, u FROM simple),
cs AS (SELECT DISTINCT center FROM star),
n1 AS (SELECT cs.center, adj.y FROM cs JOIN adj ON adj.x = cs.center),
closed AS (SELECT center, y FROM n1 UNION SELECT center, center FROM cs),
r2 AS (SELECT DISTINCT n1.center, adj.y AS z FROM n1 JOIN adj ON adj.x = n1.y),
h2 AS (SELECT center, count(*) AS n FROM r2 WHERE (center, z) NOT IN (SELECT (center, y) FROM closed)
       GROUP BY center),
h1 AS (SELECT center, count(*) AS n FROM n1 GROUP BY center)
SELECT cs.center, coalesce(h1.n, 0)::BIGINT AS hop1, coalesce(h2.n, 0)::BIGINT AS hop2
FROM cs LEFT JOIN h1 USING (center) LEFT JOIN h2 USING (center)"""


K_HOP3_SQL = "WITH " + ACCOUNT_GRAPH_SQL + SIMPLE_SQL + """,
adj AS (SELECT u AS x, v AS y FROM simple UNION ALL SELECT v, u FROM simple),
h0 AS (SELECT DISTINCT center, center AS y FROM star),
n1 AS (SELECT center, adj.y FROM h0 JOIN adj ON x = h0.y),
n2 AS (SELECT DISTINCT center, adj.y FROM n1 JOIN adj ON x = n1.y),
h2 AS (SELECT * FROM n2 EXCEPT (SELECT * FROM n1 UNION ALL SELECT * FROM h0)),
n3 AS (SELECT DISTINCT center, adj.y FROM h2 JOIN adj ON x = h2.y),
h3 AS (SELECT * FROM n3 EXCEPT (SELECT * FROM n2 UNION ALL SELECT * FROM n1 UNION ALL SELECT * FROM h0)),
found AS (SELECT center, 1 AS hop FROM n1 UNION ALL SELECT center, 2 FROM h2 UNION ALL SELECT center, 3 FROM h3)
SELECT h0.center, count(*) FILTER (WHERE hop = 1)::BIGINT AS hop1, count(*) FILTER (WHERE hop = 2)::BIGINT AS hop2,
       count(*) FILTER (WHERE hop = 3)::BIGINT AS hop3
FROM h0 LEFT JOIN found USING (center) GROUP BY h0.center"""


def approx_member_count(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct vertices in at least one neighborhood."""
    return sg.approx_distinct_members(account_graph(spark, base).members)
