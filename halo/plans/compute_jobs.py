"""User-code jobs on the account graph: center selection, per-neighborhood
computation and folding of the results."""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halo.functions.attributes import attr_category
from halo.operators import compute
from halo.operators import neighborhoods as nb
from halo.plans.accounts import ACCOUNT_GRAPH_SQL, account_graph
from halo.sources.tables import normalize_accounts, read_table


def shares_category(account_id: int, attrs: list) -> bool:
    """Example user predicate: two distinct attributes share a category.

    A category is the text before an attribute's last ';' (the whole text
    when it has none), compared exactly.
    """
    cats = [a.rsplit(";", 1)[0] for a in attrs]
    return len(set(cats)) < len(set(attrs))


def udf_center_selection(spark: SparkSession, base: str) -> DataFrame:
    """Accounts selected by the example user predicate, with their category count."""
    accounts = normalize_accounts(read_table(spark, base, "accounts").select("account_id", "attrs"))
    predicate = compute.vertex_predicate_udf(shares_category)
    return (accounts.where(predicate(F.col("account_id"), F.col("attrs")))
            .select("account_id",
                    F.size(F.array_distinct(F.transform("attrs", attr_category))).cast("bigint")
                    .alias("category_count")))


UDF_CENTERS_SQL = """
WITH v AS (
  SELECT account_id,
         list_sort(list_distinct(list_filter(coalesce(attrs, []::VARCHAR[]), lambda a: a IS NOT NULL))) AS attrs
  FROM accounts),
c AS (
  SELECT account_id, attrs,
         list_transform(attrs, lambda a: CASE WHEN contains(a, ';') THEN regexp_extract(a, '^(.*);', 1)
                                              ELSE a END) AS cats
  FROM v)
SELECT account_id, len(list_distinct(cats))::BIGINT AS category_count FROM c
WHERE len(list_distinct(cats)) < len(attrs)"""


def describe_neighborhood(center: int, edges: pd.DataFrame, vertices: Mapping) -> dict:
    """Example per-neighborhood function: member, edge and loop counts and the largest target."""
    return {
        "member_count": len(vertices),
        "edge_count": len(edges),
        "loop_count": int((edges["src"] == edges["dst"]).sum()),
        "max_dst": int(edges["dst"].max()) if len(edges) else None,
    }


DESCRIBE_SCHEMA = "center long, member_count long, edge_count long, loop_count long, max_dst long"


def map_subgraphs(spark: SparkSession, base: str) -> DataFrame:
    """Run the example function once per neighborhood, on empty attribute sets."""
    g = account_graph(spark, base)
    return compute.map_subgraphs(g.members, g.star, describe_neighborhood,
                                 DESCRIBE_SCHEMA)


MAP_SUBGRAPHS_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """,
m AS (SELECT center, count(*) AS n FROM members GROUP BY center),
e AS (SELECT center, count(*) AS n, count(*) FILTER (WHERE center = dst) AS loops, max(dst) AS mx
      FROM star GROUP BY center)
SELECT center, m.n::BIGINT AS member_count, e.n::BIGINT AS edge_count, e.loops::BIGINT AS loop_count,
       e.mx::BIGINT AS max_dst
FROM m JOIN e USING (center)"""

FOLD_SPECS = [
    ("neighborhoods", "*", "count", 0),
    ("total_members", "member_count", "sum", 0),
    ("total_edges", "edge_count", "sum", 0),
    ("max_members", "member_count", "max", 0),
]


def fold_subgraphs(spark: SparkSession, base: str) -> DataFrame:
    """Fold the per-neighborhood results into one row; large neighborhoods are described in parts."""
    g = account_graph(spark, base)
    merge = [F.sum(c).alias(c) for c in ("member_count", "edge_count")]
    described = compute.map_subgraph_parts(g.members, g.star, describe_neighborhood, DESCRIBE_SCHEMA, merge)
    out = compute.fold_results(described, FOLD_SPECS)
    return out.select(*[F.col(n).cast("bigint").alias(n) for n, _, _, _ in FOLD_SPECS])


FOLD_SUBGRAPHS_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """,
m AS (SELECT center, count(*) AS n FROM members GROUP BY center),
e AS (SELECT center, count(*) AS n FROM star GROUP BY center)
SELECT count(*)::BIGINT AS neighborhoods, coalesce(sum(m.n), 0)::BIGINT AS total_members,
       coalesce(sum(e.n), 0)::BIGINT AS total_edges, coalesce(max(m.n), 0)::BIGINT AS max_members
FROM m JOIN e USING (center)"""


def profile_neighborhood(center: int, edges: pd.DataFrame, vertices: Mapping) -> dict:
    """Example function over real attributes: members, those with attributes, and the attributes seen."""
    return {
        "member_count": len(vertices),
        "attributed_members": sum(1 for attrs in vertices.values() if attrs),
        "attributes": sorted({a for attrs in vertices.values() for a in attrs}),
    }


PROFILE_SCHEMA = "center long, member_count long, attributed_members long, attributes array<string>"


def attributed_map_subgraphs(spark: SparkSession, base: str) -> DataFrame:
    """Run a mergeable per-neighborhood function on the members' real attribute sets."""
    g = account_graph(spark, base)
    members = nb.member_attribute_maps(g.members, g.vertices)
    merge = [F.sum("member_count").alias("member_count"), F.sum("attributed_members").alias("attributed_members"),
             F.size(F.array_distinct(F.flatten(F.collect_list("attributes")))).cast("bigint")
             .alias("distinct_attributes")]
    return compute.map_subgraph_parts(members, g.star, profile_neighborhood, PROFILE_SCHEMA, merge)


ATTRIBUTED_MAP_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """,
ma AS (SELECT m.center, m.member, coalesce(v.attrs, []::VARCHAR[]) AS attrs
       FROM members m LEFT JOIN vertices v ON v.id = m.member),
da AS (SELECT center, count(DISTINCT a) AS n FROM (SELECT center, unnest(attrs) AS a FROM ma) GROUP BY center)
SELECT ma.center, count(*)::BIGINT AS member_count, count(*) FILTER (WHERE len(attrs) > 0)::BIGINT AS attributed_members,
       coalesce(any_value(da.n), 0)::BIGINT AS distinct_attributes
FROM ma LEFT JOIN da USING (center) GROUP BY ma.center"""


def restricted_map_subgraphs(spark: SparkSession, base: str) -> DataFrame:
    """Run the example function on neighborhoods whose other members match the center predicate too.

    Removed members take the center's edges to them along; the center and its self-loops stay.
    """
    g = account_graph(spark, base)
    members, star = nb.restrict_neighborhoods(g.members, g.star, g.centers)
    return compute.map_subgraphs(members, star, describe_neighborhood, DESCRIBE_SCHEMA)


RESTRICTED_MAP_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """,
m AS (SELECT center, count(*) AS n FROM members WHERE member = center OR member IN (SELECT id FROM centers)
      GROUP BY center),
e AS (SELECT center, count(*) AS n, count(*) FILTER (WHERE center = dst) AS loops, max(dst) AS mx
      FROM star WHERE dst = center OR dst IN (SELECT id FROM centers) GROUP BY center)
SELECT center, m.n::BIGINT AS member_count, coalesce(e.n, 0)::BIGINT AS edge_count,
       coalesce(e.loops, 0)::BIGINT AS loop_count, e.mx::BIGINT AS max_dst
FROM m LEFT JOIN e USING (center)"""
