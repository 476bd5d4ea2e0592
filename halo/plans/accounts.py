"""Neighborhood jobs over the account graph (``accounts`` + ``links``).

Vertices are accounts with their cleaned attribute sets; the mutual graph has
every link with a target plus its reverse, as a bag.  Centers are accounts
with one attribute holding both ``hometown;id`` and ``81``.  Each function
takes ``(spark, base)``, where ``base`` is a folder of Parquet tables, and
returns a lazy DataFrame.

Each ``*_SQL`` constant states the same result in plain SQL over tables
registered under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halo.functions.attributes import hometown_81
from halo.operators import neighborhoods as nb
from halo.operators.graph import CenteredGraph
from halo.sources.tables import account_vertices, directed_edges, mutual_edges, normalize_accounts, read_table


def account_graph(spark: SparkSession, base: str, mutual: bool = True) -> CenteredGraph:
    """The account graph with the example centers."""
    accounts = read_table(spark, base, "accounts").select("account_id", "attrs")
    links = read_table(spark, base, "links").select("src", "dst")
    vertices = account_vertices(accounts)
    edges = mutual_edges(links) if mutual else directed_edges(links)
    # The predicate gives the same answer on the raw list as on the cleaned
    # set, so it runs before the sort and deduplication of the attributes.
    centers = account_vertices(accounts.where(hometown_81("attrs")))
    return CenteredGraph(vertices, edges, centers)


# Shared SQL definitions of the cleaned vertices, the mutual edge bag and the
# centers, used by the statements below.
ACCOUNT_GRAPH_SQL = """
vertices AS (
  SELECT account_id AS id,
         list_sort(list_distinct(list_filter(coalesce(attrs, []::VARCHAR[]), lambda a: a IS NOT NULL))) AS attrs
  FROM accounts),
edges AS (
  SELECT src, dst FROM links WHERE dst IS NOT NULL
  UNION ALL SELECT dst, src FROM links WHERE dst IS NOT NULL),
centers AS (
  SELECT * FROM vertices
  WHERE len(list_filter(attrs, lambda a: contains(a, 'hometown;id') AND contains(a, '81'))) > 0),
star AS (SELECT e.src AS center, e.dst FROM edges e JOIN centers c ON c.id = e.src),
members AS (SELECT center, dst AS member FROM star UNION SELECT center, center FROM star)
"""


def normalize_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    """One row per account with its attribute set sorted and distinct."""
    return normalize_accounts(read_table(spark, base, "accounts").select("account_id", "attrs"))


NORMALIZED_ACCOUNTS_SQL = "WITH " + ACCOUNT_GRAPH_SQL + "SELECT id AS account_id, attrs FROM vertices"


def symmetrize_links(spark: SparkSession, base: str) -> DataFrame:
    """The mutual edge bag: every link with a target and its reverse."""
    return mutual_edges(read_table(spark, base, "links").select("src", "dst"))


MUTUAL_EDGES_SQL = "WITH " + ACCOUNT_GRAPH_SQL + "SELECT src, dst FROM edges"


def select_centers(spark: SparkSession, base: str) -> DataFrame:
    """Accounts matching the example predicate, with cleaned attributes."""
    return account_graph(spark, base).centers.withColumnRenamed("id", "account_id")


CENTERS_SQL = "WITH " + ACCOUNT_GRAPH_SQL + "SELECT id AS account_id, attrs FROM centers"


def center_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """Each center with a neighborhood, its attributes and sorted out-neighbors."""
    g = account_graph(spark, base)
    return nb.center_adjacency(g.centers, g.star)


CENTER_ADJACENCY_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """
SELECT s.center, any_value(c.attrs) AS attrs, list_sort(list(s.dst)) AS neighbors
FROM star s JOIN centers c ON c.id = s.center GROUP BY s.center"""


def closed_neighborhoods(spark: SparkSession, base: str) -> DataFrame:
    """Long-form members of every neighborhood, the center included."""
    return account_graph(spark, base).members


MEMBERS_SQL = "WITH " + ACCOUNT_GRAPH_SQL + "SELECT center, member FROM members"


def star_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every edge row leaving a center, repeats included."""
    return account_graph(spark, base).star


STAR_EDGES_SQL = "WITH " + ACCOUNT_GRAPH_SQL + "SELECT center, dst FROM star"


def subgraph_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct members per neighborhood."""
    return nb.subgraph_sizes(account_graph(spark, base).members)


SUBGRAPH_SIZES_SQL = "WITH " + ACCOUNT_GRAPH_SQL + \
    "SELECT center, count(*)::BIGINT AS size FROM members GROUP BY center"


def subgraph_weights(spark: SparkSession, base: str) -> DataFrame:
    """Attribute count plus out-edge rows per neighborhood."""
    g = account_graph(spark, base)
    return nb.subgraph_weights(g.centers, g.star)


SUBGRAPH_WEIGHTS_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """
SELECT s.center, any_value(len(c.attrs))::BIGINT AS attr_count, count(*)::BIGINT AS out_edge_count,
       (any_value(len(c.attrs)) + count(*))::BIGINT AS weight
FROM star s JOIN centers c ON c.id = s.center GROUP BY s.center"""


def account_neighborhood_total(spark: SparkSession, base: str) -> DataFrame:
    """Total size of the 1-hop neighborhoods of all matching accounts (mutual graph)."""
    return nb.total_subgraph_size(account_graph(spark, base).members)


TOTAL_SUBGRAPH_SIZE_SQL = "WITH " + ACCOUNT_GRAPH_SQL + \
    "SELECT count(*)::BIGINT AS total_subgraph_size FROM members"


def directed_account_neighborhood_total(spark: SparkSession, base: str) -> DataFrame:
    """Flagship total with links followed only from src to dst."""
    return nb.total_subgraph_size(account_graph(spark, base, mutual=False).members)


DIRECTED_TOTAL_SUBGRAPH_SIZE_SQL = "WITH " + ACCOUNT_GRAPH_SQL.replace(
    "UNION ALL SELECT dst, src FROM links WHERE dst IS NOT NULL", "") + \
    "SELECT count(*)::BIGINT AS total_subgraph_size FROM members"


def assemble_subgraphs(spark: SparkSession, base: str) -> DataFrame:
    """One record per neighborhood with its member list and star edge list."""
    g = account_graph(spark, base)
    return nb.assemble_subgraphs(g.members, g.star)


ASSEMBLED_SUBGRAPHS_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """,
m AS (SELECT center, list_sort(list(member)) AS members FROM members GROUP BY center),
e AS (SELECT center, list({'src': center, 'dst': dst} ORDER BY dst) AS edges FROM star GROUP BY center)
SELECT center, members, edges FROM m JOIN e USING (center)"""


def subgraph_edge_lists(spark: SparkSession, base: str) -> DataFrame:
    """The star edge bag of each neighborhood, sorted."""
    return nb.subgraph_edge_lists(account_graph(spark, base).star)


SUBGRAPH_EDGE_LISTS_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """
SELECT center, count(*)::BIGINT AS edge_count, list({'src': center, 'dst': dst} ORDER BY dst) AS edges
FROM star GROUP BY center"""


def member_attribute_maps(spark: SparkSession, base: str) -> DataFrame:
    """Each member's attribute set per neighborhood, empty when it has no account."""
    g = account_graph(spark, base)
    return nb.member_attribute_maps(g.members, g.vertices)


MEMBER_ATTRIBUTES_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """
SELECT m.center, m.member, coalesce(v.attrs, []::VARCHAR[]) AS attrs
FROM members m LEFT JOIN vertices v ON v.id = m.member"""


def filter_members(spark: SparkSession, base: str) -> DataFrame:
    """Members that have an account row, and always the center."""
    g = account_graph(spark, base)
    return nb.filter_members(g.members, g.vertices.select("id"))


FILTERED_MEMBERS_SQL = "WITH " + ACCOUNT_GRAPH_SQL + """
SELECT center, member FROM members
WHERE member = center OR member IN (SELECT id FROM vertices)"""
