"""Jobs over ego-network file sets held as a lines table.

The lines come from the ``ego_file_lines`` table of a folder of tables (or
from :func:`halo.sources.ego_files.read_ego_folder` for real folders).  Each
accepted file set is one graph keyed by ``(dataset, ego_id)``.  Folders listed
as bidirectional add every edge reversed, others keep links directed.
All graphs run together in one job; their rows never meet.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halo.functions.attributes import hometown_81
from halo.operators import neighborhoods as nb
from halo.operators import triangles as tri
from halo.operators.batching import capacity_batches
from halo.operators.circles import triangle_circles
from halo.operators.compute import map_subgraphs
from halo.operators.graph import CenteredGraph
from halo.operators.ordering import materialize
from halo.plans.batch_plans import neighborhood_table
from halo.plans.compute_jobs import DESCRIBE_SCHEMA, describe_neighborhood
from halo.session import fresh_path
from halo.sources import ego_files as ef
from halo.sources import ego_networks as en
from halo.sources.tables import read_table, simple_undirected_edges

GRAPH = ef.GRAPH
# Folders of the lines table whose links hold both ways.
BIDIRECTIONAL = ("mutual",)


def lines_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ego_file_lines").select("dataset", "file_name", "line_no", "line")


@dataclass
class EgoTables:
    violations: DataFrame
    accepted: DataFrame
    vertices: DataFrame  # (dataset, ego_id, vertex_id, attrs)
    edges: DataFrame  # (dataset, ego_id, src, dst)

    def graph(self) -> CenteredGraph:
        v = self.vertices.withColumnRenamed("vertex_id", "id")
        return CenteredGraph(v, self.edges, nb.select_centers(v, hometown_81("attrs")), list(GRAPH))


def load_ego_tables(lines: DataFrame, out_dir: str | None = None,
                    bidirectional: Collection[str] = BIDIRECTIONAL) -> EgoTables:
    """Validate every file set, then load the accepted ones.

    With ``out_dir``, the violations, vertices and edges are written there as
    tables keyed by folder and ego and read back, so later jobs start from
    the written tables.
    """
    violations = ef.validate_ego_files(lines)
    if out_dir:
        violations = ef.write_keyed(violations, f"{out_dir}/violations", ["file_name", "line_no", "rule"])
    accepted = ef.accepted_egos(lines, violations)
    vertices = ef.load_ego_vertices(lines, accepted)
    if out_dir:
        vertices = ef.write_keyed(vertices, f"{out_dir}/vertices", ["vertex_id"])
    edges = ef.load_ego_edges(lines, accepted, vertices, bidirectional)
    if out_dir:
        edges = ef.write_keyed(edges, f"{out_dir}/edges", ["src", "dst"])
    return EgoTables(violations, accepted, vertices, edges)


def _tables(spark, base, write: bool = True) -> EgoTables:
    out = fresh_path(spark, "ego_tables") if write else None
    return load_ego_tables(lines_table(spark, base), out)


def clean_networks(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the valid ego networks below ``source`` to ``target`` as clean file sets; return the lines written.

    Names are deduplicated and numbered anew, flags are 0 or 1, and numbers are
    parted by single spaces.  Both folders hold one folder per dataset.
    """
    en.register(spark)
    lines = materialize(spark.read.format(en.FORMAT).load(source))
    tables = load_ego_tables(lines, fresh_path(spark, "ego_tables"), bidirectional=())
    valid = ef.accepted_lines(lines, tables.accepted)
    en.write_networks(en.rendered_networks(
        ef.parse_feature_names(valid), tables.vertices, ef.parse_edge_lines(valid)), target)
    return spark.read.format(en.FORMAT).option("strict", "true").load(target).select("dataset", "file_name", "line")


def discover_egos(spark: SparkSession, base: str) -> DataFrame:
    """Ego ids present in each folder."""
    return ef.discover_egos(lines_table(spark, base))


def validate_ego_files(spark: SparkSession, base: str) -> DataFrame:
    """Every violation of every file set, written as a table."""
    return ef.write_keyed(ef.validate_ego_files(lines_table(spark, base)), fresh_path(spark, "violations"),
                          ["file_name", "line_no", "rule"])


def parse_edge_lines(spark: SparkSession, base: str) -> DataFrame:
    return ef.parse_edge_lines(lines_table(spark, base))


def parse_feature_names(spark: SparkSession, base: str) -> DataFrame:
    return ef.parse_feature_names(lines_table(spark, base))


def parse_node_features(spark: SparkSession, base: str) -> DataFrame:
    return ef.parse_node_features(lines_table(spark, base))


def parse_ego_features(spark: SparkSession, base: str) -> DataFrame:
    return ef.parse_ego_features(lines_table(spark, base))


def load_ego_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Vertices of every accepted file set, validated first and written."""
    return _tables(spark, base).vertices


def load_ego_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edge bag of every accepted file set, validated first and written."""
    return _tables(spark, base).edges


def ego_star_edges(spark: SparkSession, base: str) -> DataFrame:
    """The implied ego-to-vertex edges of every accepted file set."""
    return ef.ego_star_edges(_tables(spark, base, write=False).vertices)


def ego_neighborhood_total(spark: SparkSession, base: str) -> DataFrame:
    """Flagship total per accepted file set, 0 included, written as a table."""
    t = _tables(spark, base)
    totals = nb.total_subgraph_size(t.graph().members, GRAPH)
    out = (t.accepted.join(totals, GRAPH, "left")
           .select(*GRAPH, F.coalesce("total_subgraph_size", F.lit(0)).cast("bigint").alias("total_subgraph_size")))
    return ef.write_keyed(out, fresh_path(spark, "ego_totals"))


def ego_subgraph_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Neighborhood size per file set and center."""
    return nb.subgraph_sizes(_tables(spark, base, write=False).graph().members, GRAPH)


def ego_graph_summary(spark: SparkSession, base: str) -> DataFrame:
    """Vertices, edges, centers and neighborhoods of each accepted file set."""
    t = _tables(spark, base)
    g = t.graph()
    v = t.vertices.groupBy(*GRAPH).agg(F.count(F.lit(1)).alias("vertex_count"))
    e = t.edges.groupBy(*GRAPH).agg(F.count(F.lit(1)).alias("edge_count"))
    c = g.centers.groupBy(*GRAPH).agg(F.count(F.lit(1)).alias("center_count"))
    n = (g.star.select(*GRAPH, "center").distinct().groupBy(*GRAPH)
         .agg(F.count(F.lit(1)).alias("neighborhood_count")))
    out = t.accepted
    for part in (v, e, c, n):
        out = out.join(part, GRAPH, "left")
    return out.select(*GRAPH, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                ("vertex_count", "edge_count", "center_count", "neighborhood_count")])


def ego_batch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Neighborhoods and capacity-100 batches of each accepted file set."""
    t = _tables(spark, base)
    table = neighborhood_table(t.graph(), GRAPH)
    b = capacity_batches(table, ["signature", "center"], "weight", keys=GRAPH)
    per = b.groupBy(*GRAPH).agg(F.count(F.lit(1)).alias("neighborhood_count"),
                                (F.max("batch_id") + 1).alias("batch_count"))
    return (t.accepted.join(per, GRAPH, "left")
            .select(*GRAPH, F.coalesce("neighborhood_count", F.lit(0)).cast("bigint").alias("neighborhood_count"),
                    F.coalesce("batch_count", F.lit(0)).cast("bigint").alias("batch_count")))


def ego_triangle_counts(spark: SparkSession, base: str) -> DataFrame:
    """Triangles of each accepted file set's undirected simple graph."""
    t = _tables(spark, base)
    counts = tri.triangle_count(simple_undirected_edges(t.edges, GRAPH), GRAPH)
    return (t.accepted.join(counts, GRAPH, "left")
            .select(*GRAPH, F.coalesce("triangle_count", F.lit(0)).cast("bigint").alias("triangle_count")))


def ego_weak_ties(spark: SparkSession, base: str) -> DataFrame:
    """Degree and weak ties of every vertex of every accepted file set."""
    t = _tables(spark, base)
    ends = t.edges.select(*GRAPH, F.explode(F.array("src", "dst")).alias("vertex_id"))
    verts = t.vertices.select(*GRAPH, "vertex_id").unionByName(ends)
    return tri.weak_ties(verts, simple_undirected_edges(t.edges, GRAPH), GRAPH)


# SQL restatement of discovery, validation and loading, shared by the
# statements below.
EGO_SQL = r"""
l AS (
  SELECT dataset, file_name, line_no, line,
         CASE WHEN regexp_full_match(split_part(file_name, '.', 1), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(file_name, '.', 1) AS BIGINT) END AS ego_id,
         CASE WHEN position('.' IN file_name) > 0 THEN substr(file_name, position('.' IN file_name) + 1)
              ELSE '' END AS kind,
         string_split_regex(regexp_replace(line, '\s+$', ''), '\s+') AS t
  FROM ego_file_lines),
egos AS (SELECT DISTINCT dataset, ego_id FROM l WHERE ego_id IS NOT NULL),
el AS (SELECT * FROM l WHERE ego_id IS NOT NULL AND kind IN ('featnames', 'egofeat', 'feat', 'edges')),
cnt AS (SELECT dataset, ego_id, kind, count(*) AS n FROM el GROUP BY ALL),
kk AS (SELECT dataset, ego_id, n AS k FROM cnt WHERE kind = 'featnames'),
lt AS (
  SELECT el.*, coalesce(kk.k, 0) AS k,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS first,
         len(list_filter(t, lambda x: NOT coalesce(regexp_full_match(x, '[+-]?[0-9]+')
                                                   AND TRY_CAST(x AS BIGINT) IS NOT NULL, false))) = 0 AS ints
  FROM el LEFT JOIN kk USING (dataset, ego_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset, ego_id, kind, first ORDER BY line_no) AS rn FROM lt),
line_rules AS (
  SELECT dataset, ego_id, file_name, line_no,
    CASE WHEN kind = 'featnames' AND split_part(line, ' ', 1) <> (line_no - 1)::VARCHAR THEN 'numbering'
         WHEN kind <> 'featnames' AND NOT ints THEN 'not_integer'
         WHEN kind = 'edges' AND len(t) <> 2 THEN 'arity'
         WHEN kind = 'feat' AND len(t) <> k + 1 THEN 'width'
         WHEN kind = 'egofeat' AND len(t) <> k THEN 'width'
         WHEN kind = 'feat' AND first IS NOT NULL AND (first = ego_id OR rn > 1) THEN 'repeated_vertex'
    END AS rule
  FROM ranked),
violations AS (
  SELECT * FROM line_rules WHERE rule IS NOT NULL
  UNION ALL
  SELECT e.dataset, e.ego_id, e.ego_id::VARCHAR || '.' || kinds.kind, 0, 'missing_file'
  FROM egos e CROSS JOIN (VALUES ('featnames'), ('feat'), ('edges')) kinds(kind)
  WHERE NOT EXISTS (SELECT 1 FROM cnt c WHERE c.dataset = e.dataset AND c.ego_id = e.ego_id AND c.kind = kinds.kind)
  UNION ALL
  SELECT e.dataset, e.ego_id, e.ego_id::VARCHAR || '.egofeat', 0, 'egofeat_lines'
  FROM egos e
  WHERE NOT EXISTS (SELECT 1 FROM cnt c WHERE c.dataset = e.dataset AND c.ego_id = e.ego_id
                    AND c.kind = 'egofeat' AND c.n = 1)),
accepted AS (SELECT * FROM egos WHERE (dataset, ego_id) NOT IN (SELECT (dataset, ego_id) FROM violations)),
dicts AS (
  SELECT dataset, ego_id, list(regexp_extract(line, '^[^ ]* (.*)$', 1) ORDER BY line_no) AS names
  FROM el WHERE kind = 'featnames' GROUP BY ALL),
parsed_edges AS (
  SELECT dataset, ego_id, line_no, TRY_CAST(t[1] AS BIGINT) AS src, TRY_CAST(t[2] AS BIGINT) AS dst
  FROM lt WHERE kind = 'edges' AND len(t) = 2 AND ints),
parsed_feat AS (
  SELECT lt.dataset, lt.ego_id, lt.line_no, TRY_CAST(t[1] AS BIGINT) AS vertex_id,
         list_sort(list_distinct(list_filter(coalesce(names, []::VARCHAR[]),
                   lambda n, i: coalesce(TRY_CAST(t[i + 1] AS BIGINT) = 1, false)))) AS attrs
  FROM lt LEFT JOIN dicts USING (dataset, ego_id)
  WHERE kind = 'feat' AND ints AND len(t) = k + 1),
parsed_ego AS (
  SELECT lt.dataset, lt.ego_id,
         list_sort(list_distinct(list_filter(coalesce(names, []::VARCHAR[]),
                   lambda n, i: coalesce(TRY_CAST(t[i] AS BIGINT) = 1, false)))) AS attrs
  FROM lt LEFT JOIN dicts USING (dataset, ego_id)
  WHERE kind = 'egofeat' AND ints AND len(t) = k
    AND (dataset, ego_id) IN (SELECT (dataset, ego_id) FROM cnt WHERE kind = 'egofeat' AND n = 1)),
vertices AS (
  SELECT dataset, ego_id, ego_id AS vertex_id, attrs FROM parsed_ego
  WHERE (dataset, ego_id) IN (SELECT (dataset, ego_id) FROM accepted)
  UNION ALL
  SELECT dataset, ego_id, vertex_id, attrs FROM parsed_feat
  WHERE (dataset, ego_id) IN (SELECT (dataset, ego_id) FROM accepted)),
star_bag AS (SELECT dataset, ego_id, ego_id AS src, vertex_id AS dst FROM vertices WHERE vertex_id <> ego_id),
base_edges AS (
  SELECT dataset, ego_id, src, dst FROM parsed_edges
  WHERE (dataset, ego_id) IN (SELECT (dataset, ego_id) FROM accepted)
  UNION ALL SELECT * FROM star_bag),
edges AS (
  SELECT * FROM base_edges
  UNION ALL SELECT dataset, ego_id, dst, src FROM base_edges WHERE dataset = 'mutual'),
centers AS (
  SELECT * FROM vertices
  WHERE len(list_filter(attrs, lambda a: contains(a, 'hometown;id') AND contains(a, '81'))) > 0),
star AS (
  SELECT e.dataset, e.ego_id, e.src AS center, e.dst FROM edges e
  JOIN centers c ON c.dataset = e.dataset AND c.ego_id = e.ego_id AND c.vertex_id = e.src),
members AS (
  SELECT dataset, ego_id, center, dst AS member FROM star
  UNION SELECT dataset, ego_id, center, center FROM star),
simple AS (
  SELECT DISTINCT dataset, ego_id, least(src, dst) AS u, greatest(src, dst) AS v FROM edges WHERE src <> dst),
tri AS (
  SELECT e1.dataset, e1.ego_id, e1.u AS a, e1.v AS b, e2.v AS c
  FROM simple e1 JOIN simple e2 ON e1.dataset = e2.dataset AND e1.ego_id = e2.ego_id AND e1.u = e2.u AND e1.v < e2.v
  JOIN simple e3 ON e3.dataset = e1.dataset AND e3.ego_id = e1.ego_id AND e3.u = e1.v AND e3.v = e2.v)
"""

DISCOVERED_EGOS_SQL = "WITH " + EGO_SQL + "SELECT dataset, ego_id FROM egos"
VIOLATIONS_SQL = "WITH " + EGO_SQL + "SELECT dataset, ego_id, file_name, line_no::BIGINT AS line_no, rule FROM violations"
EDGE_LINES_SQL = "WITH " + EGO_SQL + "SELECT dataset, ego_id, line_no, src, dst FROM parsed_edges"
FEATURE_NAMES_SQL = "WITH " + EGO_SQL + """
SELECT dataset, ego_id, (line_no - 1)::INT AS feature_idx, regexp_extract(line, '^[^ ]* (.*)$', 1) AS name
FROM el WHERE kind = 'featnames'"""
NODE_FEATURES_SQL = "WITH " + EGO_SQL + "SELECT dataset, ego_id, line_no, vertex_id, attrs FROM parsed_feat"
EGO_FEATURES_SQL = "WITH " + EGO_SQL + "SELECT dataset, ego_id, attrs FROM parsed_ego"
EGO_VERTICES_SQL = "WITH " + EGO_SQL + "SELECT dataset, ego_id, vertex_id, attrs FROM vertices"
EGO_EDGES_SQL = "WITH " + EGO_SQL + "SELECT dataset, ego_id, src, dst FROM edges"
EGO_STAR_EDGES_SQL = "WITH " + EGO_SQL + "SELECT dataset, ego_id, src, dst FROM star_bag"
EGO_TOTALS_SQL = "WITH " + EGO_SQL + """,
t AS (SELECT dataset, ego_id, count(*) AS n FROM members GROUP BY ALL)
SELECT a.dataset, a.ego_id, coalesce(t.n, 0)::BIGINT AS total_subgraph_size
FROM accepted a LEFT JOIN t USING (dataset, ego_id)"""
EGO_SUBGRAPH_SIZES_SQL = "WITH " + EGO_SQL + """
SELECT dataset, ego_id, center, count(*)::BIGINT AS size FROM members GROUP BY ALL"""
EGO_SUMMARY_SQL = "WITH " + EGO_SQL + """,
v AS (SELECT dataset, ego_id, count(*) AS n FROM vertices GROUP BY ALL),
e AS (SELECT dataset, ego_id, count(*) AS n FROM edges GROUP BY ALL),
c AS (SELECT dataset, ego_id, count(*) AS n FROM centers GROUP BY ALL),
h AS (SELECT dataset, ego_id, count(DISTINCT center) AS n FROM star GROUP BY ALL)
SELECT a.dataset, a.ego_id, coalesce(v.n, 0)::BIGINT AS vertex_count, coalesce(e.n, 0)::BIGINT AS edge_count,
       coalesce(c.n, 0)::BIGINT AS center_count, coalesce(h.n, 0)::BIGINT AS neighborhood_count
FROM accepted a LEFT JOIN v USING (dataset, ego_id) LEFT JOIN e USING (dataset, ego_id)
LEFT JOIN c USING (dataset, ego_id) LEFT JOIN h USING (dataset, ego_id)"""
EGO_TRIANGLES_SQL = "WITH " + EGO_SQL + """,
t AS (SELECT dataset, ego_id, count(*) AS n FROM tri GROUP BY ALL)
SELECT a.dataset, a.ego_id, coalesce(t.n, 0)::BIGINT AS triangle_count
FROM accepted a LEFT JOIN t USING (dataset, ego_id)"""
EGO_WEAK_TIES_SQL = "WITH " + EGO_SQL + """,
ends AS (SELECT dataset, ego_id, u AS x FROM simple UNION ALL SELECT dataset, ego_id, v FROM simple),
deg AS (SELECT dataset, ego_id, x AS vertex_id, count(*) AS d FROM ends GROUP BY ALL),
tv AS (SELECT dataset, ego_id, vertex_id, count(*) AS n FROM (
         SELECT dataset, ego_id, a AS vertex_id FROM tri UNION ALL SELECT dataset, ego_id, b FROM tri
         UNION ALL SELECT dataset, ego_id, c FROM tri) GROUP BY ALL),
allv AS (SELECT dataset, ego_id, vertex_id FROM vertices
         UNION SELECT dataset, ego_id, src FROM edges UNION SELECT dataset, ego_id, dst FROM edges)
SELECT allv.dataset, allv.ego_id, allv.vertex_id, coalesce(d, 0)::BIGINT AS degree,
       (coalesce(d, 0) * (coalesce(d, 0) - 1) // 2 - coalesce(n, 0))::BIGINT AS weak_ties
FROM allv LEFT JOIN deg USING (dataset, ego_id, vertex_id) LEFT JOIN tv USING (dataset, ego_id, vertex_id)"""
EGO_BATCH_COUNTS_SQL = "WITH RECURSIVE " + EGO_SQL + """,
weights AS (
  SELECT s.dataset, s.ego_id, s.center, any_value(len(c.attrs)) + count(*) AS weight
  FROM star s JOIN centers c ON c.dataset = s.dataset AND c.ego_id = s.ego_id AND c.vertex_id = s.center
  GROUP BY ALL),
sigs AS (SELECT dataset, ego_id, center, list(member ORDER BY member)[1:4] AS sig FROM members GROUP BY ALL),
ordered AS (
  SELECT dataset, ego_id, center, weight,
         row_number() OVER (PARTITION BY dataset, ego_id ORDER BY sig, center) AS pos
  FROM weights JOIN sigs USING (dataset, ego_id, center)),
batches AS (
  SELECT dataset, ego_id, pos, weight AS fill, 0::BIGINT AS batch_id FROM ordered WHERE pos = 1
  UNION ALL
  SELECT o.dataset, o.ego_id, o.pos, CASE WHEN fill + weight > 100 THEN weight ELSE fill + weight END,
         batch_id + (fill + weight > 100)::BIGINT
  FROM batches b JOIN ordered o ON o.dataset = b.dataset AND o.ego_id = b.ego_id AND o.pos = b.pos + 1),
per AS (SELECT dataset, ego_id, count(*) AS n, max(batch_id) + 1 AS b FROM batches GROUP BY ALL)
SELECT a.dataset, a.ego_id, coalesce(per.n, 0)::BIGINT AS neighborhood_count,
       coalesce(per.b, 0)::BIGINT AS batch_count
FROM accepted a LEFT JOIN per USING (dataset, ego_id)"""


def ego_center_weak_ties(spark: SparkSession, base: str) -> DataFrame:
    """Degree and weak ties of every center of every accepted file set."""
    t = _tables(spark, base)
    g = t.graph()
    centers = g.centers.select(*GRAPH, F.col("id").alias("vertex_id"))
    return (tri.weak_ties(centers, simple_undirected_edges(t.edges, GRAPH), GRAPH)
            .withColumnRenamed("vertex_id", "center"))


EGO_CENTER_WEAK_TIES_SQL = "WITH " + EGO_SQL + """,
ends AS (SELECT dataset, ego_id, u AS x FROM simple UNION ALL SELECT dataset, ego_id, v FROM simple),
deg AS (SELECT dataset, ego_id, x AS vertex_id, count(*) AS d FROM ends GROUP BY ALL),
tv AS (SELECT dataset, ego_id, vertex_id, count(*) AS n FROM (
         SELECT dataset, ego_id, a AS vertex_id FROM tri UNION ALL SELECT dataset, ego_id, b FROM tri
         UNION ALL SELECT dataset, ego_id, c FROM tri) GROUP BY ALL)
SELECT c.dataset, c.ego_id, c.vertex_id AS center, coalesce(d, 0)::BIGINT AS degree,
       (coalesce(d, 0) * (coalesce(d, 0) - 1) // 2 - coalesce(n, 0))::BIGINT AS weak_ties
FROM (SELECT DISTINCT dataset, ego_id, vertex_id FROM centers) c
LEFT JOIN deg USING (dataset, ego_id, vertex_id) LEFT JOIN tv USING (dataset, ego_id, vertex_id)"""


def ego_map_subgraphs(spark: SparkSession, base: str) -> DataFrame:
    """Run the example function once per neighborhood of every accepted file set."""
    g = _tables(spark, base).graph()
    return map_subgraphs(g.members, g.star, describe_neighborhood,
                         "dataset string, ego_id long, " + DESCRIBE_SCHEMA, GRAPH)


EGO_MAP_SQL = "WITH " + EGO_SQL + """,
m AS (SELECT dataset, ego_id, center, count(*) AS n FROM members GROUP BY ALL),
e AS (SELECT dataset, ego_id, center, count(*) AS n, count(*) FILTER (WHERE center = dst) AS loops, max(dst) AS mx
      FROM star GROUP BY ALL)
SELECT dataset, ego_id, center, m.n::BIGINT AS member_count, e.n::BIGINT AS edge_count,
       e.loops::BIGINT AS loop_count, e.mx::BIGINT AS max_dst
FROM m JOIN e USING (dataset, ego_id, center)"""


def ego_circles(spark: SparkSession, base: str) -> DataFrame:
    """Friend circles of every accepted file set: triangles chained by shared links, the ego left out."""
    edges = _tables(spark, base).edges.where((F.col("src") != F.col("ego_id")) & (F.col("dst") != F.col("ego_id")))
    return triangle_circles(simple_undirected_edges(edges, GRAPH), GRAPH)
