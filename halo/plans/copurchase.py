"""A mutual co-purchase graph derived from the order tables.

Parts are vertices, with attributes ``brand;<brand>``, ``size;<size>`` and
``type;<type>``.  Items are the distinct (order, part) pairs of line items
with quantity at most 30; every order links each pair of its distinct parts
once in each direction, so a pair bought together in k orders has k rows
each way.  Centers are parts whose brand attribute contains ``#2``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halo.functions.attributes import attr_contains_all, clean_attrs
from halo.operators import neighborhoods as nb
from halo.operators import triangles as tri
from halo.operators.batching import capacity_batches
from halo.operators.graph import CenteredGraph
from halo.operators.pairs import pairs_within_groups
from halo.plans.batch_plans import neighborhood_table
from halo.sources.tables import read_table, simple_undirected_edges, symmetrize

MAX_QUANTITY = 30


def part_vertices(part: DataFrame) -> DataFrame:
    """``(id, attrs)`` of every part."""
    attrs = F.array(
        F.concat(F.lit("brand;"), F.col("p_brand")),
        F.concat(F.lit("size;"), F.col("p_size").cast("string")),
        F.concat(F.lit("type;"), F.col("p_type")),
    )
    return part.select(F.col("p_partkey").cast("bigint").alias("id"), clean_attrs(attrs).alias("attrs"))


def copurchase_pairs(lineitem: DataFrame) -> DataFrame:
    """``(src, dst)`` with ``src < dst``: one row per order holding both parts."""
    items = (lineitem.where(F.col("l_quantity") <= MAX_QUANTITY)
             .select(F.col("l_orderkey").alias("o"), F.col("l_partkey").cast("bigint").alias("p"))
             .distinct())
    # An order with very many parts is split over several tasks.
    return pairs_within_groups(items, ["o"], {"p": "src"}, {"p": "dst"},
                               lambda: F.col("src") < F.col("dst")).select("src", "dst")


def copurchase_graph(spark: SparkSession, base: str) -> CenteredGraph:
    part = read_table(spark, base, "part").select("p_partkey", "p_brand", "p_size", "p_type")
    lineitem = read_table(spark, base, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    vertices = part_vertices(part)
    edges = symmetrize(copurchase_pairs(lineitem))
    centers = nb.select_centers(vertices, attr_contains_all("attrs", "brand;", "#2"))
    return CenteredGraph(vertices, edges, centers)


COPURCHASE_SQL = """
vertices AS (
  SELECT p_partkey AS id, list_sort(list_distinct(['brand;' || p_brand, 'size;' || p_size, 'type;' || p_type])) AS attrs
  FROM part),
items AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_quantity <= 30),
directed AS (SELECT a.p AS src, b.p AS dst FROM items a JOIN items b ON a.o = b.o AND a.p < b.p),
edges AS (SELECT src, dst FROM directed UNION ALL SELECT dst, src FROM directed),
centers AS (
  SELECT * FROM vertices
  WHERE len(list_filter(attrs, lambda a: contains(a, 'brand;') AND contains(a, '#2'))) > 0),
star AS (SELECT e.src AS center, e.dst FROM edges e JOIN centers c ON c.id = e.src),
members AS (SELECT center, dst AS member FROM star UNION SELECT center, center FROM star),
simple AS (SELECT DISTINCT src AS u, dst AS v FROM directed)
"""


def copurchase_edges(spark: SparkSession, base: str) -> DataFrame:
    """The co-purchase edge bag."""
    return copurchase_graph(spark, base).edges


COPURCHASE_EDGES_SQL = "WITH " + COPURCHASE_SQL + "SELECT src, dst FROM edges"


def copurchase_neighborhood_total(spark: SparkSession, base: str) -> DataFrame:
    """Flagship total on the co-purchase graph."""
    return nb.total_subgraph_size(copurchase_graph(spark, base).members)


COPURCHASE_TOTAL_SQL = "WITH " + COPURCHASE_SQL + "SELECT count(*)::BIGINT AS total_subgraph_size FROM members"


def copurchase_batch_count(spark: SparkSession, base: str) -> DataFrame:
    """Total weight and number of capacity-100 batches in signature order."""
    t = neighborhood_table(copurchase_graph(spark, base))
    b = capacity_batches(t, ["signature", "center"], "weight")
    return b.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("total_weight"),
                 F.coalesce(F.max("batch_id") + 1, F.lit(0)).cast("bigint").alias("batch_count"))


COPURCHASE_BATCH_COUNT_SQL = "WITH RECURSIVE " + COPURCHASE_SQL + """,
weights AS (
  SELECT s.center, any_value(len(c.attrs)) + count(*) AS weight
  FROM star s JOIN centers c ON c.id = s.center GROUP BY s.center),
signatures AS (SELECT center, list(member ORDER BY member)[1:4] AS sig FROM members GROUP BY center),
ordered AS (
  SELECT center, weight, row_number() OVER (ORDER BY sig, center) AS pos
  FROM weights JOIN signatures USING (center)),
batches AS (
  SELECT pos, center, weight AS fill, 0::BIGINT AS batch_id FROM ordered WHERE pos = 1
  UNION ALL
  SELECT o.pos, o.center, CASE WHEN fill + weight > 100 THEN weight ELSE fill + weight END,
         batch_id + (fill + weight > 100)::BIGINT
  FROM batches b JOIN ordered o ON o.pos = b.pos + 1)
SELECT (SELECT coalesce(sum(weight), 0) FROM weights)::BIGINT AS total_weight,
       (SELECT coalesce(max(batch_id) + 1, 0) FROM batches)::BIGINT AS batch_count"""


def copurchase_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Triangles of the co-purchase graph."""
    return tri.triangle_count(simple_undirected_edges(copurchase_graph(spark, base).edges))


COPURCHASE_TRIANGLES_SQL = "WITH " + COPURCHASE_SQL + """
SELECT count(*)::BIGINT AS triangle_count
FROM simple e1 JOIN simple e2 ON e1.u = e2.u AND e1.v < e2.v JOIN simple e3 ON e3.u = e1.v AND e3.v = e2.v"""


def copurchase_weak_ties_total(spark: SparkSession, base: str) -> DataFrame:
    """Weak ties summed over every part: sum of d(d-1)/2 minus three per triangle.

    Summed over all vertices, the per-vertex triangle terms add up to three
    times the triangle count, so no per-vertex join is needed.
    """
    simple = simple_undirected_edges(copurchase_graph(spark, base).edges)
    deg = tri.degrees(simple)
    pairs = deg.agg(F.coalesce(F.sum(tri.pairs_among(F.col("degree"))), F.lit(0)).cast("bigint"))
    t = tri.triangle_count(simple).select("triangle_count")
    return pairs.select((F.col(pairs.columns[0]) - 3 * t.scalar()).alias("weak_ties_total"))


COPURCHASE_WEAK_TIES_SQL = "WITH " + COPURCHASE_SQL + """,
ends AS (SELECT u AS x FROM simple UNION ALL SELECT v FROM simple),
deg AS (SELECT x, count(*) AS d FROM ends GROUP BY x),
tri AS (SELECT count(*) AS t
        FROM simple e1 JOIN simple e2 ON e1.u = e2.u AND e1.v < e2.v JOIN simple e3 ON e3.u = e1.v AND e3.v = e2.v)
SELECT ((SELECT coalesce(sum(d * (d - 1) // 2), 0) FROM deg) - 3 * (SELECT t FROM tri))::BIGINT AS weak_ties_total"""


RENDERED_EGOS = (0, 1, 2)


def render_ego_lines(g: CenteredGraph, pairs: DataFrame, egos) -> DataFrame:
    """``(file_name, line_no, line)`` of the ego file sets of ``egos``.

    The dictionary is every distinct attribute, sorted and numbered by a
    distributed global order; a vertex's flags are one ``0``/``1`` per
    dictionary entry.  ``E.feat`` lists E's distinct neighbors and ``E.edges``
    every ``pairs`` row (one per order) between two of them.  ``line_no``
    orders the lines of a file; it is dense only where order matters
    (``.featnames``).
    """
    from halo.operators.ordering import number_rows

    spark = g.vertices.sparkSession
    ego_list = [int(e) for e in egos]
    ego_ids = spark.createDataFrame([(e,) for e in ego_list], "ego bigint")
    vocab = g.vertices.select(F.explode("attrs").alias("name")).distinct()
    numbered = number_rows(vocab, ["name"]).select("name", (F.col("pos") - 1).alias("idx"))
    # The dictionary in index order, computed once as a scalar subquery.
    names = numbered.agg(F.transform(F.sort_array(F.collect_list(F.struct("idx", "name"))),
                                     lambda s: s["name"])).scalar()

    def flags(attrs):
        return F.array_join(F.transform("_names", lambda n: F.when(F.array_contains(attrs, n), "1")
                                        .otherwise("0")), " ")

    ego_name = F.col("ego").cast("string")
    every_ego = F.array(*[F.lit(e).cast("bigint") for e in ego_list])
    featnames = numbered.select(F.explode(every_ego).alias("ego"), "idx", "name").select(
        F.concat(ego_name, F.lit(".featnames")).alias("file_name"), (F.col("idx") + 1).alias("line_no"),
        F.concat(F.col("idx").cast("string"), F.lit(" "), F.col("name")).alias("line"))
    ego_attrs = (ego_ids.join(g.vertices, ego_ids.ego == g.vertices.id, "left")
                 .select("ego", F.coalesce("attrs", F.array().cast("array<string>")).alias("attrs")))
    egofeat = ego_attrs.withColumn("_names", names).select(
        F.concat(ego_name, F.lit(".egofeat")).alias("file_name"), F.lit(1).cast("bigint").alias("line_no"),
        flags(F.col("attrs")).alias("line"))
    nbrs = (g.edges.join(ego_ids, g.edges.src == ego_ids.ego, "left_semi")
            .where(F.col("src") != F.col("dst"))
            .select(F.col("src").alias("ego"), F.col("dst").alias("v")).distinct())
    nbr_attrs = (nbrs.join(g.vertices, nbrs.v == g.vertices.id, "left")
                 .select("ego", "v", F.coalesce("attrs", F.array().cast("array<string>")).alias("attrs")))
    feat = nbr_attrs.withColumn("_names", names).select(
        F.concat(ego_name, F.lit(".feat")).alias("file_name"), F.col("v").alias("line_no"),
        F.concat(F.col("v").cast("string"), F.lit(" "), flags(F.col("attrs"))).alias("line"))
    left = nbrs.select("ego", F.col("v").alias("src"))
    right = nbrs.select("ego", F.col("v").alias("dst"))
    edges = (pairs.join(left, "src").join(right, ["ego", "dst"])
             .select(F.concat(ego_name, F.lit(".edges")).alias("file_name"), F.col("src").alias("line_no"),
                     F.concat(F.col("src").cast("string"), F.lit(" "), F.col("dst").cast("string")).alias("line")))
    return featnames.unionByName(egofeat).unionByName(feat).unionByName(edges)


def render_ego_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the ego files of parts 0, 1 and 2 to a fresh folder; return the lines written."""
    from halo.session import fresh_path
    from halo.sources.ego_files import write_ego_folder

    lineitem = read_table(spark, base, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    rendered = render_ego_lines(copurchase_graph(spark, base), copurchase_pairs(lineitem), RENDERED_EGOS)
    folder = fresh_path(spark, "ego_files")
    write_ego_folder(rendered, folder)
    return spark.read.text(folder).select(F.col("_metadata.file_name").alias("file_name"),
                                          F.col("value").alias("line"))


RENDERED_EGO_FILES_SQL = "WITH " + COPURCHASE_SQL + """,
egos AS (SELECT * FROM (VALUES (0), (1), (2)) t(ego)),
vocab AS (SELECT name, row_number() OVER (ORDER BY name) - 1 AS idx FROM (SELECT DISTINCT unnest(attrs) AS name FROM vertices)),
d AS (SELECT list(name ORDER BY idx) AS names FROM vocab),
nbrs AS (SELECT DISTINCT e.src AS ego, e.dst AS v FROM edges e JOIN egos ON e.src = egos.ego WHERE e.src <> e.dst),
lines AS (
  SELECT egos.ego::VARCHAR || '.featnames' AS file_name, idx::VARCHAR || ' ' || name AS line FROM egos, vocab
  UNION ALL
  SELECT egos.ego::VARCHAR || '.egofeat',
         array_to_string(list_transform(d.names, lambda n: CASE WHEN list_contains(coalesce(v.attrs, []::VARCHAR[]), n)
                                                                THEN '1' ELSE '0' END), ' ')
  FROM egos LEFT JOIN vertices v ON v.id = egos.ego, d
  UNION ALL
  SELECT nbrs.ego::VARCHAR || '.feat', nbrs.v::VARCHAR || ' ' ||
         array_to_string(list_transform(d.names, lambda n: CASE WHEN list_contains(coalesce(v.attrs, []::VARCHAR[]), n)
                                                                THEN '1' ELSE '0' END), ' ')
  FROM nbrs LEFT JOIN vertices v ON v.id = nbrs.v, d
  UNION ALL
  SELECT a.ego::VARCHAR || '.edges', p.src::VARCHAR || ' ' || p.dst::VARCHAR
  FROM directed p JOIN nbrs a ON a.v = p.src JOIN nbrs b ON b.v = p.dst AND b.ego = a.ego)
SELECT file_name, line FROM lines"""
