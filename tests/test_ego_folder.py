"""A small ego network written as text files, read back and analyzed end to end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from halo.functions.attributes import hometown_81
from halo.operators import neighborhoods as nb
from halo.operators import triangles as tri
from halo.operators.batching import capacity_batches
from halo.operators.graph import CenteredGraph
from halo.operators.ordering import signatures
from halo.sources import ego_files as ef
from halo.sources.tables import simple_undirected_edges
from halo.sources.text_files import read_edge_list
from tests.conftest import rows_of

FILES = {
    "0.featnames": ["0 gender;feature 77", "1 hometown;id;feature 81", "2 hometown;id;feature 181",
                    "3 hometown;id;feature 5", "4 work;id;feature 81"],
    "0.egofeat": ["1 1 0 0 0"],
    "0.feat": ["1 0 1 0 0 0", "2 1 0 1 0 0", "3 0 0 0 1 1", "4 0 2 0 0 0", "10 1 1 0 0 0"],
    "0.edges": ["1 2", "2 1", "2 3", "1 99"],
}


def write_folder(root, files):
    root.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (root / name).write_text("".join(line + "\n" for line in lines))
    return str(root)


def load(spark, folder, dataset):
    lines, entries = ef.read_ego_folder(spark, folder, dataset)
    violations = ef.validate_ego_files(lines, entries)
    accepted = ef.accepted_egos(lines, violations, entries)
    vertices = ef.load_ego_vertices(lines, accepted)
    edges = ef.load_ego_edges(lines, accepted, vertices, ["mutual"])
    return lines, entries, violations, vertices, edges


def graph(vertices, edges):
    v = vertices.where(F.col("ego_id") == 0).select("vertex_id", "attrs").withColumnRenamed("vertex_id", "id")
    e = edges.where(F.col("ego_id") == 0).select("src", "dst")
    return CenteredGraph(v, e, nb.select_centers(v, hometown_81("attrs")))


def test_small_ego_network(spark, tmp_path):
    folder = write_folder(tmp_path / "mutual", FILES)
    lines, entries, violations, vertices, edges = load(spark, folder, "mutual")
    assert rows_of(lines.where(F.col("file_name") == "0.feat").select("line_no", "line")) == sorted(
        [(i + 1, x) for i, x in enumerate(FILES["0.feat"])], key=repr)
    assert violations.count() == 0
    assert vertices.count() == 6 and edges.count() == 18
    g = graph(vertices, edges)
    assert sorted(r[0] for r in g.centers.select("id").collect()) == [0, 1, 2, 10]
    members = {}
    for c, m in g.members.collect():
        members.setdefault(c, set()).add(m)
    assert members == {0: {0, 1, 2, 3, 4, 10}, 2: {0, 1, 2, 3}, 1: {0, 1, 2, 99}, 10: {0, 10}}
    w = {r[0]: (r[2], r[3]) for r in nb.subgraph_weights(g.centers, g.star).collect()}
    assert w == {0: (5, 7), 2: (4, 6), 1: (4, 5), 10: (1, 3)}
    sig = {r[0]: list(r[1]) for r in signatures(g.members).collect()}
    assert sig == {0: [0, 1, 2, 3], 2: [0, 1, 2, 3], 1: [0, 1, 2, 99], 10: [0, 10]}
    table = nb.subgraph_weights(g.centers, g.star).join(signatures(g.members), "center")
    for cap, want in ((100, {0: 0, 2: 0, 1: 0, 10: 0}), (11, {0: 0, 2: 1, 1: 1, 10: 2})):
        got = capacity_batches(table, ["signature", "center"], "weight", capacity=cap)
        assert {r["center"]: r["batch_id"] for r in got.collect()} == want
    assert rows_of(nb.total_subgraph_size(g.members)) == [(16,)]
    simple = simple_undirected_edges(g.edges)
    assert rows_of(tri.triangle_count(simple)) == [(2,)]
    verts = g.vertices.select(F.col("id").alias("vertex_id"))
    wt = {r[0]: r[2] for r in tri.weak_ties(verts, simple).collect()}
    assert wt == {0: 8, 1: 2, 2: 1, 3: 0, 4: 0, 10: 0}


def test_directed_folder(spark, tmp_path):
    folder = write_folder(tmp_path / "follow", FILES)
    _, _, _, vertices, edges = load(spark, folder, "follow")
    assert edges.count() == 9
    g = graph(vertices, edges)
    w = {r[0]: r[3] for r in nb.subgraph_weights(g.centers, g.star).collect()}
    assert w == {0: 7, 2: 4, 1: 3}
    assert rows_of(nb.total_subgraph_size(g.members)) == [(12,)]


# Each case below is a deliberately broken copy of the files, made up for the test.
BROKEN = [
    ("0.edges", ["1 2 3"], "arity"),
    ("0.edges", ["1"], "arity"),
    ("0.edges", ["1 x"], "not_integer"),
    ("0.edges", [""], "not_integer"),
    ("0.edges", [" 1 2"], "not_integer"),
    ("0.feat", ["1 0 1 0 0"], "width"),
    ("0.featnames", ["1 hometown;id;feature 81", "0 gender;feature 77", "2 hometown;id;feature 181",
                     "3 hometown;id;feature 5", "4 work;id;feature 81"], "numbering"),
    ("0.egofeat", ["1 1 0 0 0", "1 1 0 0 0"], "egofeat_lines"),
    ("0.egofeat", ["1 1 0 0"], "width"),
    ("0.feat", ["0 1 0 0 0 0"], "repeated_vertex"),
]


@pytest.mark.parametrize("name,replacement,rule", BROKEN)
def test_broken_files_are_reported(spark, tmp_path, name, replacement, rule):
    files = dict(FILES)
    files[name] = replacement if name != "0.feat" or rule != "repeated_vertex" else FILES[name] + replacement
    folder = write_folder(tmp_path / "mutual", files)
    _, _, violations, vertices, _ = load(spark, folder, "mutual")
    assert rule in {r[0] for r in violations.select("rule").collect()}
    assert vertices.count() == 0


def test_tabs_and_trailing_space_are_accepted(spark, tmp_path):
    files = dict(FILES)
    files["0.edges"] = ["1\t2", "2 1  ", "2   3", "1 99\t"]
    _, _, violations, vertices, edges = load(spark, write_folder(tmp_path / "mutual", files), "mutual")
    assert violations.count() == 0 and edges.count() == 18


def test_discovery_of_other_entries(spark, tmp_path):
    folder = write_folder(tmp_path / "mutual", FILES)
    (tmp_path / "mutual" / "12.tar.gz").write_bytes(b"\x1f\x8b\x08\x00 not really compressed")
    (tmp_path / "mutual" / "readme.txt").write_text("about this folder\n")
    lines, entries = ef.read_ego_folder(spark, folder, "mutual")
    assert sorted(r[1] for r in ef.discover_egos(lines, entries).collect()) == [0, 12]
    rules = {(r[0], r[1]) for r in ef.validate_ego_files(lines, entries).select("ego_id", "rule").collect()}
    assert (12, "missing_file") in rules and all(e != 0 for e, _ in rules)


def test_strict_edge_reader(spark, tmp_path):
    good = tmp_path / "good.edges"
    good.write_text("1 2\n2\t3 \n3 3\n1 2\n")
    assert rows_of(read_edge_list(spark, str(good))) == [(1, 2), (1, 2), (2, 3), (3, 3)]
    bad = tmp_path / "bad.edges"
    bad.write_text("1 2\n 2 3\n")
    with pytest.raises(Exception, match="not an edge line"):
        read_edge_list(spark, str(bad)).collect()
    assert rows_of(read_edge_list(spark, str(bad), strict=False)) == [(1, 2)]


def test_line_numbers_exact_across_splits(spark, tmp_path):
    folder = tmp_path / "mutual"
    folder.mkdir()
    lines = [f"{i} {i + 1}" for i in range(5000)]
    (folder / "7.edges").write_text("".join(x + "\n" for x in lines))
    (folder / "8.edges").write_text("1 2\n3 4\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        read, _ = ef.read_ego_folder(spark, str(folder), "mutual")
        assert read.rdd.getNumPartitions() > 10
        got = rows_of(read.where(F.col("file_name") == "7.edges").select("line_no", "line"))
        assert got == sorted([(i + 1, x) for i, x in enumerate(lines)], key=repr)
        assert rows_of(read.where(F.col("file_name") == "8.edges").select("line_no", "line")) == [
            (1, "1 2"), (2, "3 4")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
