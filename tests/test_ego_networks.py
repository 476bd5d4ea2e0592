"""The data source of ego networks and the strict readers of single files."""

from __future__ import annotations

import os

import pytest

from halo.plans.ego_jobs import clean_networks
from halo.sources import text_files as tf
from tests.conftest import rows_of
from tests.test_ego_folder import FILES, load, write_folder


def test_clean_copy_loads_to_the_same_graph(spark, tmp_path):
    """Names out of order and given twice, flags other than 0 and 1, tabs, and a broken second ego."""
    files = {
        "3.featnames": ["0 b  two ", "1 a", "2 b  two ", "3 "], "3.egofeat": ["0 1\t2 1"],
        "3.feat": ["9  0 0 1 0 ", "8 -1 1 0 0"], "3.edges": ["9\t8", "8 9", "9 8", "8 8", "9 77"],
        "4.featnames": ["0 a"], "4.egofeat": ["1"], "4.feat": ["1 1 1"], "4.edges": ["1 1"]}
    write_folder(tmp_path / "in" / "mutual", files)
    lines = clean_networks(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows_of(lines) == sorted([("mutual", f"3.{kind}", line) for kind, line in [
        ("featnames", "0 "), ("featnames", "1 a"), ("featnames", "2 b  two "), ("egofeat", "1 1 0"),
        ("feat", "9 0 0 1"), ("feat", "8 0 1 0"), ("edges", "9 8"), ("edges", "8 9"), ("edges", "9 8"), ("edges", "8 8"), ("edges", "9 77")]])
    before, after = (load(spark, str(tmp_path / side / "mutual"), "mutual") for side in ("in", "out"))
    assert after[2].count() == 0
    assert rows_of(before[3]) == rows_of(after[3]) and rows_of(before[4]) == rows_of(after[4])
    assert sorted(os.listdir(tmp_path / "out")) == ["mutual"]


def everything(root):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if not name.endswith(".crc"))


def test_strict_readers_of_single_files(spark, tmp_path):
    folder = write_folder(tmp_path / "mutual", FILES)
    names = tf.read_feature_names(spark, f"{folder}/0.featnames")
    assert rows_of(names) == [tuple([int(n.split(" ")[0]), n.split(" ", 1)[1]]) for n in FILES["0.featnames"]]
    assert ("3", ("hometown;id;feature 5", "work;id;feature 81")) in {
        (str(r[0]), tuple(r[1])) for r in tf.read_node_features(spark, f"{folder}/0.feat", names).collect()}
    assert rows_of(tf.read_ego_features(spark, f"{folder}/0.egofeat", names)) == [(("gender;feature 77", "hometown;id;feature 81"),)]
    for name, lines, message in [
            ("1.featnames", ["0 a", "2 b"], "not the next feature name: '2 b'"), ("1.feat", ["1 0 1 0 0"], "not a vertex and its flags: '1 0 1 0 0'"),
            ("1.feat", ["1 0 1 0 0 x"], "not a vertex"), ("1.egofeat", ["1 1 0 0"], "not a line of flags: '1 1 0 0'"),
            ("1.egofeat", ["1 1 0 0 0"] * 2, "not the only line")]:
        path = f"{write_folder(tmp_path / 'mutual', {name: lines})}/{name}"
        with pytest.raises(Exception, match=message):
            (tf.read_feature_names(spark, path) if name.endswith("names") else
             tf.read_node_features(spark, path, names) if name.endswith(".feat") else tf.read_ego_features(spark, path, names)).collect()
