"""Ego jobs on inputs without a broken set, without a valid one, and with a folder named like a number."""

from __future__ import annotations

import pytest

from halo.plans import ego_jobs

# One made-up file set: ego 1 with the contacts 2 and 3.
FILES = {"featnames": ["0 hometown;id;feature 81"], "egofeat": ["1"], "feat": ["2 1", "3 0"], "edges": ["2 3"]}


def write_lines(spark, base, dataset, files):
    rows = [(dataset, f"1.{kind}", i, line) for kind, lines in files.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "dataset string, file_name string, line_no bigint, line string").write.parquet(
        f"{base}/ego_file_lines.parquet")
    return str(base)


@pytest.mark.parametrize("dataset", ["follow", "007"])
def test_only_valid_sets(spark, tmp_path, dataset):
    base = write_lines(spark, tmp_path, dataset, FILES)
    assert ego_jobs.validate_ego_files(spark, base).collect() == []
    vertices = ego_jobs.load_ego_vertices(spark, base).collect()
    assert {r["dataset"] for r in vertices} == {dataset}
    assert len(vertices) == 3
    assert len(ego_jobs.ego_neighborhood_total(spark, base).collect()) == 1


def test_only_rejected_sets(spark, tmp_path):
    base = write_lines(spark, tmp_path, "follow", FILES | {"edges": ["2 3 4"]})
    assert ego_jobs.validate_ego_files(spark, base).count() == 1
    for job in (ego_jobs.load_ego_vertices, ego_jobs.load_ego_edges, ego_jobs.ego_neighborhood_total,
                ego_jobs.ego_graph_summary, ego_jobs.ego_batch_counts):
        assert job(spark, base).collect() == []
