"""Co-purchase graph jobs: SQL statements and known totals."""

from __future__ import annotations

import pytest

from halo.plans import copurchase as cp
from tests.conftest import assert_matches_sql, rows_of, sf

CASES = [
    (cp.copurchase_edges, cp.COPURCHASE_EDGES_SQL),
    (cp.copurchase_neighborhood_total, cp.COPURCHASE_TOTAL_SQL),
    (cp.copurchase_batch_count, cp.COPURCHASE_BATCH_COUNT_SQL),
    (cp.copurchase_triangles, cp.COPURCHASE_TRIANGLES_SQL),
    (cp.copurchase_weak_ties_total, cp.COPURCHASE_WEAK_TIES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = sf(folder)
    assert_matches_sql(job(spark, base), base, sql)


KNOWN = {
    "sf0.001": [8304, 2236, (2558, 35), 11956, 113089],
    "sf0.01": [87056, 24554, (25954, 350), 47516, 1805997],
}


@pytest.mark.parametrize("folder", sorted(KNOWN))
def test_known_values(spark, folder):
    base = sf(folder)
    edges, total, batches, triangles, weak = KNOWN[folder]
    assert cp.copurchase_edges(spark, base).count() == edges
    assert rows_of(cp.copurchase_neighborhood_total(spark, base)) == [(total,)]
    assert rows_of(cp.copurchase_batch_count(spark, base)) == [batches]
    assert rows_of(cp.copurchase_triangles(spark, base)) == [(triangles,)]
    assert rows_of(cp.copurchase_weak_ties_total(spark, base)) == [(weak,)]


def test_render_ego_files_round_trip(spark, tmp_path):
    from halo.sources import ego_files as ef

    base = sf("sf0.001")
    rendered = cp.render_ego_files(spark, base)
    assert_matches_sql(rendered, base, cp.RENDERED_EGO_FILES_SQL)

    lineitem = spark.read.parquet(f"{base}/lineitem.parquet")
    lines = cp.render_ego_lines(cp.copurchase_graph(spark, base), cp.copurchase_pairs(lineitem), cp.RENDERED_EGOS)
    folder = str(tmp_path / "egos")
    ef.write_ego_folder(lines, folder)
    read, entries = ef.read_ego_folder(spark, folder, "mutual")
    # Featnames and egofeat come back line for line, with their numbers.
    ordered = lines.where(~lines.file_name.endswith(".feat") & ~lines.file_name.endswith(".edges"))
    assert rows_of(read.join(ordered.select("file_name"), "file_name", "left_semi")
                   .select("file_name", "line_no", "line")) == rows_of(ordered)
    assert rows_of(read.select("file_name", "line")) == rows_of(lines.select("file_name", "line"))
    assert ef.validate_ego_files(read, entries).count() == 0
    verts = ef.load_ego_vertices(read, ef.accepted_egos(read, ef.validate_ego_files(read, entries), entries))
    assert verts.select("ego_id").distinct().count() == 3
