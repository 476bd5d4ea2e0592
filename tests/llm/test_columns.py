"""Row ids of stored tables."""

from __future__ import annotations

from halo.llm.columns import with_row_id


def test_row_ids_do_not_depend_on_how_files_are_split(spark, tmp_path):
    path = f"{tmp_path}/a table"
    spark.range(0, 9000, 1, 7).selectExpr("id", "repeat(string(id), 9) as text").write.option("parquet.block.size", 4096).parquet(path)
    changed = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "16"}
    before = {name: spark.conf.get(name, None) for name in changed}
    first = dict(map(tuple, with_row_id(spark.read.parquet(path)).select("id", "_row").collect()))
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        again = with_row_id(spark.read.parquet(path).select("id").where("id % 2 = 0"))
        assert again.columns == ["id", "_row"]
        assert dict(map(tuple, again.collect())) == {i: row for i, row in first.items() if i % 2 == 0}
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(set(first.values())) == 9000
    assert with_row_id(spark.read.parquet(path).where("id < 0")).count() == 0
