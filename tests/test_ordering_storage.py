"""What storing an intermediate table leaves behind."""

from __future__ import annotations

import time

from halo.operators.ordering import SHUFFLE_CLEANUP, materialize


def shuffle_files(spark) -> set[str]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in blocks.mkString("\n").split("\n") if "/shuffle_" in name}


def test_shuffle_files_go_once_a_table_is_stored(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    stored = materialize(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    for _ in range(50):
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert stored.count() == 7 and spark.conf.get(SHUFFLE_CLEANUP) == setting
