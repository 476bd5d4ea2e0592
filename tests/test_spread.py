"""Rows of common values are dealt over parts, and joins on value and part lose none."""

from __future__ import annotations

from pyspark.sql import functions as F

from halo.operators.spread import common_values, copied, dealt


def test_links_of_a_hub_are_dealt_over_tasks(spark):
    links = spark.range(5000).select(F.when(F.col("id") < 1000, 0).otherwise(F.col("id")).alias("src"), F.col("id").alias("dst"))
    common = common_values(links, "src", "dst")
    assert 0 in common
    sizes = dealt(links, "src", "dst", common).groupBy("src", "part").count()
    assert sizes.agg(F.max("count")).first()[0] < 100
    ends = links.select("src").distinct()
    assert dealt(links, "src", "dst", common).join(copied(ends, "src", common), ["src", "part"]).count() == 5000
