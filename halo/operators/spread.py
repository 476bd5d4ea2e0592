"""Joins on a column in which a few values are very common.

All rows of a value meet in one task, so a vertex with a tenth of all links would make
one task do a tenth of the work.  The rows of common values are therefore dealt over
parts, and the other side's rows are copied to each part; both sides then join on the
value and the part.  At most ``1 / COMMON_SHARE`` values of a column can be common, so few
rows are copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMON_SHARE = 0.002
PARTS = 32


def common_values(rows: DataFrame, *columns: str) -> list:
    """Every value that fills over ``COMMON_SHARE`` of one of the columns, perhaps with some rarer ones."""
    found = rows.freqItems(list(columns), COMMON_SHARE).first()
    return sorted({value for values in found or [] for value in values or [] if value is not None})


def _split(key: str, common: list, parts: Column, otherwise: int) -> Column:
    return F.when(F.col(key).isin(common), parts).otherwise(otherwise).cast("int")


def dealt(rows: DataFrame, key: str, by: str, common: list) -> DataFrame:
    """``rows`` with their ``part``: 0, or for a common ``key`` one that depends on ``by``."""
    return rows.withColumn("part", _split(key, common, F.pmod(F.xxhash64(by), F.lit(PARTS)), 0))


def copied(rows: DataFrame, key: str, common: list) -> DataFrame:
    """``rows`` once for every ``part`` that :func:`dealt` gives their ``key``."""
    return rows.withColumn("part", F.explode(F.sequence(F.lit(0), _split(key, common, F.lit(PARTS - 1), 0))))
