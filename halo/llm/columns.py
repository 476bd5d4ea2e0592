"""Column and table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters that part words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"
CHUNKS = 4096
FILE_ROW_BITS = 40  # of a row id; the bits above number the files


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Words of a text; none for a null text or one without words."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words, without building them."""
    inner = F.btrim(text, F.lit(SPACES))
    gaps = F.regexp_count(inner, F.lit(SPACE_RUN))
    return F.when(F.length(inner) > 0, gaps + 1).otherwise(0).cast("bigint")


def first_words(text: Column, count: Column) -> Column:
    """The start of a text up to the end of its ``count``-th word, white space as it is."""
    pieces = F.split(text, "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])")  # each ends with a word
    return F.array_join(F.slice(pieces, F.lit(1), count), "")


def with_row_id(df: DataFrame, name: str = "_row") -> DataFrame:
    """Number the rows of a table stored as Parquet, by file and place in the file.

    Reading the table again gives the same ids, however Spark splits its files and
    whatever executors it has then.  Other inputs must be written first.
    """
    path = F.col("_metadata.file_path")
    files = df.select(path.alias("_path")).distinct().withColumn("_file", F.row_number().over(Window.orderBy("_path")))
    placed = df.select("*", path.alias("_path"), F.col("_metadata.row_index").alias("_index"))
    row = F.shiftleft(F.col("_file").cast("bigint"), FILE_ROW_BITS) + F.col("_index")
    # One row for each file: far fewer than the files' own listing holds.
    return placed.join(F.broadcast(files), "_path").select(*df.columns, row.alias(name))


def running_total(df: DataFrame, group: Sequence[str], chunk: str, order: Sequence[str], value: str,
                  into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the earlier rows of the group.

    Rows of a group are ordered by ``chunk`` and, inside a chunk, by ``order``
    (unique there).  Only the totals of a group's chunks meet in one task; the
    rows of a large group stay spread over its chunks.
    """
    keys = [*group, chunk]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(offsets, keys)
            .withColumn(into, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_before"))
