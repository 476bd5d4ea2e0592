"""Graph sources built from tables.

``accounts(account_id, name, attrs, created_at)`` gives the vertices and
``links(src, dst, label, seen_at)`` the observed directed edges.  The readers
select only the columns a job needs, so the Parquet scan prunes the rest, and
the filters are plain column predicates that reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halo.functions.attributes import clean_attrs


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(base, name))


def normalize_accounts(accounts: DataFrame) -> DataFrame:
    """Clean vertex table: ``(account_id, attrs)`` with a sorted distinct set."""
    return accounts.select(
        F.col("account_id").cast("bigint").alias("account_id"),
        clean_attrs("attrs").alias("attrs"),
    )


def account_vertices(accounts: DataFrame) -> DataFrame:
    """Vertices in the library's shape: ``(id, attrs)``."""
    return normalize_accounts(accounts).withColumnRenamed("account_id", "id")


def directed_edges(links: DataFrame) -> DataFrame:
    """Directed edge bag: links rows with a target, as they stand."""
    return links.where(F.col("dst").isNotNull()).select(
        F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst"))


def symmetrize(edges: DataFrame) -> DataFrame:
    """Mutual edge bag: every edge and its reverse, nothing removed.

    One scan produces both directions through a generator, instead of a union
    that would read the edge table twice.
    """
    keys = [c for c in edges.columns if c not in ("src", "dst")]
    both = F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(*keys, F.inline(both))


def mutual_edges(links: DataFrame) -> DataFrame:
    """The mutual graph's edges: each link with a target, plus its reverse."""
    return symmetrize(directed_edges(links))


def simple_undirected_edges(edges: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct undirected loop-free edges ``(u, v)`` with ``u < v``.

    Direction, repeats and any other columns are ignored; self-loops are
    dropped.  ``keys`` are graph-key columns (such as ``ego_id``) kept apart.
    """
    keys = keys or []
    return (
        edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(*keys,
                F.least("src", "dst").alias("u"),
                F.greatest("src", "dst").alias("v"))
        .distinct()
    )
