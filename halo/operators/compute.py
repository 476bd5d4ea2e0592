"""Run user code on vertices and neighborhoods.

* :func:`vertex_predicate_udf` turns a Python predicate over ``(id, attrs)``
  into an Arrow-batched pandas UDF for center selection, for logic that no
  built-in column expression states.
* :func:`map_subgraphs` calls a Python function once per neighborhood with
  its center id, its star edges and its member-to-attributes map.  A worker
  holds one neighborhood at a time and fails with a clear message before one
  outgrows the memory it may use.
* :func:`map_subgraph_parts` is for functions whose results can be merged: a
  large neighborhood is dealt over many tasks in parts, and Spark aggregates
  merge the parts' results, so a hub of any size can be handled.
* :func:`fold_results` reduces per-neighborhood results with combiners and
  identities.  Built-in combiners run as Spark aggregates; Python combiners
  fold each partition first and then merge one partial per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Memory that one whole neighborhood may take in a Python worker that has no limit of its own.
WORKER_BYTES = 4 << 30
# Rows (members and edges) of a neighborhood that one task handles when parts can be merged.
PART_ROWS = 500_000
# Python objects of one member with attributes: its id, its map entry and its attribute list.
MEMBER_BYTES = 200
# An id in an array; a neighborhood's arrays are joined or copied once before user code gets them.
ID_BYTES = 16
# A row of the table that brings a neighborhood to Python, and what a text takes besides its characters.
ROW_BYTES, TEXT_BYTES = 50, 50

BUILTIN_COMBINERS = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}


def vertex_predicate_udf(fn: Callable[[int, list], bool]) -> Callable[[Column, Column], Column]:
    """A boolean pandas UDF over ``(id, attrs)`` that calls ``fn`` per vertex."""

    @F.pandas_udf(T.BooleanType())
    def predicate(ids: pd.Series, attrs: pd.Series) -> pd.Series:
        return pd.Series([bool(fn(int(i), list(a) if a is not None else [])) for i, a in zip(ids, attrs)],
                         dtype=bool)

    return predicate


def _subgraph_rows(members: DataFrame, star: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Members (``_edge`` false) and edge targets (``_edge`` true) of every center in one table."""
    with_attrs = "attrs" in members.columns
    m = members.select(*keys, "center", F.lit(False).alias("_edge"), F.col("member").alias("_id"),
                       *([F.col("attrs").alias("_attrs")] if with_attrs else []))
    e = star.select(*keys, "center", F.lit(True).alias("_edge"), F.col("dst").alias("_id"),
                    *([F.lit(None).cast("array<string>").alias("_attrs")] if with_attrs else []))
    return m.unionByName(e)


class BareMembers(Mapping):
    """Member map whose values are empty attribute sets: only the ids take memory."""

    def __init__(self, ids: np.ndarray):
        self._ids = np.unique(ids)

    def __len__(self) -> int:
        return len(self._ids)

    def __iter__(self) -> Iterator[int]:
        return map(int, self._ids)

    def __contains__(self, member: object) -> bool:
        at = int(np.searchsorted(self._ids, member)) if isinstance(member, (int, np.integer)) else len(self._ids)
        return at < len(self._ids) and bool(self._ids[at] == member)

    def __getitem__(self, member: int) -> list:
        if member not in self:
            raise KeyError(member)
        return []


def worker_memory(spark: SparkSession) -> int:
    """Bytes that one whole neighborhood may take in a Python worker of this session.

    An executor's Python workers share ``spark.executor.pyspark.memory`` or, without
    it, the memory overhead of the executor's container.  Half of a worker's share is left
    to Python itself.  Standalone clusters have no containers and local mode has no
    executors, so there is no such limit.
    """
    master, conf = spark.sparkContext.master, spark.sparkContext.getConf()
    standalone = master.startswith(("spark://", "local-cluster")) and not conf.get("spark.executor.pyspark.memory", "")
    if standalone or master.startswith("local") and not master.startswith("local-cluster"):
        return WORKER_BYTES
    read = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsMb
    overhead = max(384, read(conf.get("spark.executor.memory", "1g")) * float(conf.get("spark.executor.memoryOverheadFactor", "0.1")))
    shared = read(conf.get("spark.executor.pyspark.memory", conf.get("spark.executor.memoryOverhead", f"{int(overhead)}m")))
    return min(WORKER_BYTES, (shared << 20) // int(conf.get("spark.executor.cores", "1")) // 2)


class _Group:
    """Rows of one neighborhood, or of one part of it, as they arrive."""

    def __init__(self, key: tuple, center: int):
        self.key, self.center, self.bytes = key, center, 0
        self.members: list[np.ndarray] = []
        self.targets: list[np.ndarray] = []
        self.attrs: list = []

    def add(self, ids: np.ndarray, edge: np.ndarray, attrs: np.ndarray | None) -> None:
        self.members.append(ids[~edge])
        self.targets.append(ids[edge])
        self.bytes += ID_BYTES * len(ids)
        if attrs is not None:
            lists = [list(a) if a is not None else [] for a in attrs[~edge]]
            self.attrs += lists
            self.bytes += MEMBER_BYTES * len(lists) + sum(len(a) + TEXT_BYTES for names in lists for a in names if a is not None)

    def vertices(self, with_attrs: bool) -> Mapping[int, list]:
        ids = np.concatenate(self.members)
        self.members = []
        return dict(zip(ids.tolist(), self.attrs)) if with_attrs else BareMembers(ids)

    def edges(self) -> pd.DataFrame:
        targets = np.concatenate(self.targets)
        self.targets = []
        return pd.DataFrame({"src": np.full(len(targets), self.center, dtype="int64"), "dst": targets}, copy=False)


def _groups(batches: Iterator[pd.DataFrame], by: Sequence[str], max_bytes: int) -> Iterator[_Group]:
    """Runs of rows with equal ``by`` columns, joined across batches; fails above ``max_bytes``."""
    group = None
    for pdf in batches:
        if pdf.empty:
            continue
        columns = [pdf[c].to_numpy() for c in by]
        ids, edge, centers = pdf["_id"].to_numpy(), pdf["_edge"].to_numpy(dtype=bool), pdf["center"].to_numpy()
        attrs = pdf["_attrs"].to_numpy() if "_attrs" in pdf else None
        changed = np.zeros(len(pdf) - 1, dtype=bool)
        for values in columns:
            changed |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(changed) + 1), len(pdf)]
        for first, end in zip(starts, starts[1:]):
            key = tuple(values[first] for values in columns)
            if group is None or key != group.key:
                if group is not None:
                    yield group
                group = _Group(key, int(centers[first]))
            group.add(ids[first:end], edge[first:end], attrs[first:end] if attrs is not None else None)
            if group.bytes > max_bytes:
                named = ", ".join(f"{c} {v}" for c, v in zip(by, key))
                raise ValueError(f"the neighborhood of {named} is above the per-worker limit of {max_bytes} bytes")
    if group is not None:
        yield group


def _call_per_group(rows: DataFrame, by: Sequence[str], fn: Callable[[int, pd.DataFrame, Mapping], dict],
                    schema: str | T.StructType, max_bytes: int) -> DataFrame:
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    names = out_schema.fieldNames()
    with_attrs = "_attrs" in rows.columns

    def one(group: _Group) -> list:
        vertices, edges = group.vertices(with_attrs), group.edges()
        row = dict(zip(by, group.key)) | dict(fn(group.center, edges, vertices))
        return [row.get(n) for n in names]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for group in _groups(batches, by, max_bytes):
            found.append(one(group))
            if len(found) == 1000:
                yield pd.DataFrame(found, columns=names)
                found = []
        if found:
            yield pd.DataFrame(found, columns=names)

    return rows.repartition(*by).sortWithinPartitions(*by).mapInPandas(run, out_schema)


def map_subgraphs(members: DataFrame, star: DataFrame,
                  fn: Callable[[int, pd.DataFrame, Mapping], dict], schema: str | T.StructType,
                  keys: Sequence[str] | None = None, worker_bytes: int | None = None) -> DataFrame:
    """One result row per neighborhood from ``fn(center, edges, vertices)``.

    ``members(keys..., center, member[, attrs])`` gives the member map: without an
    ``attrs`` column every member gets the empty set user code receives by
    default (no attribute data is shipped to Python, and the map is a read-only
    one that stores the ids alone); pass
    ``member_attribute_maps`` for real ones.  ``star(keys..., center, dst)`` gives the
    edges as ``(src, dst)`` rows with ``src`` the center.  ``fn`` returns a dict of the
    schema's columns other than ``keys`` and ``center``.

    Rows are hash-partitioned by neighborhood and sorted within each partition, so
    a neighborhood's rows are contiguous and a worker holds one at a time.  One
    that takes more than ``worker_bytes`` (attributes counted; by default what
    :func:`worker_memory` finds) fails the job; use
    :func:`map_subgraph_parts` where results can be merged.
    """
    ks = list(keys or [])
    return _call_per_group(_subgraph_rows(members, star, ks), [*ks, "center"], fn, schema,
                           worker_memory(members.sparkSession) if worker_bytes is None else worker_bytes)


def map_subgraph_parts(members: DataFrame, star: DataFrame,
                       fn: Callable[[int, pd.DataFrame, Mapping], dict], schema: str | T.StructType,
                       merge: Sequence[Column], keys: Sequence[str] | None = None,
                       part_rows: int = PART_ROWS, worker_bytes: int | None = None) -> DataFrame:
    """Like :func:`map_subgraphs`, for results that can be merged.

    A neighborhood of more than ``part_rows`` members and edges, or of more than half
    the memory that a worker may use, is dealt over several tasks.  ``fn`` gets one part at a time: every member and every edge is in exactly
    one part, and all edges to one target are in the same.  ``merge`` are Spark aggregates over the columns of
    ``schema``; they turn the parts' rows into one row ``(keys..., center, merge...)``.
    """
    ks = list(keys or [])
    by = [*ks, "center"]
    rows = _subgraph_rows(members, star, ks)
    worker_bytes = worker_memory(members.sparkSession) if worker_bytes is None else worker_bytes
    size = F.lit(ROW_BYTES) + F.when(F.col("_edge"), 0).otherwise(MEMBER_BYTES)
    if "_attrs" in rows.columns:
        size += F.when(F.col("_attrs").isNull(), 0).otherwise(F.length(F.concat_ws("", "_attrs")) + TEXT_BYTES * F.size("_attrs"))
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / part_rows, 2 * F.sum(size) / worker_bytes))
    # Few rows: one for each neighborhood that needs more than one part.  Broadcast, they keep
    # its rows spread out; a join by center would first bring them all to one task.
    large = rows.groupBy(*by).agg(parts.alias("_parts")).where(F.col("_parts") > 1)
    dealt = (rows.join(F.broadcast(large), by, "left")
             .withColumn("_part", F.pmod(F.xxhash64("_id"), F.coalesce("_parts", F.lit(1)))).drop("_parts"))
    return _call_per_group(dealt, [*by, "_part"], fn, schema, worker_bytes).groupBy(*by).agg(*merge)


def fold_results(df: DataFrame, specs: Sequence[tuple[str, str, str | Callable, object]],
                 out_types: dict[str, str] | None = None) -> DataFrame:
    """Fold ``df`` into one row; ``specs`` are ``(out_name, column, combiner, zero)``.

    ``combiner`` is ``"sum"``, ``"max"``, ``"min"`` or ``"count"`` (Spark
    aggregates, partially aggregated in every task) or a Python function of
    two values that is associative and commutative with ``zero`` as its
    identity.  Empty input gives the zeros.
    """
    if all(isinstance(c, str) for _, _, c, _ in specs):
        aggs = []
        for name, col, comb, zero in specs:
            agg = F.count(F.lit(1)) if comb == "count" and col == "*" else BUILTIN_COMBINERS[comb](col)
            aggs.append(F.coalesce(agg, F.lit(zero)).alias(name))
        return df.agg(*aggs)
    return _fold_in_python(df, specs, out_types or {})


def _combiner(comb):
    if callable(comb):
        return comb
    return {"sum": lambda a, b: a + b, "max": max, "min": min, "count": lambda a, b: a + b}[comb]


def _fold_in_python(df, specs, out_types):
    names = [s[0] for s in specs]
    schema = T.StructType([T.StructField(n, T.StructType.fromDDL(f"v {out_types.get(n, 'bigint')}")["v"].dataType) for n in names])
    cols = sorted({c for _, c, _, _ in specs if c != "*"})

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = [zero for _, _, _, zero in specs]
        for pdf in batches:
            for i, (_, col, comb, zero) in enumerate(specs):
                if comb == "count":
                    acc[i] = acc[i] + len(pdf)
                else:
                    acc[i] = reduce(_combiner(comb), pdf[col].tolist(), acc[i])
        yield pd.DataFrame([acc], columns=names)

    partials = df.select(*cols) if cols else df.select(F.lit(1).alias("_one"))
    per_partition = partials.mapInPandas(partial, schema)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = [zero for _, _, _, zero in specs]
        for i, (name, _, comb, _) in enumerate(specs):
            c = (lambda a, b: a + b) if comb == "count" else _combiner(comb)
            acc[i] = reduce(c, pdf[name].tolist(), acc[i])
        return pd.DataFrame([acc], columns=names)

    # The identity row makes empty input fold to the zeros; one partial row
    # per input partition reaches the merge, a bounded input.
    identity = df.sparkSession.createDataFrame([tuple(zero for _, _, _, zero in specs)], schema)
    return per_partition.unionByName(identity).groupBy(F.lit(0).alias("_all")).applyInPandas(merge, schema)
