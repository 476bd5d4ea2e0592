"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from halo.session import build_session

TABLES = ["accounts", "links", "ego_file_lines", "account_flags", "flag_names", "part", "lineitem"]


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def sf(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="halo-test-")
    session = build_session(
        app="halo-tests", master="local[4]", shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    yield session
    session.stop()


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(base: str, sql: str) -> list[tuple]:
    con = duck(base)
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_matches_sql(df, base: str, sql: str):
    got = rows_of(df)
    want = sql_rows(base, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
