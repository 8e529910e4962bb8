"""Shared fixtures: a local Spark session, the test tables and a DuckDB checker."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("grid_hourly", "grid_zones", "grid_countries", "run_log")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("gridlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="gridlens-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no table copy with odd rows next to the test data")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(v):
    if v is None:
        return (1, "", 0)
    if isinstance(v, (tuple, list)):
        return (0, "seq", tuple(_key(x) for x in v))
    if isinstance(v, dict):
        return (0, "map", tuple(sorted((str(k), _key(x)) for k, x in v.items())))
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (0, "num", v)
    return (0, type(v).__name__, v)


def _sort_key(row):
    return tuple(_key(v) for v in row)


def assert_same_rows(actual_rows, expected_rows, ordered: bool = False, rel: float = 1e-9):
    """Compare two lists of tuples, floats within ``rel``; as multisets unless ``ordered``."""
    a = [tuple(_norm(v) for v in r) for r in actual_rows]
    e = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: widths differ"
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), f"row {i}: {ra} != {re_}"
            else:
                assert va == ve, f"row {i}: {ra} != {re_}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(folder: str, sql: str):
    return duck(folder).execute(sql).fetchall()
