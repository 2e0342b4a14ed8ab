"""Shared fixtures: one local Spark session, the table folders and a DuckDB
connection with the stored tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["arc_catalog", "arc_readings", "feed_files", "direction_pairs"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="arcflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("arcflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01"])
def sf_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def rows_of(df_rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df_rows), key=repr)


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False):
    """The DataFrame equals the SQL result over the folder's tables, as a
    multiset (or in order), with floats compared to 9 decimals."""
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    con = duck_for(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in row) for row in res.fetchall()]
    assert names == cols, f"columns differ: {names} vs {cols}"
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
