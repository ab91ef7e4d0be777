"""Shared fixtures: one local Spark session, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from chanlake.session import build_session

TABLES = ["lake_messages", "image_files", "detector_runs", "detector_classes",
          "channel_catalog", "api_requests", "events", "documents", "embeddings"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_dir(name: str) -> str:
    """Folder of one data set below TEST_DATA_DIR: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chanlake-test-")
    session = build_session("local[4]", "chanlake-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _canon(v.asDict())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(_canon(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, columns=None):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = cur.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(_canon(r[i]) for i in idx) for r in out], names


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(actual, expected):
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs:\n spark  {x}\n oracle {y}"


def compare_with_sql(df, con, sql, columns=None):
    expected, names = rows_of_duck(con, sql, columns)
    cols = columns or names
    if columns is None:
        assert list(df.columns) == names, f"columns {df.columns} != {names}"
    actual = rows_of_spark(df, cols)
    assert_same_rows(actual, expected)
