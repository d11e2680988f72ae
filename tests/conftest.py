"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparison helper.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default, so the suite says clearly when it is missing.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from firelens.session import build_session

TABLES = ("fire_obs", "veg_obs", "weather_obs", "elevation_px", "landcover_px", "fire_samples",
          "sample_responses", "extract_ledger", "risk_scenarios")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="firelens-test-ckpt-")
    session = build_session("local[8]", "firelens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_rows(sql: str, data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(t):
    def one(x):
        if x is None:
            return (0, 0.0, "")
        if isinstance(x, bool):
            return (1, float(x), "")
        if isinstance(x, (int, float)):
            return (1, float(x), "")
        if x == ("nan",):
            return (2, 0.0, "")
        if isinstance(x, str):
            return (3, 0.0, x)
        return (4, 0.0, repr(x))
    return tuple(one(x) for x in t)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) if a is not None and b is not None else a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def assert_same_bag(df, sql: str, data_dir: str):
    """The Spark result equals the SQL result as a bag of rows (floats within 1e-6), same column names."""
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
