"""Shared fixtures: one local Spark session, the sample-data folder and a SQL checker."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import pytest

from cohortlens.session import local_session
from cohortlens.sources.tables import TABLE_NAMES, table_path


@pytest.fixture(scope="session")
def spark():
    session = local_session("cohortlens-tests", cores="*", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding the sample tables at several scales (sf0.001, sf0.01, sf0.1)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return str(data_root / "odd")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the raw tables registered as views; UTC session."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = table_path(base_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    """Order-insensitive comparison with a relative tolerance on numbers."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="session")
def sql_check():
    """Compare a Spark report with its reference SQL run in DuckDB."""

    def check(df, base_dir: str, sql: str, rel: float = 1e-9):
        cols, expected = duckdb_rows(base_dir, sql)
        assert cols == df.columns, (cols, df.columns)
        assert_same_rows(spark_rows(df), expected, rel)

    return check
