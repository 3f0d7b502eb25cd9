"""Test data folders, and comparison of results with DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
MEDIUM = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")

RAW_TABLES = ("account_holders", "payments", "payment_updates", "account_closures", "saved_views")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the raw tables of ``source_dir`` as views."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    return con


def _norm(v):
    import datetime
    import decimal

    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 2)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same_rows(mine: list[tuple], theirs: list[tuple], tolerance: float = 0.011) -> None:
    assert len(mine) == len(theirs), (len(mine), len(theirs))
    for a, b in zip(mine, theirs):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tolerance, (a, b)
            else:
                assert x == y, (a, b)
