"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pyarrow.parquet as pq

TABLES = ("results", "pyramid_results", "season_rows", "payloads", "payload_texts", "competitions")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        return value.tz_convert(None).to_pydatetime() if value.tzinfo else value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return value


def rows(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), repr(v) if isinstance(v, tuple) else v if v is not None else 0) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        if g != w:
            raise AssertionError(f"row {i} differs:\n spark  {g}\n duckdb {w}")


def stored_rows(path: str, *columns: str) -> list[tuple]:
    """Values of a stored table in the order of its files and their rows."""
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    tables = [pq.read_table(os.path.join(path, f), columns=list(columns)) for f in files]
    return [tuple(r[c] for c in columns) for t in tables for r in t.to_pylist()]
