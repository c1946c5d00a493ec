"""Comparing a Spark result with the same question asked of DuckDB in SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("model_runs", "hourly_shards", "published_backtests", "national_readings", "site_readings")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, _rows([tuple(r) for r in df.collect()])


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Same columns and the same multiset of rows (numbers within tolerance)."""
    cols, got = spark_rows(df)
    exp_df = duckdb_result(sql, data_dir)
    assert list(exp_df.columns) == cols, f"columns differ: {cols} vs {list(exp_df.columns)}"
    expected = _rows([tuple(r) for r in exp_df.itertuples(index=False, name=None)])
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    for g, e in zip(got, expected):
        assert all(_close(x, y, rel, abs_) for x, y in zip(g, e)), f"row differs:\n spark  {g}\n duckdb {e}"
