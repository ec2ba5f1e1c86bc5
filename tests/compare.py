"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("price_bars", "index_minutes", "quote_messages", "instruments", "strategies", "portfolios",
          "allocations", "backtests")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (np.floating, float, decimal.Decimal, int, np.integer)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in cols) for _, r in df[cols].iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def close(a, b, rel: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame) -> int:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    g, e = rows(got, cols), rows(expected, cols)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs sql {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not all(close(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
    return len(g)
