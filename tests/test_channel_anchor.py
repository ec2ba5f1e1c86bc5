"""Trend anchors, anchored channel fits and min scaling against direct computation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from barflow.operators import sessions


def _direct_anchor(g: pd.DataFrame, mode: str) -> int:
    g = g.sort_values("seq").reset_index(drop=True)
    if mode == "all":
        return 0
    if mode == "highest_low":
        return max(int(g.index[g["low"] == g["low"].max()][0]) - 1, 0)
    if len(g) < 4:
        return 0
    sma = g["close"].rolling(5, min_periods=2).mean()
    first, last = sma.iloc[3], sma.iloc[-1]
    if first > last:
        return int(g.index[g["high"] == g["high"].max()][0])
    if first < last:
        return int(g.index[g["low"] == g["low"].min()][0])
    return 0


def _bars():
    rng = np.random.default_rng(9)
    rows = []
    shapes = {
        "FALL": np.linspace(120, 80, 40),
        "RISE": np.linspace(80, 120, 40),
        "FLAT": np.full(12, 50.0),
        "SHORT": np.array([10.0, 11.0, 9.0]),
        "WAVE": 100 + 5 * np.sin(np.arange(60) / 4),
    }
    for sym, path in shapes.items():
        for i, c in enumerate(path):
            jig = 0.0 if sym == "FLAT" else float(rng.normal(0, 0.5))
            high = c + abs(jig) + 0.3 if sym != "FLAT" else c
            low = c - abs(jig) - 0.3 if sym != "FLAT" else c
            code = 1 if i % 5 == 1 else (2 if i % 5 == 3 else 0)
            rows.append((sym, i, float(c + jig), float(high), float(low), 1000 + i, code))
    return pd.DataFrame(rows, columns=["symbol", "seq", "close", "high", "low", "volume", "code"])


def test_scale_by_min(spark):
    df = spark.createDataFrame(
        [("A", 1, 2.0), ("A", 2, 4.0), ("A", 3, None), ("B", 1, -2.0), ("B", 2, 3.0),
         ("C", 1, 0.0), ("C", 2, 5.0), ("D", 1, float("nan")), ("D", 2, 4.0)],
        "symbol string, n int, x double")
    got = {(r["symbol"], r["n"]): r["scaled"] for r in sessions.scale_by_min(df, "x").collect()}
    assert got[("A", 1)] == 1.0 and got[("A", 2)] == 2.0 and got[("A", 3)] is None
    assert got[("B", 1)] == 1.0 and got[("B", 2)] == -1.5
    assert got[("C", 1)] is None and got[("C", 2)] is None
    assert got[("D", 1)] is None and got[("D", 2)] == 1.0
