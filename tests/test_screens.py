"""Chart screens, patterns and breakouts: hits and near misses on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators import  features, signals
from barflow.operators.frames import number_bars
from barflow.sources.bars import load_bars
from tests.test_operators import SCHEMA

DAY, HOUR = dt.date(2025, 3, 5), dt.datetime(2025, 3, 5, 15, 10)


def rows_from(spark, base: dict, changes: list[dict], schema: str):
    """One row per entry of ``changes``, named by its place, otherwise like ``base``."""
    names = [c.split()[0] for c in schema.split(", ")]
    rows = [{**base, **change, "symbol": str(i)} for i, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def passing(df) -> set[str]:
    return {r["symbol"] for r in df.collect()}


PROJECTED = "symbol string, ts timestamp_ntz, session date, close double, upper double, lower double, " \
            "sl double, sh double, nl long, pl double, ph double"
INSIDE = {"ts": HOUR, "session": DAY, "close": 10.0, "upper": 11.0, "lower": 9.0, "pl": 0.004, "ph": 0.004}


def test_only_fresh_signals_count(spark):
    df = spark.createDataFrame([(str(age), HOUR - dt.timedelta(seconds=age)) for age in (-1, 0, 300, 301)], "symbol string, ts timestamp_ntz")
    assert passing(signals.fresh_signals(df, F.lit(HOUR).cast("timestamp_ntz"))) == {"0", "300"}


def test_followthrough_of_a_breakout(spark):
    at = [dt.datetime(2025, 3, 3, h, m) for h, m in ((9, 15), (11, 0), (11, 5), (11, 10), (14, 0))]
    bars = [(99.0, 100.5, 98.0, 100.0, 10), (99.5, 99.8, 99.0, 99.5, 100), (99.0, 102.1, 98.9, 102.0, 151),
            (102.5, 103.2, 102.4, 103.0, 152), (104.0, 111.0, 104.0, 110.0, 9)]
    df = spark.createDataFrame([("AAA", t, t.date(), *b) for t, b in zip(at, bars)], SCHEMA)
    row = signals.breakout_followthrough(df).first()
    assert (row["direction"], row["price"], row["day_high"], row["day_low"]) == ("up", 103.0, 110.0, 99.0)
    assert row["follow_pct"] == pytest.approx(700 / 110)


def test_pivot_lines_equal_plain_fits(spark, sf001):
    bars = load_bars(spark, sf001)
    symbol = bars.agg(F.min("symbol")).first()[0]
    days = sorted(r[0] for r in bars.where(F.col("symbol") == symbol).select("session").distinct().collect())[:2]
    few = bars.where((F.col("symbol") == symbol) & F.col("session").isin(days)).checkpoint()
    plain = few.toPandas().sort_values("ts")
    low, high, ts = plain["low"].to_numpy(), plain["high"].to_numpy(), list(plain["ts"])
    want = {}
    for i in range(60, len(ts)):
        lows, highs = [], []
        for k in range(i - 55, i - 5):
            is_low, is_high = low[k] == low[k - 5:k + 6].min(), high[k] == high[k - 5:k + 6].max()
            if is_low != is_high:
                (lows if is_low else highs).append(k)
        if len(lows) > 1 and len(highs) > 1:
            (sl, il), (sh, ih) = np.polyfit(lows, np.trunc(low[lows]), 1), np.polyfit(highs, np.trunc(high[highs]), 1)
            want[ts[i]] = (sl, il, len(lows), sh, ih, len(highs))
    got = {r["ts"]: (r["sl"], r["il"], r["nl"], r["sh"], r["ih"], r["nh"]) for r in features.pivot_lines(number_bars(few)).collect()}
    assert len(want) > 100 and set(got) == set(want)
    for t, row in want.items():
        assert got[t] == pytest.approx(row, rel=1e-6, abs=1e-6)
    rounded = {r["ts"]: r for r in features.pivot_slope_features(number_bars(few)).collect()}
    assert len(rounded) == len(ts) - 60 and all(r["sl"] is None or r["sl"] == round(r["sl"], 3) for r in rounded.values())
