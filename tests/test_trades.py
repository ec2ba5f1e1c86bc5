"""Trades followed to their exit, tuned exit levels and confirmed triangles."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from barflow.operators import levels, trades
from barflow.sources.bars import load_bars

BARS = "symbol string, ts timestamp_ntz, session date, open double, high double, low double, close double, volume long"


def at(minute: int, day: int = 3) -> dt.datetime:
    return dt.datetime(2025, 3, day, 10, minute)


def session(spark, prices: list[tuple[float, float, float]], symbol: str = "A"):
    """Made-up bars (high, low, close), one a minute."""
    return spark.createDataFrame([(symbol, at(i), at(i).date(), c, h, low, c, 1) for i, (h, low, c) in enumerate(prices)], BARS)


@pytest.mark.parametrize("direction, later, want", [
    ("up", [(100.5, 99.5, 100), (101.2, 100, 101)], ("target", 2, 101.0, 1.0)),
    ("up", [(100.5, 98.9, 99), (102, 100, 101)], ("stop", 1, 99.0, -1.0)),
    ("up", [(101.5, 98.5, 100)], ("stop", 1, 99.0, -1.0)),  # one bar reaches both
    ("up", [(100.9, 99.1, 100.4), (100.8, 99.2, 100.5)], ("close", 2, 100.5, 0.5)),
    ("down", [(100.9, 98.9, 99)], ("target", 1, 99.0, 1.0)),
    ("down", [(101.1, 98.9, 99)], ("stop", 1, 101.0, -1.0)),
    ("down", [(100.5, 99.5, 100.5)], ("close", 1, 100.5, -0.5)),
    ("down", [], ("none", None, None, None)),
])
def test_a_trade_ends_at_its_first_touch(spark, direction, later, want):
    bars = session(spark, [(150.0, 50.0, 100.0), *[tuple(map(float, b)) for b in later]])  # the signal's own bar doesn't count
    found = spark.createDataFrame([("r", "A", at(0).date(), at(0), direction, 100.0)],
                                  "rule string, symbol string, session date, ts timestamp_ntz, direction string, price double")
    row = trades.follow_trades(found, bars).first()
    outcome, minute, price, gain = want
    assert (row["outcome"], row["exit_ts"]) == (outcome, None if minute is None else at(minute))
    assert (row["exit_price"], row["return_pct"]) == (price and pytest.approx(price), gain and pytest.approx(gain))


@pytest.fixture(scope="module")
def stored(spark, sf001):
    bars = load_bars(spark, sf001).checkpoint()
    return bars, trades.rule_signals(bars).checkpoint()


def plain_exit(signal, bars) -> tuple:
    up, price = signal["direction"] == "up", signal["price"]
    goal, limit = (price * 1.01, price * 0.99) if up else (price * 0.99, price * 1.01)
    last = ("none", None, None)
    for b in bars:
        if b["ts"] > signal["ts"]:
            if b["low"] <= limit if up else b["high"] >= limit:
                return "stop", b["ts"], limit
            if b["high"] >= goal if up else b["low"] <= goal:
                return "target", b["ts"], goal
            last = ("close", b["ts"], b["close"])
    return last


def test_exit_levels_are_chosen_on_earlier_sessions(stored):
    bars, found = stored
    table = trades.tune_exits(found, bars).collect()
    followed = trades.follow_trades(found, bars).where("outcome <> 'none'").collect()
    days = sorted({r["session"] for r in bars.select("session").distinct().collect()})
    first_test = days[-(-(-len(days) // 10))]
    for rule in {r["rule"] for r in followed}:
        own = [r for r in table if r["rule"] == rule]
        assert len(own) == 25 and sum(r["chosen"] for r in own) == any(r["train_trades"] for r in own)
        same = next(r for r in own if (r["target_bp"], r["stop_bp"]) == (100, 100))
        gains = [r["return_pct"] for r in followed if r["rule"] == rule and r["session"] < first_test]
        assert same["train_trades"] == len(gains) and (not gains or same["train_return"] == pytest.approx(sum(gains) / len(gains)))
    late = F.col("session") >= F.lit(first_test)
    moved = bars.withColumns({c: F.when(late, F.col(c) * 3).otherwise(F.col(c)) for c in ("high", "low", "close")})
    again = trades.tune_exits(found, moved)
    assert {tuple(r)[:3] for r in again.where("chosen").collect()} == {tuple(r)[:3] for r in table if r["chosen"]}


def test_all_exit_levels_of_a_signal_agree_with_following_it(spark):
    # made-up bars of one session: the stop and the target are near each other, some bars touch both
    bars = spark.range(40).selectExpr(
        "'A' symbol", "date'2025-03-03' session", "timestamp_ntz'2025-03-03 09:15:00' + make_dt_interval(0, 0, id) ts",
        "100 + pmod(id * id * 7, 11) / 4.0 + 0.6 high", "100 - pmod(id * id * 5, 13) / 4.0 - 0.6 low", "100 + pmod(id * 3, 5) / 8.0 close") \
        .selectExpr("symbol", "session", "ts", *[f"cast({c} as double) {c}" for c in ("high", "low", "close")])
    found = bars.selectExpr("'r' rule", "symbol", "session", "ts", "explode(array('up', 'down')) direction", "close price")
    levels = (50, 100, 300)
    got = {r["ts"]: [] for r in trades.pair_gains(found, bars, levels).collect()}
    for r in trades.pair_gains(found, bars, levels).collect():
        got[r["ts"]].append([round(g, 9) for g in r["gains"]])
    assert len(got) == 39  # the last bar has none after it
    pairs = [trades.follow_trades(found, bars, t / 10000, s / 10000) for t in levels for s in levels]
    want: dict = {ts: {} for ts in got}
    for df in pairs:
        for r in df.where("outcome <> 'none'").collect():
            want[r["ts"]].setdefault(r["direction"], []).append(round(r["return_pct"], 9))
    assert {ts: sorted(v) for ts, v in got.items()} == {ts: sorted(v.values()) for ts, v in want.items()}
