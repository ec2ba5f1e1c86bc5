"""Following signals to their exit: target, stop or the end of the session.

A session's later bars are gathered once into one row per symbol and session, which has
a bounded size. Each signal then searches them for the first bar that touches one of
its levels, so signals and bars are never paired.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators import signals
from barflow.operators.frames import number_bars


def rule_signals(bars: DataFrame) -> DataFrame:
    """``rule``, ``symbol``, ``session``, ``ts``, ``direction`` and ``price`` of every signal of the five rules."""
    def named(rule: str, found: DataFrame, direction: str | None = None) -> DataFrame:
        side = F.lit(direction) if direction else F.col("direction")
        return found.select(F.lit(rule).alias("rule"), "symbol", F.to_date("ts").alias("session"), "ts",
                            side.alias("direction"), "price")

    return reduce(DataFrame.unionByName, [
        named("opening_range_breakout", signals.opening_range_breakout(bars)),
        named("floor_pivot_breakout", signals.floor_pivot_breakout(bars)),
        named("sudden_move_trade_plan", signals.sudden_move_trade_plan(bars)),
        named("sma_cross_up", signals.sma_cross_up(number_bars(bars)), "up"),
        named("sma_cross_down", signals.sma_cross_down(bars), "down")])


def session_paths(bars: DataFrame) -> DataFrame:
    """``symbol``, ``session`` and its bars in order as ``path``."""
    bar = F.struct("ts", "high", "low", "close")
    return bars.groupBy("symbol", "session").agg(F.sort_array(F.collect_list(bar)).alias("path"))


def exit_of(target: Column, stop: Column) -> Column:
    """How a trade of ``direction``, opened at ``price`` on bar ``ts`` of ``path``, ends:
    ``outcome``, ``exit_ts``, ``exit_price`` and ``return_pct``.

    ``target`` and ``stop`` are distances as shares of the price. The first later bar that
    reaches a level ends the trade; on a bar that reaches both the stop counts. Without
    one the session's last bar closes it, and without a later bar there is no exit.
    """
    price, up = F.col("price"), F.col("direction") == "up"
    goal = price * F.when(up, 1 + target).otherwise(1 - target)
    limit = price * F.when(up, 1 - stop).otherwise(1 + stop)

    def stopped(b: Column) -> Column:
        return F.when(up, b["low"] <= limit).otherwise(b["high"] >= limit)

    def reached(b: Column) -> Column:
        return F.when(up, b["high"] >= goal).otherwise(b["low"] <= goal)

    later = F.filter("path", lambda b: b["ts"] > F.col("ts"))

    def close(bars: Column) -> Column:
        touch, last = F.get(F.filter(bars, lambda b: stopped(b) | reached(b)), F.lit(0)), F.try_element_at(bars, F.lit(-1))
        outcome = F.when(touch.isNotNull(), F.when(stopped(touch), "stop").otherwise("target")) \
            .when(last.isNotNull(), "close").otherwise("none")
        paid = F.when(touch.isNull(), last["close"]).when(stopped(touch), limit).otherwise(goal)
        gain = (paid / price - 1) * 100
        return F.struct(outcome.alias("outcome"), F.coalesce(touch["ts"], last["ts"]).alias("exit_ts"),
                        paid.alias("exit_price"), F.when(up, gain).otherwise(-gain).alias("return_pct"))

    # bound to a variable, so that the path is filtered once
    return F.get(F.transform(F.array(later), close), F.lit(0))


def follow_trades(found: DataFrame, bars: DataFrame, target: float = 0.01, stop: float = 0.01) -> DataFrame:
    """Signals with the exit of their trade (see ``exit_of``)."""
    return found.join(session_paths(bars), ["symbol", "session"]).select(
        "rule", "symbol", "session", "ts", "direction", "price", exit_of(F.lit(target), F.lit(stop)).alias("exit")) \
        .select("rule", "symbol", "session", "ts", "direction", "price", "exit.*")


def trade_summary(trades: DataFrame) -> DataFrame:
    """Trades, share of targets and mean return per rule and direction."""
    return trades.groupBy("rule", "direction").agg(
        F.count("*").alias("trades"), F.avg((F.col("outcome") == "target").cast("int")).alias("target_share"),
        F.avg("return_pct").alias("mean_return"))


def _gains(later: dict[str, np.ndarray], up: bool, price: float, shares: np.ndarray) -> np.ndarray:
    """Percent gained by a trade over the bars ``later``, for every pair of target and stop distance
    in ``shares`` (targets vary slowest), by the rules of ``exit_of``."""
    highest, lowest = np.maximum.accumulate(later["high"]), np.minimum.accumulate(later["low"])
    over, under = price * (1 + shares), price * (1 - shares)
    # a level is first reached where the running extreme passes it
    rise, fall = np.searchsorted(highest, over), np.searchsorted(-lowest, -under)
    goal, limit, won, lost = (over, under, rise, fall) if up else (under, over, fall, rise)
    won, lost, bars = won[:, None], lost[None, :], len(highest)
    paid = np.where((lost <= won) & (lost < bars), limit[None, :], np.where(won < bars, goal[:, None], later["close"][-1]))
    gain = (paid / price - 1) * 100
    return (gain if up else -gain).ravel()


def pair_gains(found: DataFrame, bars: DataFrame, levels: tuple[int, ...]) -> DataFrame:
    """``rule``, ``session``, ``ts`` and ``gains`` of each signal with a later bar: what its trade returns for every
    pair of target and stop distance. A task holds one symbol's session, and searches it once per signal."""
    shares = np.array(levels) / 10000

    def fn(signals: pd.DataFrame, session: pd.DataFrame) -> pd.DataFrame:
        session = session.sort_values("ts")
        times, prices = session["ts"].to_numpy(), {c: session[c].to_numpy() for c in ("high", "low", "close")}
        begins = np.searchsorted(times, signals["ts"].to_numpy(), side="right")
        rows = [(rule, day, ts, _gains({c: v[k:] for c, v in prices.items()}, direction == "up", price, shares))
                for (rule, day, ts, direction, price), k in zip(
                    signals[["rule", "session", "ts", "direction", "price"]].itertuples(index=False), begins) if k < len(times)]
        return pd.DataFrame(rows, columns=["rule", "session", "ts", "gains"])

    keys = ["symbol", "session"]
    return found.select(*keys, "rule", "ts", "direction", "price").groupBy(*keys).cogroup(
        bars.select(*keys, "ts", "high", "low", "close").groupBy(*keys)).applyInPandas(
            fn, "rule string, session date, ts timestamp_ntz, gains array<double>")


def tune_exits(found: DataFrame, bars: DataFrame, levels: tuple[int, ...] = (50, 100, 150, 200, 300),
               save: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Every pair of target and stop distance (in hundredths of a percent) per rule:
    trades and mean return on earlier sessions and on the last tenth of them.

    ``chosen`` marks a rule's best pair on the earlier sessions alone (rounded to six
    decimals; ties: the smaller stop, then the smaller target). Signals without a later
    bar are left out. ``save`` may store the table before the choice is made from it.
    """
    days = [r[0] for r in bars.select("session").distinct().orderBy("session").collect()]  # one row per calendar day
    first_test = days[len(days) - -(-len(days) // 10)] if days else None
    test, pairs = F.col("session") >= F.lit(first_test), [(t, s) for t in levels for s in levels]

    def mean(k: int, rows: Column) -> Column:
        gain = F.get("gains", F.lit(k))
        return F.avg(F.when(rows & ~F.isnan(gain), gain))

    # one row per rule with the means of all pairs, so that no signal is copied for each pair
    wide = pair_gains(found, bars, levels).groupBy("rule").agg(
        F.count_if(~test).alias("train_trades"), F.count_if(test).alias("test_trades"),
        F.array(*[F.struct(F.lit(t).alias("target_bp"), F.lit(s).alias("stop_bp"), mean(k, ~test).alias("train_return"),
                           mean(k, test).alias("test_return")) for k, (t, s) in enumerate(pairs)]).alias("pairs"))
    table = save(wide.select("rule", "train_trades", "test_trades", F.inline("pairs")).select(
        "rule", "target_bp", "stop_bp", "train_trades", "train_return", "test_trades", "test_return"))
    best = table.where("train_trades > 0").groupBy("rule").agg(F.min(F.struct(
        (-F.round("train_return", 6)).alias("less"), "stop_bp", "target_bp")).alias("best"))
    return table.join(best, "rule", "left").withColumn("chosen", F.coalesce(
        (F.col("best.target_bp") == F.col("target_bp")) & (F.col("best.stop_bp") == F.col("stop_bp")), F.lit(False))).drop("best")


def taken_trades(trades: DataFrame, capital: float = 100_000.0) -> DataFrame:
    """The trades that an account per rule and symbol can take one at a time, with its ``capital`` after each.

    A trade is skipped while another is open. Trades end within their session, so the choice is
    made session by session. Each trade stakes the whole account.
    """
    trade = F.struct("ts", "exit_ts", "direction", "price", "outcome", "exit_price", "return_pct")
    day = trades.where("outcome <> 'none'").groupBy("rule", "symbol", "session").agg(F.sort_array(F.collect_list(trade)).alias("all"))
    taken = F.aggregate("all", F.slice("all", 1, 1), lambda held, t: F.when(
        t["ts"] > F.element_at(held, -1)["exit_ts"], F.concat(held, F.array(t))).otherwise(held))
    so_far = Window.partitionBy("rule", "symbol").orderBy("ts")
    return day.select("rule", "symbol", "session", F.inline(taken)).withColumn(
        "capital", capital * F.exp(F.sum(F.log1p(F.col("return_pct") / 100)).over(so_far)))


def account_results(taken: DataFrame, sessions: DataFrame, capital: float = 100_000.0) -> DataFrame:
    """One stored-backtest row per rule and symbol from ``taken_trades``.

    ``sessions`` has the ``symbol`` and ``session`` of all bars. The Sharpe ratio is that of
    the gains per session, also those without a trade, over 252 sessions a year.
    """
    order = Window.partitionBy("rule", "symbol").orderBy("ts")
    fall = F.col("capital") / F.greatest(F.lit(capital), F.max("capital").over(order)) - 1
    runs = taken.withColumn("fall", fall * 100).groupBy("rule", "symbol").agg(
        F.max_by("capital", "ts").alias("final_capital"), F.least(F.lit(0.0), F.min("fall")).alias("max_drawdown"),
        F.count("*").alias("total_trades"), F.count_if(F.col("return_pct") > 0).alias("winning_trades"))
    gains = taken.groupBy("rule", "symbol", "session").agg(
        (F.exp(F.sum(F.log1p(F.col("return_pct") / 100))) - 1).alias("gain"))
    daily = runs.select("rule", "symbol").join(sessions.select("symbol", "session").distinct(), "symbol") \
        .join(gains, ["rule", "symbol", "session"], "left").withColumn("gain", F.coalesce("gain", F.lit(0.0)))
    spread = F.stddev_samp("gain")
    ratios = daily.groupBy("rule", "symbol").agg(
        F.min("session").alias("start_date"), F.max("session").alias("end_date"),
        F.when(spread > 0, F.avg("gain") / spread * F.sqrt(F.lit(252.0))).alias("sharpe_ratio"))
    return runs.join(ratios, ["rule", "symbol"]).select(
        "rule", "symbol", "start_date", "end_date", "final_capital", "max_drawdown", "sharpe_ratio", "total_trades", "winning_trades")
