"""Intraday breakout and reversal signals.

Session-level levels (opening range, floor pivots, day extremes) are computed
as window aggregates over ``(symbol, session)``, the same partitioning the
lags use, so each signal scan needs a single shuffle of the bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.functions.stats import rint_round
from barflow.operators.frames import across_sessions, session_window
from barflow.operators.sessions import clock, minute_of_day


def _ohlcv() -> tuple[Column, ...]:
    return tuple(F.col(c) for c in ("open", "high", "low", "close", "volume"))


def _session_part() -> Window:
    return Window.partitionBy("symbol", "session")


def with_opening_levels(bars: DataFrame, until=(9, 35), pivot_hour_below=11, pivot_minute_below=35) -> DataFrame:
    """Attach opening range (``or_low``/``or_high``) and floor pivots to every bar."""
    O, H, L, C, V = _ohlcv()
    part = _session_part()
    early = minute_of_day() < clock(*until)
    piv = (F.hour("ts") < pivot_hour_below) & (F.minute("ts") < pivot_minute_below)
    df = bars.withColumns({
        "or_low": F.min(F.when(early, F.least(O, C))).over(part),
        "or_high": F.max(F.when(early, F.greatest(O, C))).over(part),
        "_ph": F.max(F.when(piv, H)).over(part),
        "_pl": F.min(F.when(piv, L)).over(part),
        "_pc": F.max(F.when(piv, C)).over(part),
    })
    pp = (F.col("_pc") + F.col("_ph") + F.col("_pl")) / 3
    return df.withColumns({
        "pp": F.when(F.col("or_low").isNotNull(), pp),
        "r1": F.when(F.col("or_low").isNotNull(), 2 * pp - F.col("_pl")),
        "s1": F.when(F.col("or_low").isNotNull(), 2 * pp - F.col("_ph")),
    }).drop("_ph", "_pl", "_pc")


def level_breakout(bars: DataFrame, hi: str, lo: str, window_from=(11, 0), window_to=(15, 0),
                   confirm_volume: bool = True, body_ratio: float = 0.8) -> DataFrame:
    """First break of a session level pair per (symbol, session).

    Bars are restricted to ``[window_from, window_to)`` first and lags are taken
    among the kept bars of the session. Up: the previous bar opened below and
    closed above ``hi`` with a strong body, and this green bar opens above that
    close. Down mirrors it on ``lo``. The volume test asks for rising volume
    over the last three bars. Returns ``symbol, session, ts, direction, price``.
    """
    O, H, L, C, V = _ohlcv()
    mod = minute_of_day()
    df = bars.filter((mod >= clock(*window_from)) & (mod < clock(*window_to)))
    w = session_window()
    o1, h1, l1, c1, v1 = (F.lag(c, 1).over(w) for c in ("open", "high", "low", "close", "volume"))
    v2 = F.lag("volume", 2).over(w)
    body1, range1 = F.abs(c1 - o1), h1 - l1
    base = body1 > body_ratio * range1
    if confirm_volume:
        base = base & (V > v1) & (v1 > 1.5 * v2)
    up = base & (o1 < F.col(hi)) & (F.col(hi) < c1) & (O > c1) & (C > O)
    down = base & (o1 >= F.col(lo)) & (F.col(lo) > c1) & (O < c1) & (C < O)
    hits = df.withColumn("direction", F.when(up, "up").when(down, "down")).filter(F.col("direction").isNotNull())
    first = hits.groupBy("symbol", "session").agg(
        F.min_by(F.struct("ts", "direction", F.col("close").alias("price")), "ts").alias("s"))
    return first.select("symbol", "session", "s.ts", "s.direction", "s.price")


def opening_range_breakout(bars: DataFrame, confirm_volume: bool = True) -> DataFrame:
    """First break of the opening range (bars before 09:35) between 11:00 and 14:59."""
    return level_breakout(with_opening_levels(bars), "or_high", "or_low", confirm_volume=confirm_volume)


def floor_pivot_breakout(bars: DataFrame, confirm_volume: bool = True) -> DataFrame:
    """First break of the floor pivot ``r1`` (up) or ``s1`` (down) between 11:00 and 14:59."""
    return level_breakout(with_opening_levels(bars), "r1", "s1", confirm_volume=confirm_volume)


def breakout_followthrough(bars: DataFrame, confirm_volume: bool = True) -> DataFrame:
    """For each opening-range breakout, the later travel relative to the signal price.

    ``day_high`` is the session's highest close and ``day_low`` its lowest open.
    """
    sig = opening_range_breakout(bars, confirm_volume)
    day = bars.groupBy("symbol", "session").agg(F.max("close").alias("day_high"), F.min("open").alias("day_low"))
    df = sig.join(day, ["symbol", "session"])
    follow = (
        F.when(F.col("direction") == "up", F.try_divide(F.col("day_high") - F.col("price"), F.col("day_high")) * 100)
        .when(F.col("direction") == "down", F.try_divide(F.col("price") - F.col("day_low"), F.col("price")) * 100)
    )
    return df.select("symbol", "session", "direction", "price", "day_high", "day_low", follow.alias("follow_pct"))


def sudden_move_trade_plan(bars: DataFrame, move: float = 0.02, body_ratio: float = 0.8,
                           offset: float = 0.0045, target: float = 0.01, stop: float = 0.01) -> DataFrame:
    """Reversal entries after a sudden large candle, with entry, target and stop.

    The previous bar's body must exceed ``move`` of its high and ``body_ratio``
    of its range. Down: it was green and this bar opens below its close. Up: it
    was red and this bar opens above its close. With ``b = C1*(1-offset)``,
    down trades enter at ``b``; up trades enter at ``C1*(1+offset)`` but take
    target and stop from ``b``, as the strategy defines them. Prices are
    rounded to cents, half to even. ``rest_high``/``rest_low`` are the session
    extremes from the signal bar on.
    """
    O, H, L, C, V = _ohlcv()
    w = session_window()
    rev = Window.partitionBy("symbol", "session").orderBy(F.col("ts").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    o1, h1, l1, c1 = (F.lag(c, 1).over(w) for c in ("open", "high", "low", "close"))
    body1 = F.abs(c1 - o1)
    base = (body1 > move * h1) & (body1 > body_ratio * (h1 - l1))
    down = base & (c1 > o1) & (O < c1)
    up = base & (c1 < o1) & (O > c1)
    df = bars.withColumns({
        "rest_high": F.max(H).over(rev),
        "rest_low": F.min(L).over(rev),
        "direction": F.when(down, "down").when(up, "up"),
        "_c1": c1,
    }).filter(F.col("direction").isNotNull())
    b = F.col("_c1") * F.lit(1.0 - offset)
    is_down = F.col("direction") == "down"
    entry = F.when(is_down, b).otherwise(F.col("_c1") * F.lit(1.0 + offset))
    tgt = F.when(is_down, b * F.lit(1.0 - target)).otherwise(b * F.lit(1.0 + target))
    stp = F.when(is_down, b * F.lit(1.0 + stop)).otherwise(b * F.lit(1.0 - stop))
    return df.select(
        "symbol", "ts", "direction", F.col("open").alias("price"),
        rint_round(entry, 2).alias("entry"), rint_round(tgt, 2).alias("target"), rint_round(stp, 2).alias("stop"),
        "rest_high", "rest_low",
    )


def sma_cross_up(numbered: DataFrame, fast: int = 9, slow: int = 18, warmup: int = 100) -> DataFrame:
    """Fast mean crossing above the slow one (partial windows, across sessions)."""
    def compute(df, w):
        f = F.avg("close").over(w.rowsBetween(-(fast - 1), 0))
        s = F.avg("close").over(w.rowsBetween(-(slow - 1), 0))
        df = df.withColumn("_f", f).withColumn("_s", s)
        return df.withColumn("_pf", F.lag("_f", 1).over(w)).withColumn("_ps", F.lag("_s", 1).over(w))
    out = across_sessions(numbered, slow, 0, compute)
    hit = (F.col("_f") > F.col("_s")) & (F.col("_pf") < F.col("_ps")) & (F.col("seq") >= warmup)
    return out.filter(hit).select("symbol", "ts", F.col("close").alias("price"))


def sma_cross_down(bars: DataFrame, fast: int = 9, slow: int = 18, body_ratio: float = 0.9) -> DataFrame:
    """Fast mean crossing below the slow one on a red bar after a strong bar, per session."""
    O, H, L, C, V = _ohlcv()
    w = session_window()
    n = F.count(F.lit(1)).over(w.rowsBetween(-(slow - 1), 0))
    df = bars.withColumns({
        "_f": F.when(F.count(F.lit(1)).over(w.rowsBetween(-(fast - 1), 0)) == fast,
                     F.avg("close").over(w.rowsBetween(-(fast - 1), 0))),
        "_s": F.when(n == slow, F.avg("close").over(w.rowsBetween(-(slow - 1), 0))),
    })
    o1, h1, l1, c1 = (F.lag(c, 1).over(w) for c in ("open", "high", "low", "close"))
    df = df.withColumns({"_pf": F.lag("_f", 1).over(w), "_ps": F.lag("_s", 1).over(w),
                         "_b1": F.abs(c1 - o1), "_r1": h1 - l1})
    hit = (F.col("_f") < F.col("_s")) & (F.col("_pf") > F.col("_ps")) & (C < O) & (F.col("_b1") > body_ratio * F.col("_r1"))
    return df.filter(hit).select("symbol", "ts", F.col("open").alias("price"))


def order_intents(plans: DataFrame, instruments: DataFrame, quantity: int = 1, exchange: str = "NSE") -> DataFrame:
    """Bracket limit-order rows for trade plans; nothing is sent anywhere.

    The instrument list is a dimension; the join is left to the optimizer,
    which broadcasts it only when its measured size is below the threshold.
    """
    df = plans.join(instruments.select("symbol", "trading_symbol"), "symbol")
    return df.select(
        "symbol", "ts",
        F.when(F.col("direction") == "down", "SELL").otherwise("BUY").alias("side"),
        "trading_symbol",
        F.lit(exchange).alias("exchange"),
        F.lit("LIMIT").alias("order_type"),
        F.col("entry").alias("price"), "stop", "target",
        F.lit("DAY").alias("validity"),
        F.lit(quantity).cast("int").alias("quantity"),
    )


def fresh_signals(signals: DataFrame, as_of: Column, max_age_s: int = 300) -> DataFrame:
    """Signals at most ``max_age_s`` seconds old at ``as_of`` (and not in the future)."""
    age = F.unix_timestamp(as_of.cast("timestamp")) - F.unix_timestamp(F.col("ts").cast("timestamp"))
    return signals.filter((age >= 0) & (age <= max_age_s))
