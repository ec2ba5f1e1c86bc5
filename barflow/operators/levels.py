"""Swing pivots and support/resistance levels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.operators.frames import across_sessions, session_window


def pivot_codes(numbered: DataFrame, before: int = 2, after: int = 2, marker_eps: float = 0.001,
                within_session: bool = False) -> DataFrame:
    """Swing pivot code per bar: 1 if its low is the frame minimum, 2 if its high
    is the frame maximum, 3 if both, else 0.

    The frame is the bar with ``before`` bars before and ``after`` after it,
    across sessions (or ``within_session``); ties count and an incomplete frame gives 0. ``marker`` is
    the chart price for codes 1 and 2.
    """
    def compute(df, w):
        frame = w.rowsBetween(-before, after)
        full = F.count(F.lit(1)).over(frame) == before + after + 1
        is_low = F.col("low") == F.min("low").over(frame)
        is_high = F.col("high") == F.max("high").over(frame)
        code = F.when(~full, 0).otherwise(
            F.when(is_low, 1).otherwise(0) + F.when(is_high, 2).otherwise(0))
        return df.withColumn("code", code.cast("int"))
    out = compute(numbered, session_window()) if within_session \
        else across_sessions(numbered, before, after, compute)
    marker = (F.when(F.col("code") == 1, F.col("low") - marker_eps)
              .when(F.col("code") == 2, F.col("high") + marker_eps))
    return out.withColumn("marker", marker)


def monotone_levels(numbered: DataFrame, before: int = 2, after: int = 2, within_session: bool = False) -> DataFrame:
    """Support bars (lows never rise into the bar and never fall out of it) and
    resistance bars (the mirror on highs); one row per bar and kind.

    Both tests need the full frame, across sessions (or ``within_session``). The level price is the turning bar's own
    low or high.
    """
    def compute(df, w):
        sup_in, sup_out, res_in, res_out = [], [], [], []
        for k in range(1, before + 1):
            # step from bar i-k to i-k+1: lows non-increasing, highs non-decreasing
            a_l = F.lag("low", k).over(w)
            b_l = F.lag("low", k - 1).over(w) if k > 1 else F.col("low")
            a_h = F.lag("high", k).over(w)
            b_h = F.lag("high", k - 1).over(w) if k > 1 else F.col("high")
            sup_in.append(a_l >= b_l)
            res_in.append(a_h <= b_h)
        for k in range(1, after + 1):
            a_l = F.lead("low", k - 1).over(w) if k > 1 else F.col("low")
            b_l = F.lead("low", k).over(w)
            a_h = F.lead("high", k - 1).over(w) if k > 1 else F.col("high")
            b_h = F.lead("high", k).over(w)
            sup_out.append(a_l <= b_l)
            res_out.append(a_h >= b_h)
        sup = F.lit(True)
        for c in sup_in + sup_out:
            sup = sup & F.coalesce(c, F.lit(False))
        res = F.lit(True)
        for c in res_in + res_out:
            res = res & F.coalesce(c, F.lit(False))
        return df.withColumn("_sup", sup).withColumn("_res", res)
    out = compute(numbered, session_window()) if within_session \
        else across_sessions(numbered, before, after, compute)
    kinds = F.array(
        F.struct(F.lit("support").alias("kind"), F.col("low").alias("price"), F.col("_sup").alias("on")),
        F.struct(F.lit("resistance").alias("kind"), F.col("high").alias("price"), F.col("_res").alias("on")),
    )
    return (
        out.select("symbol", "ts", F.explode(kinds).alias("k"))
        .filter(F.col("k.on"))
        .select("symbol", "ts", "k.kind", "k.price")
    )


def fractal_levels(numbered: DataFrame) -> DataFrame:
    """Five-bar fractals: a strict V in lows (support) or inverted V in highs
    (resistance); support wins when both hold. One row per input bar."""
    def compute(df, w):
        lo = [F.lag("low", 2).over(w), F.lag("low", 1).over(w), F.lead("low", 1).over(w), F.lead("low", 2).over(w)]
        hi = [F.lag("high", 2).over(w), F.lag("high", 1).over(w), F.lead("high", 1).over(w), F.lead("high", 2).over(w)]
        L, H = F.col("low"), F.col("high")
        sup = (L < lo[1]) & (lo[1] < lo[0]) & (L < lo[2]) & (lo[2] < lo[3])
        res = (H > hi[1]) & (hi[1] > hi[0]) & (H > hi[2]) & (hi[2] > hi[3])
        kind = F.when(F.coalesce(sup, F.lit(False)), "support").when(F.coalesce(res, F.lit(False)), "resistance")
        return df.withColumn("kind", kind)
    out = across_sessions(numbered, 2, 2, compute)
    level = F.when(F.col("kind") == "support", F.col("low")).when(F.col("kind") == "resistance", F.col("high"))
    return out.select("symbol", "ts", "seq", "kind", level.alias("level"))


def level_entries(levels: DataFrame) -> DataFrame:
    """Per symbol, distinct support prices plus distinct resistance prices.

    A price that is both appears twice. The list per symbol is bounded by the
    number of distinct prices on the tick grid, not by the length of history.
    """
    return levels.select("symbol", "kind", "price").distinct().select("symbol", "price")


def key_levels(levels: DataFrame, band: float = 0.05, gap: float = 0.01) -> DataFrame:
    """Merged levels with strength counts, near-duplicates removed.

    Entries are sorted upward. ``strength`` counts later entries ``q`` with
    ``(q-p)/p < band``; an entry is kept when it is the lowest or lies more than
    ``gap`` above the previous sorted entry, kept or not. The band is counted with
    a range frame on ``ln(price)`` (a constant width there) and tested exactly at its edge.
    """
    ent = level_entries(levels)
    order = Window.partitionBy("symbol").orderBy("price")
    # integer log-price key: a fixed-width range frame covers every entry within the band
    scale = 1_000_000
    ent = ent.withColumn("_i", F.row_number().over(order)) \
        .withColumn("_lp", F.floor(F.log(F.col("price")) * scale).cast("long"))
    edge = math.ceil(math.log1p(band) * scale)
    by_log = Window.partitionBy("symbol").orderBy("_lp")
    # counted without a look at the prices, but for the few entries right at the band's edge
    inside = F.count(F.lit(1)).over(by_log.rangeBetween(0, edge - 3)) \
        - F.row_number().over(Window.partitionBy("symbol", "_lp").orderBy("_i"))
    ent = ent.withColumn("_inside", inside) \
        .withColumn("_edge", F.collect_list("price").over(by_log.rangeBetween(edge - 2, edge + 2)))
    strength = F.col("_inside") + F.size(F.filter("_edge", lambda q: (q - F.col("price")) / F.col("price") < band))
    prev = F.lag("price", 1).over(Window.partitionBy("symbol").orderBy("_i"))  # equal prices in the order of _i
    keep = prev.isNull() | ((F.col("price") - prev) / prev > gap)
    return (
        ent.withColumn("strength", strength.cast("int")).withColumn("_keep", keep)
        .filter(F.col("_keep")).select("symbol", "price", "strength")
    )


def thin_levels(levels: DataFrame, gap: float = 0.05) -> DataFrame:
    """Greedy thinning: keep the lowest entry, then each entry at least ``gap``
    above the last kept one.

    The pass is sequential by nature, so it folds each symbol's sorted entry
    array with a JVM-side ``aggregate``; the array is bounded by the distinct
    prices of the symbol's levels.
    """
    ent = level_entries(levels)
    arr = ent.groupBy("symbol").agg(F.sort_array(F.collect_list("price")).alias("p"))
    kept = F.aggregate(
        "p",
        F.array().cast("array<double>"),
        lambda acc, x: F.when(
            (F.size(acc) == 0) | ((x - F.element_at(acc, -1)) / F.element_at(acc, -1) >= gap),
            F.concat(acc, F.array(x))).otherwise(acc),
    )
    return arr.select("symbol", F.explode(kept).alias("price"))
