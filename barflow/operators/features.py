"""Model features and forward-looking labels built from bars.

Training windows stay inside a session and rows are eligible when a full
lookback precedes them and the label horizon fits before the session ends:
``lookback <= session_seq < session_rows - horizon``. Ratio, lookback and
direction-label windows run across sessions and use halo blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.stats import line_stats, line_sums, rint_round
from barflow.operators.frames import across_sessions, number_sessions, session_window
from barflow.operators.indicators import trailing_ema_column, with_rolling_fit
from barflow.operators.levels import pivot_codes


def eligible(lookback: int = 45, horizon: int = 30) -> Column:
    return (F.col("session_seq") >= lookback) & (F.col("session_seq") < F.col("session_rows") - horizon)


def with_session_numbers(bars: DataFrame) -> DataFrame:
    if "session_seq" in bars.columns and "session_rows" in bars.columns:
        return bars
    return number_sessions(bars)


def body_windows(bars: DataFrame, n: int = 45, horizon: int = 30, min_anchor: float = 1.0,
                 require_eligible: bool = True) -> DataFrame:
    """Previous ``n`` candle bodies (close - open, oldest first) scaled by an anchor.

    The anchor is the newest of the window's last three values above
    ``min_anchor`` (signed, so falling bars never qualify); rows without one
    are dropped.
    """
    df = with_session_numbers(bars)
    w = session_window()
    vals = F.collect_list(F.col("close") - F.col("open")).over(w.rowsBetween(-n, -1))
    df = df.withColumn("_w", vals)
    if require_eligible:
        df = df.filter(eligible(n, horizon))
    df = df.filter(F.size("_w") == n)
    last3 = [F.element_at("_w", -k) for k in (1, 2, 3)]
    anchor = F.coalesce(*[F.when(v > min_anchor, v) for v in last3])
    return (
        df.withColumn("anchor", anchor)
        .filter(F.col("anchor").isNotNull())
        .withColumn("features", F.transform("_w", lambda x: x / F.col("anchor")))
        .drop("_w")
    )


def with_excursions(bars: DataFrame, points: float = 100.0, horizons=(30, 60)) -> DataFrame:
    """The columns of ``excursion_labels`` beside every bar, eligible or not."""
    df = with_session_numbers(bars)
    w = session_window()
    cols = {}
    for h in horizons:
        frame = w.rowsBetween(0, h - 1)
        cols[f"up_{h}"] = F.max("high").over(frame) - F.col("high")
        cols[f"down_{h}"] = F.col("low") - F.min("low").over(frame)
    df = df.withColumns(cols)
    flags = {}
    for h in horizons:
        flags[f"bull_{h}"] = (F.col(f"up_{h}") > points).cast("int")
        flags[f"bear_{h}"] = (F.col(f"down_{h}") > points).cast("int")
    return df.withColumns(flags)


def excursion_labels(bars: DataFrame, points: float = 100.0, horizons=(30, 60), lookback: int = 45,
                     gate: int = 30) -> DataFrame:
    """Largest move up and down over ``h`` bars starting at each eligible bar.

    ``up_h = max(high) - high`` and ``down_h = low - min(low)`` over the frame,
    cut short at the session end; ``bull_h``/``bear_h`` flag moves above
    ``points``. Only the ``gate`` horizon decides eligibility.
    """
    return with_excursions(bars, points, horizons).filter(eligible(lookback, gate))


LABEL_COLUMNS = ("up_30", "down_30", "bull_30", "bear_30", "up_60", "down_60", "bull_60", "bear_60")


def move_rows(numbered: DataFrame, n: int = 90, ahead: int = 30, points: float = 75.0, min_anchor: float = 1.0) -> DataFrame:
    """Body windows and move labels across sessions, in one pass.

    A bar is a row if ``n`` bars precede it, ``ahead`` bars follow it and one of the
    last three bodies can be the anchor (see ``body_windows``). ``bull`` and ``bear``
    flag moves above ``points`` over the ``ahead`` bars from this one on;
    ``label_session`` is the session of the last of them.
    """
    def compute(df, w):
        frame = w.rowsBetween(0, ahead - 1)
        return df.withColumns({
            "_w": F.collect_list(F.col("close") - F.col("open")).over(w.rowsBetween(-n, -1)),
            "_far": F.lead("seq", ahead).over(w),
            "label_session": F.lead("session", ahead - 1).over(w),
            "bull": (F.max("high").over(frame) - F.col("high") > points).cast("int"),
            "bear": (F.col("low") - F.min("low").over(frame) > points).cast("int"),
        })
    out = across_sessions(numbered, n, ahead, compute).filter((F.size("_w") == n) & F.col("_far").isNotNull())
    last3 = [F.element_at("_w", -k) for k in (1, 2, 3)]
    return out.withColumn("_anchor", F.coalesce(*[F.when(v > min_anchor, v) for v in last3])) \
        .filter(F.col("_anchor").isNotNull()) \
        .select("symbol", "ts", "session", "label_session", "bull", "bear",
                F.transform("_w", lambda x: x / F.col("_anchor")).alias("features"))


def summary_features(bars: DataFrame, n: int = 18, com: float = 0.9, lookback: int = 45,
                     horizon: int = 30) -> DataFrame:
    """Seven trend, range and body features per eligible bar (two decimals).

    Over the previous ``n`` bars of the session: slope and p-value of open on
    the session ordinal, ``ema_flag = open < tema < close`` with the trailing
    exponential mean, and ``range_pct``. From this bar: ``body_pct``,
    ``body_ratio`` (null on zero range) and ``green``.
    """
    df = with_session_numbers(bars)
    w = session_window()
    df = with_rolling_fit(df, w, F.col("open"), F.col("session_seq").cast("double"), n, "_sf_")
    prev = w.rowsBetween(-n, -1)
    tema = trailing_ema_column(w, n, com)
    body = F.abs(F.col("close") - F.col("open"))
    rng = F.col("high") - F.col("low")
    df = df.withColumns({
        "_tema": tema,
        "_rh": F.max("high").over(prev),
        "_rl": F.min("low").over(prev),
    }).filter(eligible(lookback, horizon))
    return df.select(
        "symbol", "ts",
        rint_round(F.col("_sf_slope"), 2).alias("slope"),
        rint_round(F.col("_sf_p_value"), 2).alias("p_value"),
        ((F.col("open") < F.col("_tema")) & (F.col("_tema") < F.col("close"))).cast("int").alias("ema_flag"),
        rint_round(F.try_divide(F.col("_rh") - F.col("_rl"), F.col("open")) * 100, 2).alias("range_pct"),
        rint_round(F.try_divide(body, F.col("open")) * 100, 2).alias("body_pct"),
        rint_round(F.when(rng != 0, F.try_divide(body, rng)), 2).alias("body_ratio"),
        (F.col("close") > F.col("open")).cast("int").alias("green"),
    )


def ratio_windows(numbered: DataFrame, n: int = 60, col: str = "open") -> DataFrame:
    """Previous ``n`` values (across sessions), each divided by the oldest."""
    def compute(df, w):
        return df.withColumn("_w", F.collect_list(col).over(w.rowsBetween(-n, -1)))
    out = across_sessions(numbered, n, 0, compute).filter(F.size("_w") == n)
    return out.select("symbol", "ts", F.transform("_w", lambda x: F.try_divide(x, F.element_at("_w", 1)))
                      .alias("features"))


def lookback_windows(numbered: DataFrame, n: int = 60, col: str = "close") -> DataFrame:
    """Previous ``n`` values oldest first (across sessions), with this value as target."""
    def compute(df, w):
        return df.withColumn("window", F.collect_list(col).over(w.rowsBetween(-n, -1)))
    out = across_sessions(numbered, n, 0, compute).filter(F.size("window") == n)
    return out.select("symbol", "ts", "window", F.col(col).alias("target"))


def _moves_ahead(w, horizon: int) -> dict[str, Column]:
    """What ``_direction`` looks at: the extremes of ``horizon`` bars and, if there are as many, the last one."""
    frame = w.rowsBetween(0, horizon - 1)
    return {"_mh": F.max("high").over(frame), "_ml": F.min("low").over(frame), "_far": F.lead("seq", horizon - 1).over(w)}


def _direction(pct: float) -> Column:
    down = F.try_divide(F.col("low") - F.col("_ml"), F.col("low")) > pct
    up = F.try_divide(F.col("_mh"), F.col("high")) > 1 + pct
    return F.when(down, 2).when(up, 1).otherwise(0).cast("int").alias("label")


def direction_label(numbered: DataFrame, horizon: int = 60, pct: float = 0.003) -> DataFrame:
    """Three-class label over ``horizon`` bars starting here (across sessions):
    2 for a drop deeper than ``pct``, else 1 for a rise above it, else 0."""
    out = across_sessions(numbered, 0, horizon - 1, lambda df, w: df.withColumns(_moves_ahead(w, horizon)))
    return out.filter(F.col("_far").isNotNull()).select("symbol", "ts", _direction(pct))


def direction_rows(numbered: DataFrame, n: int = 60, horizon: int = 60, pct: float = 0.003) -> DataFrame:
    """``ratio_windows`` of the opens with their ``direction_label``, in one pass over the bars.

    Which bars are rows follows from their place in the history, so counting the rows builds no windows.
    """
    def compute(df, w):
        return df.withColumns({"_w": F.collect_list("open").over(w.rowsBetween(-n, -1)), **_moves_ahead(w, horizon)})
    out = across_sessions(numbered, n, horizon - 1, compute).filter((F.col("seq") >= n) & F.col("_far").isNotNull())
    return out.select("symbol", "ts", F.transform("_w", lambda x: F.try_divide(x, F.element_at("_w", 1)))
                      .alias("features"), _direction(pct))


def exclusive_move_label(labels: DataFrame) -> DataFrame:
    """``bull_30 + 2*bear_30`` with rows holding both flags dropped; ``binary_up``
    is the one-direction form (null for label 2)."""
    lab = (F.col("bull_30") + 2 * F.col("bear_30")).cast("int")
    return labels.withColumn("label", lab).filter(F.col("label") < 3).withColumn(
        "binary_up", F.when(F.col("label") == 1, 1).when(F.col("label") == 0, 0).cast("int"))


def _lines_inside(coded: DataFrame, n: int, pivot: int) -> DataFrame:
    """Lines through the pivot lows and highs inside the previous ``n`` bars, for bars with that
    many. Only pivots whose whole frame of ``pivot`` bars a side lies inside count."""
    def compute(df, w):
        frame = w.rowsBetween(-(n - pivot), -(pivot + 1))
        x = F.col("seq").cast("double")
        df = df.select("*", *line_sums(F.when(F.col("code") == 1, F.col("low")), x, "_pl_", frame),
                       *line_sums(F.when(F.col("code") == 2, F.col("high")), x, "_ph_", frame),
                       F.count(F.lit(1)).over(w.rowsBetween(-n, -1)).alias("_avail"))
        lo, hi = line_stats("_pl_"), line_stats("_ph_")
        return df.withColumns({
            "sl": lo["slope"], "il": lo["intercept"], "pl": rint_round(lo["p_value"], 3), "nl": F.col("_pl_n"),
            "sh": hi["slope"], "ih": hi["intercept"], "ph": rint_round(hi["p_value"], 3), "nh": F.col("_ph_n"),
        })
    return across_sessions(coded, n, 0, compute).filter(F.col("_avail") == n)


def _whole_prices(bars: DataFrame) -> DataFrame:
    return bars.withColumns({c: F.col(c).cast("long").cast("double") for c in ("low", "high")})


def pivot_slope_features(numbered: DataFrame, n: int = 60, pivot: int = 5) -> DataFrame:
    """Lines through pivot lows and highs found inside the previous ``n`` bars, after
    prices were cut to whole units. Slopes and p-values get three decimals."""
    out = _lines_inside(pivot_codes(_whole_prices(numbered), pivot, pivot).drop("marker"), n, pivot)
    return out.select("symbol", "ts", rint_round(F.col("sl"), 3).alias("sl"), "il", "pl",
                      rint_round(F.col("sh"), 3).alias("sh"), "ih", "ph")


def pivot_lines(numbered: DataFrame, n: int = 60, pivot: int = 5) -> DataFrame:
    """Like ``pivot_slope_features``, but pivots are found on full prices, lines aren't
    rounded, and a bar needs two pivots on either side."""
    out = _lines_inside(_whole_prices(pivot_codes(numbered, pivot, pivot).drop("marker")), n, pivot)
    return out.filter((F.col("nl") >= 2) & (F.col("nh") >= 2)) \
        .select("symbol", "ts", "sl", "il", "pl", "nl", "sh", "ih", "ph", "nh")
