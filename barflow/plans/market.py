"""Bar analytics jobs over the stored vendor bar table.

Each job takes ``(spark, data_dir)``, reads ``price_bars`` from the folder,
builds the canonical one-minute bars and returns the result DataFrame lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import candles, indicators, sessions, signals
from barflow.operators.frames import number_bars
from barflow.session import new_run_path
from barflow.sources.bars import latest_load, load_bars
from barflow.sources.tables import read_table


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_bars(spark, data_dir, interval=1)


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_bars(_bars(spark, data_dir))


def opening_range_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    """First opening-range breakout per symbol and session, volume-confirmed."""
    return signals.opening_range_breakout(_bars(spark, data_dir), confirm_volume=True)


def opening_range_breakout_unconfirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening-range breakouts without the rising-volume test."""
    return signals.opening_range_breakout(_bars(spark, data_dir), confirm_volume=False)


def floor_pivot_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.floor_pivot_breakout(_bars(spark, data_dir))


def breakout_followthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.breakout_followthrough(_bars(spark, data_dir))


def sudden_move_trade_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.sudden_move_trade_plan(_bars(spark, data_dir))


def order_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = signals.sudden_move_trade_plan(_bars(spark, data_dir))
    return signals.order_intents(plans, read_table(spark, data_dir, "instruments"))


def sma_cross_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.sma_cross_up(_numbered(spark, data_dir))


def sma_cross_down(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.sma_cross_down(_bars(spark, data_dir))


def candle_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.candle_geometry(_bars(spark, data_dir))


def candle_pattern_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.candle_flags(_numbered(spark, data_dir)).select("symbol", "ts", *candles.FLAG_NAMES)


def pattern_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.pattern_markers(candles.candle_flags(_numbered(spark, data_dir)))


def momentum_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.momentum_patterns(_numbered(spark, data_dir))


def multi_bar_engulfing(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.multi_bar_engulfing(_numbered(spark, data_dir))


def strong_body_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.strong_body_flags(_numbered(spark, data_dir))


def sma_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.sma_indicators(_numbered(spark, data_dir))


def ema_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.ema_indicators(_numbered(spark, data_dir))


def trailing_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.trailing_ema(_bars(spark, data_dir))


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.bar_returns(_numbered(spark, data_dir))


def forward_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.forward_extremes(_bars(spark, data_dir))


def rolling_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.rolling_regression(_bars(spark, data_dir))


def opening_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.opening_levels(_bars(spark, data_dir))


def session_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_extremes(_bars(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.resample_bars(_bars(spark, data_dir), minutes=15)


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.latest_bars(_bars(spark, data_dir), n=90)


def extreme_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.extreme_bars(_bars(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.null_profile(read_table(spark, data_dir, "price_bars"))


def drop_idle_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.drop_idle_bars(_bars(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.minmax_scale(_bars(spark, data_dir))


def series_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.series_payload(_bars(spark, data_dir), n=100)


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and session, the minutes that its bar history lacks."""
    return sessions.gap_report(load_bars(spark, data_dir, interval=1))


def universe_history(spark: SparkSession, data_dir: str, symbols: list[str] | None = None, interval: int = 5,
                     start: str | None = None, end: str | None = None, period: int = 5) -> DataFrame:
    """Bars of the listed symbols (default: all instruments) from ``start`` to ``end``,
    or of the latest ``period`` dates if neither is given. Listed symbols without a
    bar in the span are written as a table beside the run."""
    if symbols is None:
        listed = read_table(spark, data_dir, "instruments").select("symbol").distinct()
    else:
        listed = spark.createDataFrame([(s,) for s in symbols], "symbol string").distinct()
    raw = read_table(spark, data_dir, "price_bars").where(F.col("interval_min") == interval)
    if start is None and end is None:
        latest = raw.select(F.to_date("bar_ts").alias("day")).distinct().orderBy(F.desc("day")).limit(period)
        start = latest.agg(F.min("day")).first()[0]
    # plain comparisons of the stored time, so that the scan can skip files
    if start is not None:
        raw = raw.where(F.col("bar_ts") >= F.lit(str(start)).cast("timestamp_ntz"))
    if end is not None:
        raw = raw.where(F.col("bar_ts") < F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz"))
    found = latest_load(raw).join(listed, "symbol", "left_semi")
    out = new_run_path(spark, "universe_history")
    listed.join(found, "symbol", "left_anti").write.parquet(f"{out}/without_bars")
    return number_bars(found).select("symbol", "ts", "session", "seq", "open", "high", "low", "close", "volume")
