"""Price-level and trend-channel jobs over the stored vendor bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import candles, channels, levels
from barflow.operators.frames import number_bars
from barflow.sources.bars import load_bars


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_bars(load_bars(spark, data_dir, interval=1))


def swing_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot code and chart marker per bar, frames of two bars a side."""
    return levels.pivot_codes(_numbered(spark, data_dir), 2, 2).select("symbol", "ts", "code", "marker")


def monotone_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.monotone_levels(_numbered(spark, data_dir), 2, 2)


def fractal_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.fractal_levels(_numbered(spark, data_dir))


def key_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.key_levels(levels.monotone_levels(_numbered(spark, data_dir), 2, 2))


def thin_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.thin_levels(levels.monotone_levels(_numbered(spark, data_dir), 2, 2))


def grouped_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.grouped_regression(load_bars(spark, data_dir, interval=1))


def coded_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.pivot_codes(_numbered(spark, data_dir), 2, 2)


def fit_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.fit_channel(coded_bars(spark, data_dir))


def trend_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the channel fitted only from its trend anchor on: the first
    highest high when the series fell over its history, the first lowest low
    when it rose (see ``channels.trend_anchor``)."""
    return channels.fit_channel(coded_bars(spark, data_dir), anchor="trend").select(
        "symbol", "anchor", *channels.CHANNEL_COLUMNS[1:])


def _projected(spark: SparkSession, data_dir: str) -> DataFrame:
    coded = coded_bars(spark, data_dir)
    return channels.project_channel(coded, channels.fit_channel(coded))


def channel_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    return _projected(spark, data_dir).select("symbol", "ts", "seq", "close", "upper", "lower")


def channel_screen(spark: SparkSession, data_dir: str, preset: str = "both_tight") -> DataFrame:
    return channels.channel_screen(fit_channel(spark, data_dir), preset)


def flat_base_triangle_screen(spark: SparkSession, data_dir: str, hour: int = 15) -> DataFrame:
    return channels.shape_screen(_projected(spark, data_dir), "flat_base_triangle", hour)


def falling_wedge_screen(spark: SparkSession, data_dir: str, hour: int = 15) -> DataFrame:
    return channels.shape_screen(_projected(spark, data_dir), "falling_wedge", hour)


def _flagged_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    coded = coded_bars(spark, data_dir)
    flagged = candles.candle_flags(coded)
    return channels.project_channel(flagged, channels.fit_channel(coded))


def channel_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the first confirmed breakout of the channel that its bars before 13:00 form."""
    numbered = _numbered(spark, data_dir)
    return channels.session_breakouts(numbered, channels.morning_channels(numbered))


def channel_breakdown_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars breaking below their channel under each of the four presets."""
    return channels.breakdown_screen(_flagged_projection(spark, data_dir))


def triangle_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.triangle_scan(coded_bars(spark, data_dir))


def triangle_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """First triangle of each kind per session, from pivots that were confirmed by then."""
    return channels.confirmed_triangles(levels.pivot_codes(_numbered(spark, data_dir), 2, 2))
