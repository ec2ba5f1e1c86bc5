"""Per-session and per-symbol summaries of bars, resampling and row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.sources.bars import PRICE_COLUMNS


def minute_of_day(col: str = "ts") -> Column:
    return F.hour(col) * 60 + F.minute(col)


def clock(hh: int, mm: int) -> int:
    return hh * 60 + mm


def opening_levels(bars: DataFrame, until: tuple[int, int] = (9, 35),
                   pivot_hour_below: int = 11, pivot_minute_below: int = 35) -> DataFrame:
    """Opening range and floor pivots per (symbol, session).

    The opening range spans bars starting before ``until``; bodies only
    (``least/greatest(open, close)``). Floor pivots use bars whose hour is
    below ``pivot_hour_below`` and whose minute is below ``pivot_minute_below``
    (hour and minute are tested separately): ``pp=(c+h+l)/3``, ``r1=2pp-l``,
    ``s1=2pp-h`` with ``c`` the highest close. Sessions without opening bars
    give no row.
    """
    early = minute_of_day() < clock(*until)
    piv = (F.hour("ts") < pivot_hour_below) & (F.minute("ts") < pivot_minute_below)
    agg = bars.groupBy("symbol", "session").agg(
        F.min(F.when(early, F.least("open", "close"))).alias("or_low"),
        F.max(F.when(early, F.greatest("open", "close"))).alias("or_high"),
        F.max(F.when(piv, F.col("high"))).alias("_h"),
        F.min(F.when(piv, F.col("low"))).alias("_l"),
        F.max(F.when(piv, F.col("close"))).alias("_c"),
        F.count_if(early).alias("_early"),
    ).filter(F.col("_early") > 0)
    pp = (F.col("_c") + F.col("_h") + F.col("_l")) / 3
    return agg.select(
        "symbol", "session", "or_low", "or_high",
        pp.alias("pp"), (2 * pp - F.col("_l")).alias("r1"), (2 * pp - F.col("_h")).alias("s1"),
    )


def session_extremes(bars: DataFrame) -> DataFrame:
    """Per (symbol, session): lowest open, highest close, range extremes and day move."""
    agg = bars.groupBy("symbol", "session").agg(
        F.min("open").alias("day_low_open"),
        F.max("close").alias("day_high_close"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.min("open").alias("min_open"),
    )
    return agg.withColumn(
        "move", F.when(F.col("min_open") != 0, F.try_divide(F.col("max_high") - F.col("min_low"), F.col("min_open"))))


def resample_bars(bars: DataFrame, minutes: int = 15, origin: tuple[int, int] = (9, 15)) -> DataFrame:
    """Longer bars from one-minute bars: buckets of ``minutes`` anchored at ``origin``
    each session. Aggregates are partial-aggregation friendly (``min_by``/``max_by``)."""
    start = clock(*origin)
    offset = F.floor((minute_of_day() - start) / minutes) * minutes + start
    bucket = F.timestamp_add("MINUTE", offset, F.col("session").cast("timestamp_ntz"))
    return (
        bars.withColumn("bucket", bucket)
        .groupBy("symbol", "bucket")
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
    )


def latest_bars(bars: DataFrame, n: int = 90) -> DataFrame:
    """The ``n`` most recent bars of each symbol, ``rank`` 1 for the latest.

    A rank filter over a window lets Spark apply a per-partition top-``n``
    limit before the shuffle, so a long history never moves whole.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return (
        bars.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("symbol", "ts", *PRICE_COLUMNS, "volume", "rank")
    )


def extreme_bars(bars: DataFrame) -> DataFrame:
    """Per symbol, the highest high and lowest low with the first bar reaching each."""
    return bars.groupBy("symbol").agg(
        F.max("high").alias("max_high"),
        F.min_by("ts", F.struct(-F.col("high"), F.col("ts"))).alias("high_ts"),
        F.min("low").alias("min_low"),
        F.min_by("ts", F.struct(F.col("low"), F.col("ts"))).alias("low_ts"),
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN for floating columns), one row per column."""
    floating = {f.name for f in raw.schema.fields if f.dataType.typeName() in ("double", "float")}
    counts = [
        F.count_if(F.col(c).isNull() | (F.isnan(F.col(c)) if c in floating else F.lit(False))).alias(c)
        for c in raw.columns
    ]
    wide = raw.agg(*counts)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("missing")) for c in raw.columns
    ])).alias("r")).select("r.*")


def drop_idle_bars(bars: DataFrame) -> DataFrame:
    """Bars with trading only (volume > 0), renumbered per symbol."""
    from barflow.operators.frames import number_bars

    active = bars.filter(F.col("volume") > 0)
    return number_bars(active).select("symbol", "ts", "seq", *PRICE_COLUMNS, "volume")


def minmax_scale(bars: DataFrame, col: str = "close") -> DataFrame:
    """Scale each symbol's series to [0, 1] by its own extremes, with the inverse."""
    stats = bars.groupBy("symbol").agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    df = bars.join(stats, "symbol")
    width = F.col("_hi") - F.col("_lo")
    scaled = F.when(width == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(col) - F.col("_lo"), width))
    return df.withColumn("scaled", scaled).withColumn(
        "restored", F.col("scaled") * width + F.col("_lo")).select("symbol", "ts", "scaled", "restored")


def scale_by_min(rows: DataFrame, col: str, keys=("symbol",), out: str = "scaled") -> DataFrame:
    """Each value divided by the smallest value of its key, ignoring nulls and
    NaN; a negative minimum flips the sign, a zero minimum gives null."""
    usable = F.when(~F.isnan(col), F.col(col))
    stats = rows.groupBy(*keys).agg(F.min(usable).alias("_min"))
    return rows.join(stats, list(keys)).withColumn(out, F.try_divide(usable, F.col("_min"))).drop("_min")


def series_payload(bars: DataFrame, n: int = 100) -> DataFrame:
    """Per symbol, JSON arrays of its latest ``n`` bar times, closes and volumes, newest first."""
    last = latest_bars(bars, n)
    agg = last.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), F.col("ts"), F.col("close"), F.col("volume")))).alias("r"))
    return agg.select(
        "symbol",
        F.to_json(F.transform("r", lambda x: F.date_format(x["ts"], "yyyy-MM-dd'T'HH:mm:ss"))).alias("times"),
        F.to_json(F.transform("r", lambda x: x["close"])).alias("closes"),
        F.to_json(F.transform("r", lambda x: x["volume"])).alias("volumes"),
    )


def gap_report(bars: DataFrame) -> DataFrame:
    """How many minutes of each session a symbol lacks, and where.

    A session's minutes are those that any symbol has. Every symbol is reported for
    every session of ``bars``, also where it has no bar at all.
    """
    own = bars.select("symbol", "session", "ts").distinct()
    minutes = own.select("session", "ts").distinct().withColumn(
        "_i", F.row_number().over(Window.partitionBy("session").orderBy("ts")) - 1)
    calendar = minutes.groupBy("session").agg(F.array_sort(F.collect_list("ts")).alias("_minutes"))
    before = F.lag("_i", 1, -1).over(Window.partitionBy("symbol", "session").orderBy("ts"))
    gap = F.col("_i") - F.col("_before") - 1
    held = own.join(minutes, ["session", "ts"]).withColumn("_before", before).groupBy("symbol", "session").agg(
        F.count("*").alias("_n"), F.max("_i").alias("_last"), F.count_if(gap > 0).alias("_gaps"),
        F.max(gap).alias("_longest"), F.min(F.when(gap > 0, F.col("_before") + 1)).alias("_first"))
    # one array with the days of the calendar, for each symbol
    days = own.agg(F.collect_set("session")).scalar()
    pairs = own.select("symbol").distinct().withColumn("session", F.explode(days))
    expected = F.size("_minutes").cast("bigint")
    tail = expected - 1 - F.coalesce("_last", F.lit(-1))
    first = F.coalesce("_first", F.when(tail > 0, F.coalesce("_last", F.lit(-1)) + 1))
    return pairs.join(calendar, "session").join(held, ["symbol", "session"], "left").select(
        "symbol", "session", expected.alias("expected"), (expected - F.coalesce("_n", F.lit(0))).alias("missing"),
        (F.coalesce("_gaps", F.lit(0)) + (tail > 0).cast("bigint")).alias("gaps"),
        F.greatest(F.coalesce("_longest", F.lit(0)), tail).cast("bigint").alias("longest_gap"),
        F.get("_minutes", first.cast("int")).alias("first_missing"))
