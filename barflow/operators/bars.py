"""Projections, filters and set operations on bar tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.sessions import clock, minute_of_day

# Column names used by vendor downloads and by index feeds, mapped to bar columns.
VENDOR_COLUMNS = {"Datetime": "ts", "Open": "open", "High": "high", "Low": "low", "Close": "close",
                  "Volume": "volume", "equity": "symbol", "candleid": "seq"}
INDEX_COLUMNS = {"into": "open", "inth": "high", "intl": "low", "intc": "close"}


def normalize_bars(df: DataFrame, mapping: dict[str, str] | None = None, zone: str | None = None) -> DataFrame:
    """Rename vendor columns, cast prices to double and keep local wall time.

    ``zone`` converts a zoned timestamp to that zone's wall time (``timestamp_ntz``).
    """
    mapping = {**VENDOR_COLUMNS, **INDEX_COLUMNS, **(mapping or {})}
    out = df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
    casts = {c: F.col(c).try_cast("double") for c in ("open", "high", "low", "close") if c in out.columns}
    if "volume" in out.columns:
        casts["volume"] = F.col("volume").try_cast("long")
    out = out.withColumns(casts)
    if zone and "ts" in out.columns:
        tz_here = out.sparkSession.conf.get("spark.sql.session.timeZone")
        out = out.withColumn("ts", F.convert_timezone(F.lit(tz_here), F.lit(zone),
                                                      F.col("ts").cast("timestamp").cast("timestamp_ntz")))
    if "ts" in out.columns and "session" not in out.columns:
        out = out.withColumn("session", F.to_date("ts"))
    return out


def filter_time_of_day(df: DataFrame, start: tuple[int, int] | None = None, end: tuple[int, int] | None = None,
                       inclusive_start: bool = True) -> DataFrame:
    """Keep bars whose start lies in ``[start, end)`` (``(start, end)`` when not inclusive)."""
    mod = minute_of_day()
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((mod >= clock(*start)) if inclusive_start else (mod > clock(*start)))
    if end is not None:
        cond = cond & (mod < clock(*end))
    return df.filter(cond)


def slice_bars(df: DataFrame, symbols: list[str] | None = None, start=None, as_of=None, min_seq: int | None = None,
               skip_days: list | None = None, after_first: bool = False) -> DataFrame:
    """Symbol, date and ordinal filters; ``as_of`` is inclusive; ``after_first``
    keeps bars strictly after the table's earliest time."""
    out = df
    if symbols is not None:
        out = out.filter(F.col("symbol").isin(symbols))
    if start is not None:
        out = out.filter(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if as_of is not None:
        out = out.filter(F.col("ts") <= F.lit(as_of).cast("timestamp_ntz"))
    if min_seq is not None:
        out = out.filter(F.col("seq") >= min_seq)
    if skip_days:
        out = out.filter(~F.col("session").isin([F.lit(d).cast("date") for d in skip_days]))
    if after_first:
        out = out.filter(F.col("ts") > df.agg(F.min("ts")).scalar())
    return out


def select_features(df: DataFrame, exclude: list[str], into: str | None = "features") -> DataFrame:
    """All columns but ``exclude``, sorted by name; optionally packed into one array."""
    keep = sorted(c for c in df.columns if c not in exclude)
    if into is None:
        return df.select(*keep)
    return df.select(*exclude, F.array(*[F.col(c).cast("double") for c in keep]).alias(into))


def union_bars(*frames: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates; absent columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols).distinct()


def fill_flags(df: DataFrame, flags: list[str]) -> DataFrame:
    """Missing boolean flags become false; other columns keep their nulls."""
    return df.fillna(False, subset=flags)


def align_on_bar(left: DataFrame, right: DataFrame, keys=("symbol", "ts")) -> DataFrame:
    """Pair rows of two frames (predictions, labels, feature blocks) by their
    bar key, never by position."""
    return left.join(right, list(keys))
