"""Calendar parts, time conversions and rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.stats import rint_round


def calendar_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Date, ``yyyy/MM/dd`` text, hour, minute, day of month and ISO week of ``ts``."""
    c = F.col(ts)
    return df.withColumns({
        "date": F.to_date(c),
        "date_text": F.date_format(c, "yyyy/MM/dd"),
        "hour": F.hour(c),
        "minute": F.minute(c),
        "day_of_month": F.dayofmonth(c),
        "iso_week": F.weekofyear(c),
    })


def epoch_to_text(seconds: Column, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds as wall-clock text in an explicit zone."""
    return F.date_format(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone), fmt)


def text_to_epoch(text: Column, zone: str, fmt: str = "dd-MM-yyyy HH:mm:ss") -> Column:
    """Wall-clock text in an explicit zone to epoch seconds (null when unparsable)."""
    return F.unix_seconds(F.to_utc_timestamp(F.try_to_timestamp(text, F.lit(fmt)), zone))


def quantize(df: DataFrame, cols: list[str], digits: int | None) -> DataFrame:
    """Round ``cols`` half to even at ``digits`` places, or truncate toward zero
    to whole numbers when ``digits`` is None."""
    if digits is None:
        return df.withColumns({c: F.col(c).cast("long").cast("double") for c in cols})
    return df.withColumns({c: rint_round(F.col(c), digits) for c in cols})
