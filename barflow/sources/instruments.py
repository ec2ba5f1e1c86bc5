"""The instrument list and the keys derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.sources.bars import VENDOR_SUFFIX

# Exchange prefix of feed subscription keys.
FEED_EXCHANGE = "NSE"


class DuplicateKeyError(ValueError):
    """The instrument list repeats a symbol or token."""


def check_unique(df: DataFrame, *cols: str) -> None:
    """Fail when any of ``cols`` repeats a value (one small aggregate)."""
    aggs = [(F.count(F.col(c)) - F.count_distinct(F.col(c))).alias(c) for c in cols]
    row = df.agg(*aggs).first()
    repeated = [c for c in cols if row[c]]
    if repeated:
        raise DuplicateKeyError(f"instrument list repeats values in {', '.join(repeated)}")


def instrument_keys(instruments: DataFrame) -> DataFrame:
    """Checked instrument list with vendor ticker, trading symbol and feed key."""
    check_unique(instruments, "symbol", "token")
    return instruments.select(
        "symbol", "token", "instrument_token",
        F.concat(F.col("symbol"), F.lit(VENDOR_SUFFIX)).alias("vendor_ticker"),
        "trading_symbol",
        F.concat(F.lit(FEED_EXCHANGE + "|"), F.col("token").cast("string")).alias("feed_key"),
    )


def read_instrument_csv(spark, path: str, sep: str = ",") -> DataFrame:
    """Comma- or pipe-delimited instrument list with a header."""
    return spark.read.option("header", "true").option("sep", sep).option("encoding", "UTF-8") \
        .schema("symbol string, instrument_token long, trading_symbol string, token long, subscribe_key string") \
        .csv(path)
