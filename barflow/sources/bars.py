"""Vendor price bars: validation, de-duplication and the canonical bar table.

The canonical bar is ``symbol, ts, session, open, high, low, close, volume``
with ``(symbol, ts)`` unique for one bar interval. Vendor tickers carry an
exchange suffix that is removed; a bar revised by a later load keeps its latest
version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Suffix the price vendor appends to exchange symbols.
VENDOR_SUFFIX = ".NS"

PRICE_COLUMNS = ("open", "high", "low", "close")


def plain_symbol(col: Column) -> Column:
    """Vendor ticker without its trailing exchange suffix (case and '&' kept)."""
    return F.regexp_replace(col, r"\.NS$", "")


def missing_price(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def any_price_missing() -> Column:
    cond = F.lit(False)
    for c in PRICE_COLUMNS:
        cond = cond | missing_price(c)
    return cond


def reject_reason() -> Column:
    """Why a vendor row is unusable, or null when it is a valid bar."""
    return (
        F.when(any_price_missing(), F.lit("missing_price"))
        .when(F.col("high") < F.greatest("open", "close"), F.lit("high_below_body"))
        .when(F.col("low") > F.least("open", "close"), F.lit("low_above_body"))
    )


def clean_bars(raw: DataFrame, interval: int | None = 1, rows_per_partition: int | None = None) -> DataFrame:
    """Canonical bars from raw vendor rows.

    Keeps one interval, drops rows with a null or NaN price, strips the vendor
    suffix and keeps the latest load of each ``(symbol, ts)``. The rows are
    hash-partitioned on ``(symbol, session)``: a session holds a bounded number
    of bars, so no partition key can grow with history, and every later window
    over ``(symbol, session)`` reuses this one exchange. Its partitions are sized by
    their bytes; ``rows_per_partition`` makes smaller ones for work that is heavy per bar.
    """
    parts = [] if rows_per_partition is None else [max(1, -(-raw.count() // rows_per_partition))]
    df = raw
    if interval is not None:
        df = df.filter(F.col("interval_min") == interval)
    df = df.filter(~any_price_missing()).select(
        plain_symbol(F.col("symbol")).alias("symbol"),
        F.col("bar_ts").alias("ts"),
        F.to_date("bar_ts").alias("session"),
        *PRICE_COLUMNS,
        "volume",
        "loaded_at",
    )
    df = df.repartition(*parts, "symbol", "session")
    latest = Window.partitionBy("symbol", "session", "ts").orderBy(F.col("loaded_at").desc())
    return (
        df.withColumn("_v", F.row_number().over(latest))
        .filter(F.col("_v") == 1)
        .drop("_v", "loaded_at")
    )


def latest_load(raw: DataFrame) -> DataFrame:
    """The latest load of each ``(symbol, ts)``; a bar goes if that lacks a price."""
    row = F.max_by(F.struct(*PRICE_COLUMNS, "volume"), "loaded_at").alias("row")
    return raw.groupBy(plain_symbol(F.col("symbol")).alias("symbol"), F.col("bar_ts").alias("ts")).agg(row) \
        .select("symbol", "ts", F.to_date("ts").alias("session"), "row.*").where(~any_price_missing())


def load_bars(spark, data_dir: str, interval: int | None = 1, rows_per_partition: int | None = None) -> DataFrame:
    from barflow.sources.tables import read_table

    return clean_bars(read_table(spark, data_dir, "price_bars"), interval, rows_per_partition)


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vendor rows split into (accepted, rejected-with-``reason``)."""
    tagged = raw.withColumn("reason", reject_reason())
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def ingest_bars(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean bar table for every interval, plus the quarantine of rejected rows.

    Rows failing the price checks are quarantined with a reason. Each
    ``(symbol, interval_min, bar_ts)`` keeps its latest load (exact repeats
    count once); ``seq`` ranks bars within ``(symbol, interval_min)`` over the
    whole history without ever sorting a history in one task.
    """
    from barflow.operators.frames import number_bars

    ok, rejected = split_valid(raw)
    df = ok.select(
        plain_symbol(F.col("symbol")).alias("symbol"), "interval_min",
        F.col("bar_ts").alias("ts"), F.to_date("bar_ts").alias("session"),
        *PRICE_COLUMNS, "volume", "loaded_at",
    ).repartition("symbol", "interval_min", "session")
    latest = Window.partitionBy("symbol", "interval_min", "session", "ts").orderBy(F.col("loaded_at").desc())
    df = df.withColumn("_v", F.row_number().over(latest)).filter(F.col("_v") == 1).drop("_v", "loaded_at")
    table = number_bars(df, keys=("symbol", "interval_min")).select(
        "symbol", "interval_min", "ts", "session", "seq", *PRICE_COLUMNS, "volume")
    return table, rejected


def write_bar_table(table: DataFrame, rejected: DataFrame, out: str) -> None:
    """Write the bar table partitioned by session and the quarantine beside it.

    Both writes overwrite, so rerunning after a stop yields the same table.
    """
    table.write.mode("overwrite").partitionBy("session").parquet(f"{out}/bars")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
