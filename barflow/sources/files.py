"""Delimited-file readers and the table writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BAR_CSV_SCHEMA = ("symbol string, ts timestamp_ntz, open double, high double, low double, close double, "
                  "volume long")


def read_bar_csv(spark: SparkSession, path: str, schema: str = BAR_CSV_SCHEMA,
                 drop_index: bool = True) -> DataFrame:
    """A headered bar history; a leading unnamed index column is dropped."""
    raw = spark.read.option("header", "true").csv(path)
    if drop_index and raw.columns and raw.columns[0] in ("", "_c0", "Unnamed: 0"):
        raw = raw.drop(raw.columns[0])
    cols = [f.strip().split(" ")[0] for f in schema.split(",")]
    types = [f.strip().split(" ")[1] for f in schema.split(",")]
    present = [(c, t) for c, t in zip(cols, types) if c in raw.columns]
    return raw.selectExpr(*[f"try_cast(`{c}` as {t}) as {c}" for c, t in present])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> None:
    """Write a signal or report table, optionally partitioned and sorted within files
    (sorted files keep parquet min/max statistics useful for later filters)."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
