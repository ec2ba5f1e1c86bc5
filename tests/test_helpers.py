"""Small projections, filters, conversions and file helpers, on rows built here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from barflow.functions.calendar import calendar_parts, epoch_to_text, quantize, text_to_epoch
from barflow.operators import bars
from barflow.session import new_run_path
from barflow.sources.files import read_bar_csv, write_table
from barflow.sources.instruments import DuplicateKeyError, instrument_keys


def test_calendar_and_time_conversions(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 4, 9, 35),)], "ts timestamp_ntz")
    row = calendar_parts(df).first()
    assert (row.date_text, row.hour, row.minute, row.day_of_month, row.iso_week) == ("2025/03/04", 9, 35, 4, 10)
    e = spark.createDataFrame([(1740973501, "03-03-2025 09:15:01")], "s long, t string")
    got = e.select(epoch_to_text(F.col("s"), "+05:30").alias("a"), text_to_epoch(F.col("t"), "+05:30").alias("b")).first()
    assert got.a == "2025-03-03 09:15:01" and got.b == 1740973501


def test_quantize_rounds_half_even_and_truncates(spark):
    df = spark.createDataFrame([(1.015, -2.7), (0.125, 2.7)], "a double, b double")
    r = quantize(quantize(df, ["a"], 2), ["b"], None).collect()
    assert [x.a for x in r] == [1.01, 0.12] and [x.b for x in r] == [-2.0, 2.0]


def test_projections_filters_and_sets(spark):
    raw = spark.createDataFrame([("2025-03-03 09:15:00", "1.5", "2", "1", "1.8", "10", "AAA")],
                                "Datetime string, Open string, High string, Low string, Close string, Volume string, equity string")
    nb = bars.normalize_bars(raw.withColumn("Datetime", F.col("Datetime").cast("timestamp")))
    row = nb.first()
    assert (row.symbol, row.open, row.volume, row.session) == ("AAA", 1.5, 10, dt.date(2025, 3, 3))
    times = [dt.datetime(2025, 3, 3, h, m) for h, m in [(9, 15), (11, 0), (14, 59), (15, 0)]]
    df = spark.createDataFrame([("AAA", t, t.date()) for t in times], "symbol string, ts timestamp_ntz, session date")
    assert bars.filter_time_of_day(df, (11, 0), (15, 0)).count() == 2
    assert bars.slice_bars(df, symbols=["AAA"], as_of="2025-03-03 11:00:00", after_first=True).count() == 1
    u = bars.union_bars(df, df.select("symbol", "ts"))
    assert u.count() == 8 and u.filter(F.col("session").isNull()).count() == 4
    assert bars.distinct_values(u, "symbol").count() == 1
    flags = spark.createDataFrame([(None, 1.0)], "f boolean, x double")
    assert bars.fill_flags(flags, ["f"]).first().f is False
    feats = spark.createDataFrame([("AAA", 2.0, 1.0)], "symbol string, b double, a double")
    assert bars.select_features(feats, ["symbol"]).first().features == [1.0, 2.0]


def test_csv_round_trip_and_instrument_checks(spark, sf001):
    out = new_run_path(spark, "test_files")
    df = spark.createDataFrame([("AAA", dt.datetime(2025, 3, 3, 9, 15), 1.0, 2.0, 0.5, 1.5, 7)],
                               "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long")
    write_table(df, f"{out}/bars_csv", fmt="csv")
    back = read_bar_csv(spark, f"{out}/bars_csv").first()
    assert (back.symbol, back.close, back.volume) == ("AAA", 1.5, 7)
    keys = instrument_keys(spark.read.parquet(os.path.join(sf001, "instruments.parquet"))).collect()
    assert all(k.vendor_ticker == k.symbol + ".NS" and k.feed_key == f"NSE|{k.token}" for k in keys)
    dup = spark.createDataFrame([("A", 1, 1, "A-EQ", "NSE|1"), ("A", 2, 2, "A-EQ", "NSE|2")],
                                "symbol string, instrument_token long, token long, trading_symbol string, subscribe_key string")
    try:
        instrument_keys(dup)
        raise AssertionError("repeated symbol was accepted")
    except DuplicateKeyError:
        pass


def test_shared_folder_file_helpers(spark, tmp_path):
    from barflow import session

    root = f"file://{tmp_path}/area"
    assert not session.path_exists(root, spark)
    assert session.list_names(root, spark) == []
    session.make_dirs(f"{root}/marks", spark)
    assert session.is_directory(f"{root}/marks", spark)
    session.write_text(f"{root}/marks/a", "one\n", spark)
    session.write_text(f"{root}/marks/a", "two\n", spark)
    session.write_text(f"{root}/settings.json", '{"k": 1}', spark)
    assert session.read_text(f"{root}/marks/a", spark) == "two\n"
    assert sorted(session.list_names(root, spark)) == ["marks", "settings.json"]
    assert not session.is_directory(f"{root}/settings.json", spark)
    stamp = session.content_stamp(f"{root}/marks", spark)
    assert stamp.startswith("4-")
    assert session.content_stamp(f"{root}/nothing", spark) == "missing"
