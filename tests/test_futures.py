"""Linear fits, splits, scalers, call limits and the futures jobs that use them."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators import features, models, sampling
from barflow.operators.frames import number_bars

BARS = "symbol string, ts timestamp_ntz, session date, open double, high double, low double, close double, volume long"


def test_no_label_crosses_a_part(spark):
    days = [dt.date(2025, 3, 3) + dt.timedelta(days=i) for i in range(11)]
    parts = sampling.session_parts(spark.createDataFrame([(d,) for d in days * 2], "session date"))
    by_day = {r["session"]: r["split"] for r in parts.collect()}
    assert [by_day[d] for d in days] == ["train"] * 7 + ["validate"] * 2 + ["test"] * 2
    rows = spark.createDataFrame([(d, e) for d, e in zip(days, days[1:] + days[-1:])], "session date, label_session date")
    kept = {r["session"]: r["split"] for r in sampling.three_way_split(rows, parts).collect()}
    assert kept == {d: by_day[d] for d in days if d not in (days[6], days[8])}


def test_scaler_goes_there_and_back(spark):
    fitted = sampling.fit_ranges(spark.createDataFrame([("A", 2.0), ("A", 6.0), ("B", 5.0)], "symbol string, x double"), ["x"])
    later = spark.createDataFrame([("A", 2.0), ("A", 5.0), ("A", 8.0), ("B", 9.0)], "symbol string, x double").join(fitted, "symbol")
    scaled = later.withColumn("s", sampling.to_range(F.col("x"), F.col("x_range"))) \
        .withColumn("back", sampling.from_range(F.col("s"), F.col("x_range")))
    assert sorted((r["symbol"], r["x"], r["s"], r["back"]) for r in scaled.collect()) == [
        ("A", 2.0, -1.0, 2.0), ("A", 5.0, 0.5, 5.0), ("A", 8.0, 2.0, 8.0), ("B", 9.0, 0.0, 5.0)]


def test_best_limit_equals_trying_all(spark):
    rng = random.Random(5)
    rows = [(p := rng.randrange(0, 65) / 64, int(rng.random() < p * p)) for _ in range(300)]

    def f1(limit):
        calls = [y for p, y in rows if p > limit]
        return 2 * sum(calls) / (len(calls) + sum(y for _, y in rows))

    limit = models.best_limit(spark.createDataFrame(rows, "p double, label int"), bins=64)
    assert f1(limit) == max(f1(k / 64) for k in range(64))
    assert models.best_limit(spark.createDataFrame([(0.9, 0)], "p double, label int")) == 0.5
    assert models.best_limit(spark.createDataFrame([], "p double, label int")) == 0.5


def test_move_rows_equal_a_plain_scan(spark):
    # made-up bars over three short sessions
    rng, bars, price = random.Random(8), [], 100.0
    for day in (3, 4, 5):
        for minute in range(9):
            close = price + rng.choice([-3, -1, 0, 2, 4])
            ts = dt.datetime(2025, 3, day, 10, minute)
            bars.append(("A", ts, ts.date(), price, max(price, close) + 1, min(price, close) - 1, close, 1))
            price = close
    got = features.move_rows(number_bars(spark.createDataFrame(bars, BARS)), n=5, ahead=4, points=4.0).collect()
    want = {}
    for i in range(5, len(bars) - 4):
        bodies = [b[6] - b[3] for b in bars[i - 5:i]]
        anchor = next((b for b in bodies[:-4:-1] if b > 1), None)
        if anchor:
            frame = bars[i:i + 4]
            want[bars[i][1]] = (frame[-1][2], int(max(b[4] for b in frame) - bars[i][4] > 4), int(bars[i][5] - min(b[5] for b in frame) > 4),
                                [b / anchor for b in bodies])
    assert len(want) > 5
    assert {r["ts"]: (r["label_session"], r["bull"], r["bear"], r["features"]) for r in got} == want
