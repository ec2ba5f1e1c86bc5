"""Hand-worked cases for the bar operators, on small rows built here.

The prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barflow.functions.stats import line_stats, line_sums
from barflow.operators import  features, levels, sampling, sessions, signals
from barflow.operators.frames import number_bars, with_halo
from barflow.operators.models import multi_call

SCHEMA = "symbol string, ts timestamp_ntz, session date, open double, high double, low double, close double, volume long"


def bars_from(spark, rows, symbol="AAA", start=dt.datetime(2025, 3, 3, 9, 15), per_session=None):
    """Build bars from (open, high, low, close, volume) tuples, one minute apart.

    With ``per_session`` the bars roll into a new day after that many bars.
    """
    out = []
    for i, (o, h, lo, c, v) in enumerate(rows):
        day, k = (divmod(i, per_session) if per_session else (0, i))
        ts = start + dt.timedelta(days=day, minutes=k)
        out.append((symbol, ts, ts.date(), float(o), float(h), float(lo), float(c), v))
    return spark.createDataFrame(out, SCHEMA)


def closes(spark, values, **kw):
    return bars_from(spark, [(c, c + 1, c - 1, c, 100) for c in values], **kw)


def test_line_fit_matches_worked_example(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in enumerate([1, 3, 2, 5, 4])], "x double, y double")
    st = line_stats("_")
    row = df.agg(*line_sums(F.col("y"), F.col("x"), "_")).select(*[v.alias(k) for k, v in st.items()]).first()
    assert row["slope"] == pytest.approx(0.8)
    assert row["intercept"] == pytest.approx(1.4)
    assert row["r"] == pytest.approx(0.8)
    assert row["p_value"] == pytest.approx(0.104088, abs=1e-6)
    assert row["stderr"] == pytest.approx(0.346410, abs=1e-6)


@pytest.mark.parametrize("ys,p", [([1, 3, 2, 4], 0.2), ([5, 5, 5, 5], 1.0), ([1, 2], 0.0), ([3, 3], 1.0)])
def test_p_value_edge_cases(spark, ys, p):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in enumerate(ys)], "x double, y double")
    st = line_stats("_")
    row = df.agg(*line_sums(F.col("y"), F.col("x"), "_")).select(st["p_value"].alias("p"), st["r"].alias("r")).first()
    assert row["p"] == pytest.approx(p, abs=1e-9)


def test_p_value_series_matches_numeric_integration(spark):
    # two-sided p of Student t by direct integration of the density
    def p_numeric(r, n):
        v = n - 2
        t = abs(r) * math.sqrt(v / (1 - r * r))
        c = math.gamma((v + 1) / 2) / (math.sqrt(v * math.pi) * math.gamma(v / 2))
        steps, hi = 200000, t
        h = hi / steps
        area = sum(c * (1 + ((i + 0.5) * h) ** 2 / v) ** (-(v + 1) / 2) for i in range(steps)) * h
        return 1 - 2 * area
    from barflow.functions.stats import t_test_p_value
    cases = [(0.3, 7), (0.55, 12), (-0.2, 31), (0.9, 5), (0.05, 60)]
    df = spark.createDataFrame(cases, "r double, n long")
    got = [row[0] for row in df.select(t_test_p_value(F.col("r"), F.col("n"))).collect()]
    for (r, n), p in zip(cases, got):
        assert p == pytest.approx(p_numeric(r, n), abs=1e-6)


def test_swing_pivots_worked_cases(spark):
    df = number_bars(bars_from(spark, [(lo, lo + 1, lo, lo, 1) for lo in [5, 4, 3, 4, 5]]))
    codes = [r.code for r in levels.pivot_codes(df).orderBy("ts").collect()]
    assert codes == [0, 0, 1, 0, 0]
    same = number_bars(bars_from(spark, [(10, 11, 9, 10, 1)] * 5))
    assert [r.code for r in levels.pivot_codes(same).orderBy("ts").collect()] == [0, 0, 3, 0, 0]


def test_five_identical_bars_levels(spark):
    same = number_bars(bars_from(spark, [(10, 11, 9, 10, 1)] * 5))
    mono = levels.monotone_levels(same).collect()
    assert sorted(r.kind for r in mono) == ["resistance", "support"]
    frac = levels.fractal_levels(same).collect()
    assert all(r.kind is None for r in frac)


def test_halo_windows_equal_whole_history(spark):
    # sessions of uneven length, one shorter than the frame, and two symbols
    rows = [(c, c + 2, c - 2, c + 1, 10) for c in range(100, 160)]
    a = bars_from(spark, rows, symbol="AAA", per_session=7)
    b = bars_from(spark, rows[:3], symbol="BBB", per_session=2)
    df = number_bars(a.unionByName(b))
    from pyspark.sql.window import Window
    got = {(r.symbol, r.ts): (r.seq, r.lag5) for r in
           with_halo(df, 5, 3).withColumn("lag5", F.lag("close", 5).over(
               Window.partitionBy("symbol", "blk").orderBy("seq")))
           .filter("core").collect()}
    ordered = sorted(got.items())
    for sym in ("AAA", "BBB"):
        mine = [v for (s, _), v in ordered if s == sym]
        assert [v[0] for v in mine] == list(range(len(mine)))
        closes_ = [r[3] for r in rows] if sym == "AAA" else [r[3] for r in rows[:3]]
        for seq, lag5 in mine:
            assert lag5 == (float(closes_[seq - 5]) if seq >= 5 else None)


def test_key_levels_and_thinning(spark):
    lv = spark.createDataFrame([("AAA", "support", p) for p in [100.0, 100.5, 103.0, 110.0]],
                               "symbol string, kind string, price double")
    kept = {(r.price, r.strength) for r in levels.key_levels(lv).collect()}
    assert kept == {(100.0, 2), (103.0, 0), (110.0, 0)}
    lv2 = spark.createDataFrame([("AAA", "support", p) for p in [100.0, 104.0, 108.0, 112.0]],
                                "symbol string, kind string, price double")
    assert sorted(r.price for r in levels.thin_levels(lv2).collect()) == [100.0, 108.0]


def test_opening_levels_pivots(spark):
    df = bars_from(spark, [(104, 110, 100, 108, 1)], start=dt.datetime(2025, 3, 3, 9, 20))
    row = sessions.opening_levels(df).first()
    assert (row.pp, row.r1, row.s1) == (pytest.approx(106), pytest.approx(112), pytest.approx(102))


def test_opening_range_breakout_worked_case(spark):
    base = dt.datetime(2025, 3, 3, 9, 15)
    rows = [("AAA", base, 99.0, 100.5, 98.0, 100.0, 10),  # opening range: hi = 100
            ("AAA", dt.datetime(2025, 3, 3, 11, 0), 99.5, 99.8, 99.0, 99.5, 100),
            ("AAA", dt.datetime(2025, 3, 3, 11, 5), 99.0, 102.1, 98.9, 102.0, 151),
            ("AAA", dt.datetime(2025, 3, 3, 11, 10), 102.5, 103.2, 102.4, 103.0, 152)]
    df = spark.createDataFrame([(s, t, t.date(), o, h, lo, c, v) for s, t, o, h, lo, c, v in rows], SCHEMA)
    sig = signals.opening_range_breakout(df).collect()
    assert [(r.direction, r.price, r.ts.minute) for r in sig] == [("up", 103.0, 10)]
    weak = df.withColumn("volume", F.when(F.minute("ts") == 5, 150).otherwise(F.col("volume")))
    assert signals.opening_range_breakout(weak).count() == 0


def test_trade_plan_prices(spark):
    rows = [(190, 201, 189, 200, 10), (199, 199.5, 190, 195, 10)]  # green bar, then a gap below its close
    df = bars_from(spark, rows)
    plan = signals.sudden_move_trade_plan(df).first()
    assert plan.direction == "down"
    assert (plan.entry, plan.target, plan.stop) == (199.10, 197.11, 201.09)


def test_body_window_anchor(spark):
    bodies = [4, 2, -3, 1]
    df = bars_from(spark, [(100, 110, 90, 100 + b, 1) for b in bodies] + [(100, 101, 99, 100, 1)])
    out = features.body_windows(df, n=4, horizon=0, require_eligible=False).collect()
    assert len(out) == 1
    assert out[0].anchor == 2 and out[0].features == pytest.approx([2, 1, -1.5, 0.5])


def test_direction_and_exclusive_labels(spark):
    df = spark.createDataFrame([("A", dt.datetime(2025, 1, 1), 1, 0), ("B", dt.datetime(2025, 1, 1), 1, 1),
                                ("C", dt.datetime(2025, 1, 1), 0, 1)], "symbol string, ts timestamp_ntz, bull_30 int, bear_30 int")
    out = {r.symbol: (r.label, r.binary_up) for r in features.exclusive_move_label(df).collect()}
    assert out == {"A": (1, 1), "C": (2, None)}


def test_multi_call_example(spark):
    df = spark.createDataFrame([([0.2, 0.45, 0.35],), ([0.1, 0.5, 0.6],)], "p array<double>")
    assert [r[0] for r in df.select(multi_call(F.col("p"))).collect()] == [0, 3]


def test_sampling_is_exact_and_partition_free(spark):
    rows = [(f"S{i % 7}", dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i), i % 3) for i in range(3001)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, label int")
    n0 = sum(1 for r in rows if r[2] == 0)
    kept = sampling.undersample(df, 0, 0.6, 5)
    assert kept.filter("label = 0").count() == round(0.6 * n0)
    assert kept.filter("label != 0").count() == len(rows) - n0
    a = {tuple(r) for r in sampling.undersample(df.repartition(13), 0, 0.6, 5).collect()}
    assert a == {tuple(r) for r in kept.collect()}
    folds = sampling.stratified_folds(df, 10, 3).groupBy("label", "fold").count().collect()
    per = {}
    for r in folds:
        per.setdefault(r.label, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 10 for v in per.values())
    s1 = sampling.random_split(df, 0.2, 9).collect()
    s2 = sampling.random_split(df.repartition(5), 0.2, 9).collect()
    assert {tuple(r) for r in s1} == {tuple(r) for r in s2}


def test_session_split_holds_out_the_latest_sessions(spark):
    rows = [(symbol, dt.datetime(2025, 1, 1 + day, 10)) for day in range(11) for symbol in ("AAA", "BBB")]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz")
    split = {(r.symbol, r.ts.day): r.split for r in sampling.session_split(df).collect()}
    assert len(split) == 22
    assert {day for (_, day), part in split.items() if part == "test"} == {10, 11}
    assert {r.split for r in sampling.session_split(df.limit(1)).collect()} == {"train"}
