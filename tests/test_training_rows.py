"""Training rows: the same as their parts joined, but built in one pass over the bars."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators import models
from barflow.plans import features as jobs
from barflow.plans import modeling
from barflow.sources.tables import read_table

KEY = ["symbol", "ts"]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("n", [45, 90])
def test_move_rows_are_built_in_one_pass(spark, sf001, capsys, n):
    rows = jobs.training_rows(spark, sf001, n)
    parts = jobs.body_windows(spark, sf001, n).drop("anchor").join(jobs.excursion_labels(spark, sf001), KEY)
    assert rows.columns == parts.columns and rows.count() == parts.count() > 0
    assert rows.exceptAll(parts).count() == 0
    plan = plan_of(rows, capsys)
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_window_partitions_hold_a_bounded_number_of_bars(spark, sf001, monkeypatch):
    want = jobs.training_rows(spark, sf001).checkpoint()
    monkeypatch.setattr(jobs, "WINDOW_BARS_PER_PARTITION", 500)
    rows = jobs.training_rows(spark, sf001)
    assert rows.rdd.getNumPartitions() == -(-read_table(spark, sf001, "price_bars").count() // 500) > 8
    assert rows.count() == want.count() and rows.exceptAll(want).count() == 0


def test_move_models_are_fitted_together_however_many_rows(spark, sf001, monkeypatch):
    together, fit = threading.Barrier(2, timeout=60), models.fit_binary_gbt

    def met(train, *args):
        together.wait()  # breaks if one fit waits for the other to end
        assert not train.storageLevel.useMemory
        return fit(train, *args)

    monkeypatch.setattr(models, "fit_binary_gbt", met)
    monkeypatch.setattr(models, "fits_at_once", lambda *_: 1)
    monkeypatch.setitem(modeling.MOVE_SETTINGS, "max_iter", 2)
    loaded, _ = modeling.move_models(spark, sf001)
    assert set(loaded) == {"bull", "bear"}


def test_direction_rows_equal_windows_with_labels(spark, sf001, capsys):
    rows = jobs.direction_rows(spark, sf001)
    joined = jobs.ratio_windows(spark, sf001).join(jobs.direction_label(spark, sf001), KEY)
    assert rows.columns == joined.columns and rows.count() == joined.count() > 0
    assert rows.exceptAll(joined).count() == 0
    assert plan_of(rows, capsys).count("FileScan") < plan_of(joined, capsys).count("FileScan")
    counted = plan_of(rows.agg(F.count(F.lit(1))), capsys)
    assert "collect_list(open" in plan_of(rows, capsys) and "collect_list(open" not in counted


def test_attributions_shuffle_nothing_and_keep_repeated_keys_apart(spark, capsys):
    df = spark.range(200).selectExpr("array(id % 7 / 7D, id % 11 / 11D) features", "int(id % 7 > 3) y", "id % 3 k")
    model = models.fit_binary_gbt(df, "y", max_iter=2, depth=2)
    found = models.sampled_shapley(model, df, [0.1, 0.1], keys=("k",))
    assert "Exchange" not in plan_of(found, capsys)
    rows = found.collect()
    assert len(rows) == 200
    assert all(sum(r["contributions"]) == pytest.approx(r["prediction"] - r["base_value"]) for r in rows)


def test_attributions_follow_the_models_own_scores_in_one_pass(spark, capsys):
    df = spark.range(300).selectExpr("array(id % 7 / 7D, id % 11 / 11D, id % 5 / 5D) features", "int(id % 7 + id % 5 > 6) y", "id k")
    model, base = models.fit_binary_gbt(df, "y", max_iter=4, depth=3), np.array([0.5, 0.4, 0.3])
    found = models.sampled_shapley(model, df, base.tolist(), keys=("k",))
    assert "GBT" not in (plan := plan_of(found, capsys)) and plan.count("MapInArrow") == 1
    x = np.array([r["features"] for r in df.limit(40).collect()])
    turn = np.array([[[0, 1, 2], [2, 0, 1]]] * len(x))
    mixed = np.where(turn[:, :, None] < np.arange(4)[:, None], x[:, None, None], base).reshape(-1, 3)
    hybrids = spark.createDataFrame([(i, v) for i, v in enumerate(mixed.tolist())], "i long, features array<double>")
    scores = [r["p"] for r in models.positive_probability(model, hybrids, "p").orderBy("i").collect()]
    margins = models.switched_margins(models.boosted_trees(model), x, base, turn)
    assert (1 / (1 + np.exp(-2 * margins))).ravel() == pytest.approx(scores)


def test_losses_of_all_rounds_and_groups_are_those_of_the_model(spark):
    df = spark.range(300).selectExpr("array(id % 7 / 7D, id % 11 / 11D) features", "int(id % 7 > 3) y", "if(id % 3 = 0, 'a', 'b') part")
    model = models.fit_binary_gbt(df, "y", max_iter=4, depth=2)
    found = models.round_losses(model, df, "y", "part")
    assert sorted(found) == ["a", "b"]
    for part, losses in found.items():
        rows = models.with_vector(df.where(F.col("part") == part)).selectExpr("*", "double(y) _y", "1D _w")
        assert losses == pytest.approx(model.evaluateEachIteration(rows))
