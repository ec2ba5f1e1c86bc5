"""Model reports on small made-up rows, and the models' quality on stored bars."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barflow.operators import models
from barflow.plans import modeling

PAIRS = [(1, 1), (1, 1), (1, 0), (0, 1), (0, 0), (0, 0), (0, 0)]


def test_attributions_add_up_and_find_the_cause(spark):
    rng = random.Random(4)
    rows = [(str(i), dt.datetime(2025, 3, 3), x := [rng.random() for _ in range(3)], int(x[1] > 0.5)) for i in range(200)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, features array<double>, y int")
    model = models.fit_binary_gbt(df, "y", max_iter=3, depth=2)
    top = models.importance_rows(spark, model, ["a", "b", "c"]).where("rank = 1").first()
    assert (top["feature"], top["kind"]) == ("b", "importance")
    found = models.sampled_shapley(model, df.limit(20), [0.1, 0.1, 0.1]).collect()
    scores = {r["symbol"]: r["p"] for r in models.positive_probability(model, df, "p").collect()}
    for r in found:
        assert sum(r["contributions"]) == pytest.approx(r["prediction"] - r["base_value"])
        assert r["prediction"] == pytest.approx(scores[r["symbol"]])
        assert max(range(3), key=lambda k: abs(r["contributions"][k])) == 1 or abs(r["prediction"] - r["base_value"]) < 0.1


def test_move_models_learn_and_hold_up(spark, sf001):
    curve = [r["train_loss"] for r in modeling.learning_curve(spark, sf001).orderBy("iteration").collect()]
    assert len(curve) == modeling.MOVE_SETTINGS["max_iter"] and curve[-1] < curve[0]
    # large moves are rare: where the held-out sessions have none, there is no ranking to judge
    held = modeling.move_split(spark, sf001).where("split = 'test'")
    for r in modeling.score_metrics(spark, sf001).collect():
        moves = held.agg(F.sum(f"{r['model']}_30")).first()[0]
        assert (r["auc"] is None) == (moves == 0)


# The stored stock prices follow no pattern, so the models below can only be asked to keep up with plain guesses.

def test_direction_model_keeps_up_with_the_commonest_class(spark, sf001):
    split = modeling.direction_split(spark, sf001).select("symbol", "ts", "label", "split").checkpoint()
    found = modeling.fit_direction_classifier(spark, sf001).join(split.where("split = 'test'"), ["symbol", "ts"])
    right = found.agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    train = split.where("split = 'train'")
    assert right >= train.groupBy("label").count().agg(F.max("count")).first()[0] / train.count() - 0.02


def test_move_regressor_keeps_up_with_the_mean(spark, sf001):
    split = modeling.move_split(spark, sf001)
    mean = split.where("split = 'train'").agg(F.avg("up_30")).first()[0]
    model, plain = modeling.fit_move_regressor(spark, sf001).join(split, ["symbol", "ts"]).agg(
        F.avg(F.abs(F.col("up_30") - F.col("prediction"))), F.avg(F.abs(F.col("up_30") - mean))).first()
    assert model <= 1.02 * plain


def test_copies_don_t_count_in_probabilities(spark):
    df = spark.createDataFrame([([0.25, 0.5, 0.25],), ([0.0, 1.0, 0.0],)], "p array<double>")
    found = [r[0] for r in df.select(models.without_copies(F.col("p"), 1, 5)).collect()]
    assert found == [pytest.approx([5 / 12, 1 / 6, 5 / 12]), [0.0, 1.0, 0.0]]


def test_walk_forward_keeps_up_with_the_previous_close(spark, sf001):
    found = modeling.walk_forward(spark, sf001).toPandas().sort_values(["symbol", "ts"])
    found["last"] = found.groupby("symbol").actual.shift()
    found = found.dropna()
    assert (abs(found.predicted / found.actual - 1)).mean() <= 1.05 * (abs(found["last"] / found.actual - 1)).mean()


def test_recursive_forecast_starts_as_a_one_step_forecast(spark, sf001):
    found = modeling.recursive_forecast(spark, sf001).toPandas()
    assert set(found.groupby("symbol").step.apply(tuple)) == {(1, 2, 3, 4)} or set(found.step) == {1, 2, 3, 4}
    last = modeling.walk_forward(spark, sf001, last_n=1).toPandas().set_index("symbol")["actual"]
    first = found[found.step == 1].set_index("symbol")["predicted"]
    assert (abs(first / last[first.index] - 1) < 0.02).all()
    assert found.select_dtypes("number").notna().all().all()
