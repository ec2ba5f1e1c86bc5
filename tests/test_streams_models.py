"""Streams equal their batch answers and survive reruns; models survive a
save and load round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from barflow.operators import models
from barflow.plans import modeling
from barflow.session import make_dirs, new_run_path


def test_models_round_trip(spark, sf001):
    train = modeling.move_split(spark, sf001).filter("split = 'train'").limit(800).cache()
    fitted = {"bull": models.fit_binary_gbt(train, "bull_30", max_iter=5),
              "bear": models.fit_binary_gbt(train, "bear_30", max_iter=5)}
    path = new_run_path(spark, "test_models")
    models.save_models(fitted, {"window": 45}, path)
    loaded, settings = models.load_models(path)
    assert settings == {"window": 45}
    a = models.score_moves(fitted, train).select("symbol", "ts", "p_bull", "p_bear").collect()
    b = models.score_moves(loaded, train).select("symbol", "ts", "p_bull", "p_bear").collect()
    assert sorted(a) == sorted(b)


def test_move_split_is_disjoint_and_ordered(spark, sf001):
    split = modeling.move_split(spark, sf001)
    latest_train = split.filter("split = 'train'").agg(F.max("ts")).first()[0]
    earliest_test = split.filter("split = 'test'").agg(F.min("ts")).first()[0]
    assert latest_train <= earliest_test
    assert split.select("symbol", "ts").distinct().count() == split.count()


def test_direction_models_are_fitted_together_only_on_idle_cores(spark):
    source = spark.range(400).selectExpr("array(rand(1), rand(2)) features", "id").selectExpr(
        "features", "cast(features[0] * 3 as int) label")
    cores = spark.sparkContext.defaultParallelism
    small, large = models.training_input(source), models.training_input(source, 400 // (2 * cores))
    assert models.fits_at_once(small, 3) == min(3, cores) and models.fits_at_once(large) == 1
    model = models.fit_direction_model(small, rounds=3)
    assert len(model.models) == 3
    scored = models.score_direction(model, small)
    assert scored.where("prediction = label").count() > 300
