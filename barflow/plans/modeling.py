"""Model jobs: train, save, reload, score, evaluate and backtest.

Trained models are kept in a registry folder under the shared work area,
keyed by the input table and the training settings, so the scoring and report
jobs reuse one trained pair instead of retraining it.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.operators import evaluation, features, models, sampling
from barflow.operators.frames import number_bars
from barflow.plans import features as feature_jobs
from barflow.session import content_stamp, new_run_path, path_exists, work_root
from barflow.sources.bars import load_bars
from barflow.sources.tables import table_path

KEY = ["symbol", "ts"]

# Move classifiers: body windows of 45 bars, 100-point moves; the latest tenth of
# the sessions is held out.
MOVE_SETTINGS = {**feature_jobs.TRAINING_SETTINGS, "labels": ["bull_30", "bear_30"],
                 "max_iter": 40, "depth": 4, "step": 0.1}


def _registry(spark: SparkSession, data_dir: str, kind: str, settings: dict) -> str:
    stamp = content_stamp(table_path(data_dir, "price_bars"), spark)
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(json.dumps([where, stamp, kind, settings], sort_keys=True,
                                  default=str).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/barflow/models/{kind}-{key}"


def move_split(spark: SparkSession, data_dir: str, n: int = 45) -> DataFrame:
    """Body windows with move labels and a train/test split.

    The windows are written once as a table beside the models and read back by every job
    that needs them. The split is made on that table: its sessions are found by reading
    their times alone, not by building all windows a second time."""
    settings = {**MOVE_SETTINGS, "window": n}
    path = f"{_registry(spark, data_dir, 'moves', settings)}/rows"
    if not path_exists(f"{path}/_SUCCESS", spark):
        feature_jobs.training_rows(spark, data_dir, n).write.mode("overwrite").parquet(path)
    return sampling.session_split(spark.read.parquet(path), MOVE_SETTINGS["test_one_in"])


def move_models(spark: SparkSession, data_dir: str, n: int = 45) -> tuple[dict, dict]:
    """Bull and bear boosted classifiers on ``n``-bar body windows: trained on
    training rows, saved with their settings, and returned as reloaded."""
    settings = {**MOVE_SETTINGS, "window": n}
    path = _registry(spark, data_dir, "moves", settings)
    if not models.models_exist(path):
        # each fit reads these rows a few times, then works on its own binned copy: on disk
        # they leave the memory to both copies
        train = models.training_input(move_split(spark, data_dir, n).filter(F.col("split") == "train")
                                      .select("features", "bull_30", "bear_30"), level=StorageLevel.DISK_ONLY)
        # a boosting round is a chain of short jobs: while one model waits for its last tasks
        # or its next job, the other keeps the cores busy
        with ThreadPoolExecutor(max_workers=2) as pool:
            futures = {label[:4]: pool.submit(models.fit_binary_gbt, train, label, settings["max_iter"],
                                              settings["depth"], settings["step"])
                       for label in ("bull_30", "bear_30")}
            fitted = {name: f.result() for name, f in futures.items()}
        models.save_models(fitted, settings, path)
        train.unpersist()
    return models.load_models(path)


def _scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded, _ = move_models(spark, data_dir)
    test = move_split(spark, data_dir).filter(F.col("split") == "test")
    return models.score_moves(loaded, test)


def fit_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the reloaded bull and bear models."""
    return _scored_test(spark, data_dir).select("symbol", "ts", "p_bull", "p_bear")


def score_and_decide(spark: SparkSession, data_dir: str, threshold: float = 0.55) -> DataFrame:
    return models.decide(_scored_test(spark, data_dir), threshold).select(
        "symbol", "ts", "p_bull", "p_bear", "call_bull", "call_bear")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = models.decide(_scored_test(spark, data_dir))
    return scored.select(F.col("bull_30").alias("label"), F.col("call_bull").cast("int").alias("prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_pairs(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(_pairs(spark, data_dir))


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score_metrics(_scored_test(spark, data_dir))


def model_backtest_daily(spark: SparkSession, data_dir: str, side: str = "bull") -> DataFrame:
    """Per session: calls made by the saved models on later bars and the moves
    that followed; the report is written per run."""
    scored = models.decide(_scored_test(spark, data_dir))
    report = evaluation.daily_hit_report(scored, f"call_{side}")
    out = new_run_path(spark, "model_backtest")
    report.write.mode("overwrite").parquet(f"{out}/daily_{side}")
    return spark.read.parquet(f"{out}/daily_{side}")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked importances of the bull model's body-window inputs."""
    loaded, settings = move_models(spark, data_dir)
    n = settings["window"]
    names = [f"body_lag_{n - i}" for i in range(n)]
    return models.importance_rows(spark, loaded["bull"], names).select(
        F.lit("bull").alias("model"), "rank", "feature_index", "feature", "kind", "value")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out log-loss of the bull model after each boosting round."""
    loaded, _ = move_models(spark, data_dir)
    curves = models.round_losses(loaded["bull"], move_split(spark, data_dir), "bull_30", "split")
    rounds = len(loaded["bull"].treeWeights)
    train, test = (curves.get(part, [math.nan] * rounds) for part in ("train", "test"))
    rows = [(i + 1, train[i], test[i]) for i in range(rounds)]
    return spark.createDataFrame(rows, "iteration int, train_loss double, validation_loss double")


def feature_attribution(spark: SparkSession, data_dir: str, permutations: int = 4) -> DataFrame:
    """Sampled Shapley contributions of each body-window input to the bull
    probability, for every held-out row, against the training mean window."""
    loaded, settings = move_models(spark, data_dir)
    split = move_split(spark, data_dir)
    n = settings["window"]
    mean = split.filter(F.col("split") == "train").select(
        *[F.avg(F.element_at("features", i + 1)).alias(f"m{i}") for i in range(n)]).first()
    baseline = [float(mean[f"m{i}"] or 0.0) for i in range(n)]
    test = split.filter(F.col("split") == "test")
    return models.sampled_shapley(loaded["bull"], test, baseline, permutations)


def fit_move_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression of the 30-bar upward excursion; the last tenth of the
    training rows by time is the early-stopping validation slice."""
    split = move_split(spark, data_dir)
    train = split.filter(F.col("split") == "train")
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    cut = train.select(F.percentile(micros, 0.9).alias("c"))  # one value
    train = train.withColumn("_val", micros > cut.scalar())
    model = models.fit_regressor(train, "up_30", "_val")
    test = split.filter(F.col("split") == "test")
    return models.predict(model, test).select("symbol", "ts", "prediction")


# Lengths of training that the window classifier tries, shortest first.
WINDOW_ROUNDS = (5, 15, 50)


def fit_window_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network on max-normalised body windows for the exclusive
    move label. Class 1 rows are repeated five times in training only, and the
    probabilities are brought back to how often the class really occurs."""
    split = features.exclusive_move_label(move_split(spark, data_dir))
    scaled = sampling.max_norm_rows(split, "features", 1, "scaled").drop("features") \
        .withColumnRenamed("scaled", "features")
    copies, known = 5, models.training_input(scaled.filter(F.col("split") == "train"))

    def fit(rows: DataFrame, rounds: int):
        return models.fit_mlp(sampling.replicate_class(rows, 1, copies), "label", [45, 12, 3], max_iter=rounds)

    def probabilities(model, rows: DataFrame) -> DataFrame:
        found = models.without_copies(models.vector_to_array("probability"), 1, copies)
        return model.transform(models.with_vector(rows)).withColumn("probabilities", found)

    # moves are rare, so a network trained too long sees them everywhere: the latest
    # training sessions say how long is best
    parts = sampling.session_split(known.drop("split"))
    early, late = parts.filter(F.col("split") == "train"), parts.filter(F.col("split") == "test")
    chance = F.greatest(F.element_at("probabilities", F.col("label") + 1), F.lit(1e-9))
    loss = {rounds: probabilities(fit(early, rounds), late).agg(F.avg(-F.log(chance))).first()[0] or 0.0
            for rounds in WINDOW_ROUNDS}
    model = fit(known, min(loss, key=loss.get))
    known.unpersist()
    out = probabilities(model, scaled.filter(F.col("split") == "test"))
    return out.select("symbol", "ts", "probabilities").withColumn(
        "prediction", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int"))


# Boosting rounds of the three-class direction model, shared by its cross-validation.
DIRECTION_ROUNDS = 20


def direction_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.random_split(feature_jobs.direction_rows(spark, data_dir), 0.2, seed)


def fit_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class boosted stumps on open-ratio windows, scored on the test split."""
    split = models.training_input(direction_split(spark, data_dir))
    model = models.fit_direction_model(split.filter(F.col("split") == "train"), rounds=DIRECTION_ROUNDS,
                                       at_once=models.fits_at_once(split, 3))
    out = models.score_direction(model, split.filter(F.col("split") == "test"))
    return out.select("symbol", "ts", "prediction", "probability")


def cross_validate(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = DIRECTION_ROUNDS) -> DataFrame:
    """Ten-fold accuracy of the direction classifier: mean and population std.

    On small tables several folds and classes are fitted at once, so that the scheduler
    interleaves their boosting rounds. On large ones a single fit keeps all cores busy, and
    only its copy of the rows is held beside the cached ones.
    """
    rows = models.training_input(sampling.stratified_folds(feature_jobs.direction_rows(spark, data_dir), k, 42)
                                 .select("features", "label", "fold"))
    at_once = models.fits_at_once(rows)

    def fold_accuracy(fold: int) -> float:
        model = models.fit_direction_model(rows.filter(F.col("fold") != fold), rounds=rounds, at_once=min(at_once, 3))
        scored = models.score_direction(model, rows.filter(F.col("fold") == fold))
        return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]

    with ThreadPoolExecutor(max_workers=max(1, min(at_once // 3, k))) as pool:
        accs = list(pool.map(fold_accuracy, range(k)))
    rows.unpersist()
    mean = sum(accs) / k
    std = math.sqrt(sum((a - mean) ** 2 for a in accs) / k)
    return spark.createDataFrame([(mean, std, k)], "mean_accuracy double, std_accuracy double, folds int")


# Forecaster: 60 scaled closes predict the next close.
FORECAST_SETTINGS = {"lookback": 60, "train_fraction": 0.9, "last_n": 100}


def forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookback windows of closes scaled per symbol by training-row extremes."""
    numbered = number_bars(load_bars(spark, data_dir, interval=1))
    split = sampling.time_split(numbered, FORECAST_SETTINGS["train_fraction"])
    scale = split.filter(F.col("split") == "train").groupBy("symbol").agg(
        F.min("close").alias("lo"), F.max("close").alias("hi"))
    df = split.join(scale, "symbol")
    width = F.when(F.col("hi") > F.col("lo"), F.col("hi") - F.col("lo")).otherwise(F.lit(1.0))
    df = df.withColumn("_w", width).withColumn("sclose", (F.col("close") - F.col("lo")) / F.col("_w"))
    wins = features.lookback_windows(df, FORECAST_SETTINGS["lookback"], "sclose")
    return wins.join(df.select("symbol", "ts", "seq", "split", "close", "lo", "_w"), KEY)


def forecaster(spark: SparkSession, data_dir: str):
    frame = forecast_frame(spark, data_dir).cache()
    model = models.fit_linear(frame.filter(F.col("split") == "train").withColumnRenamed("window", "features"),
                              "target")
    return model, frame


def _unscaled(model, rows: DataFrame) -> DataFrame:
    scored = models.predict(model, rows.withColumnRenamed("window", "features"))
    return scored.withColumn("predicted", F.col("prediction") * F.col("_w") + F.col("lo"))


def fit_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, errors of next-close forecasts over its last 100 test rows."""
    model, frame = forecaster(spark, data_dir)
    test = _unscaled(model, frame.filter(F.col("split") == "test"))
    last = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    tail = test.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") <= FORECAST_SETTINGS["last_n"])
    return evaluation.forecast_errors(tail.withColumnRenamed("close", "actual"))


def walk_forward(spark: SparkSession, data_dir: str, last_n: int = 400) -> DataFrame:
    """One-step forecasts from true history for each symbol's last ``last_n`` bars."""
    model, frame = forecaster(spark, data_dir)
    last = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    tail = frame.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") <= last_n)
    return _unscaled(model, tail).select("symbol", "ts", "predicted", F.col("close").alias("actual"))


def recursive_forecast(spark: SparkSession, data_dir: str, steps: int = 4) -> DataFrame:
    """Forecast ``steps`` bars past each symbol's last bar, feeding each
    forecast back into the window."""
    model, frame = forecaster(spark, data_dir)
    last = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    latest = frame.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1)
    # the next window ends with the latest scaled close
    state = latest.select("symbol", F.col("ts").alias("from_ts"), "lo", "_w",
                          F.concat(F.slice("window", 2, FORECAST_SETTINGS["lookback"] - 1),
                                   F.array(F.col("target"))).alias("features"))
    outs = []
    for step in range(1, steps + 1):
        scored = models.predict(model, state)
        outs.append(scored.select("symbol", "from_ts", F.lit(step).alias("step"),
                                  (F.col("prediction") * F.col("_w") + F.col("lo")).alias("predicted")))
        state = scored.select("symbol", "from_ts", "lo", "_w",
                              F.concat(F.slice("features", 2, FORECAST_SETTINGS["lookback"] - 1),
                                       F.array(F.col("prediction"))).alias("features"))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out
