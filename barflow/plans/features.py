"""Feature, label and sampling jobs over the stored vendor bar table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import evaluation, features, neighbours, sampling
from barflow.operators.frames import number_bars, number_sessions
from barflow.session import new_run_path, write_text
from barflow.sources.bars import load_bars

KEY = ["symbol", "ts"]

# Settings of the body-window training set; stored beside the table and with models.
TRAINING_SETTINGS = {
    "window": 45,
    "min_anchor": 1.0,
    "label_points": 100.0,
    "horizons": [30, 60],
    "scope": "session",
    "test_one_in": 10,
}


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_sessions(load_bars(spark, data_dir, interval=1))


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_bars(load_bars(spark, data_dir, interval=1))


def body_windows(spark: SparkSession, data_dir: str, n: int = 45) -> DataFrame:
    return features.body_windows(_bars(spark, data_dir), n=n).select("symbol", "ts", "anchor", "features")


def excursion_labels(spark: SparkSession, data_dir: str, points: float = 100.0) -> DataFrame:
    return features.excursion_labels(_bars(spark, data_dir), points=points).select(
        "symbol", "ts", *features.LABEL_COLUMNS)


def summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.summary_features(_bars(spark, data_dir))


def ratio_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.ratio_windows(_numbered(spark, data_dir), n=60)


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lookback_windows(_numbered(spark, data_dir), n=60)


def pivot_slope_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pivot_slope_features(_numbered(spark, data_dir))


def pivot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pivot_lines(_numbered(spark, data_dir))


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.direction_label(_numbered(spark, data_dir))


def exclusive_move_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.exclusive_move_label(excursion_labels(spark, data_dir)).select(
        "symbol", "ts", "label", "binary_up")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.class_balance(excursion_labels(spark, data_dir))


def summary_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = _bars(spark, data_dir)
    labs = features.excursion_labels(bars).select("symbol", "ts", *features.LABEL_COLUMNS)
    return features.summary_features(bars).join(labs, KEY)


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.feature_histogram(summary_with_labels(spark, data_dir), "body_pct", "bull_30", 20)


def rule_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.rule_hit_rate(summary_with_labels(spark, data_dir))


# A bar is small, but its window and labels take some 200 neighbours into account.
WINDOW_BARS_PER_PARTITION = 50_000


def training_rows(spark: SparkSession, data_dir: str, n: int = 45) -> DataFrame:
    """Body windows with their move labels (both eligible, anchor present).

    Both look at the bars of one session, so they are computed side by side in one pass.
    """
    bars = number_sessions(load_bars(spark, data_dir, interval=1, rows_per_partition=WINDOW_BARS_PER_PARTITION))
    rows = features.body_windows(features.with_excursions(bars), n=n)
    return rows.filter(features.eligible() & F.col("symbol").isNotNull() & F.col("ts").isNotNull()) \
        .select(*KEY, "features", *features.LABEL_COLUMNS)


def training_split(spark: SparkSession, data_dir: str, n: int = 45) -> DataFrame:
    return sampling.session_split(training_rows(spark, data_dir, n), TRAINING_SETTINGS["test_one_in"])


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: body windows plus move labels, the latest tenth of the sessions held out,
    written as a table with its settings stored beside it."""
    out = new_run_path(spark, "training_set")
    split = training_split(spark, data_dir).select(
        "symbol", "ts", "features", "bull_30", "bear_30", "bull_60", "bear_60", "split")
    split.write.mode("overwrite").partitionBy("split").parquet(f"{out}/table")
    write_text(f"{out}/settings.json", json.dumps(TRAINING_SETTINGS), spark)
    return spark.read.parquet(f"{out}/table").select(
        "symbol", "ts", "features", "bull_30", "bear_30", "bull_60", "bear_60", "split")


def max_norm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.max_norm_rows(body_windows(spark, data_dir)).select("symbol", "ts", "scaled")


def vector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.vector_summary(body_windows(spark, data_dir)).select("symbol", "ts", "total", "head12")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.time_split(_numbered(spark, data_dir)).select("symbol", "ts", "split")


def random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.random_split(training_rows(spark, data_dir).select(*KEY), 0.2, seed)


def undersample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.undersample(exclusive_move_label(spark, data_dir).select("symbol", "ts", "label"), 0, 0.6, seed)


def replicate_class(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = exclusive_move_label(spark, data_dir).select("symbol", "ts", "label")
    return sampling.replicate_class(rows, 1, 5).select("symbol", "ts", "copy", "label")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.one_hot(direction_label(spark, data_dir), 3).select("symbol", "ts", "onehot")


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.stratified_folds(direction_label(spark, data_dir), 10, seed).select(
        "symbol", "ts", "label", "fold")


def smote(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Max-scaled body windows of the training set with the 30-bar bull label,
    its training rows grown to balanced classes by SMOTE on the 5 nearest
    same-class neighbours. Test rows stay as they are."""
    rows = sampling.max_norm_rows(training_split(spark, data_dir))
    rows = rows.select("symbol", "ts", "split", F.col("scaled").alias("features"), F.col("bull_30").alias("label"))
    grown = neighbours.smote(rows.where("split = 'train'"), groups=("split",), k=k, seed=seed)
    return grown.unionByName(rows.where("split <> 'train'").withColumn("synthetic", F.lit(False)))


def direction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-ratio windows joined to the three-class direction label."""
    return features.direction_rows(_numbered(spark, data_dir).filter("symbol is not null and ts is not null"))

