"""Model training and scoring on MLlib.

Features travel as ``array<double>`` columns and become vectors only at the
MLlib edge. Every estimator here trains distributed (tree aggregation over
partitions); scoring is a plain ``transform``. Models are saved with the
feature and label settings they were trained on, so a scorer cannot pair a
model with the wrong window length or label.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, MultilayerPerceptronClassifier,
                                       OneVsRestModel)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from barflow.session import is_directory, path_exists, read_text, write_text

VEC = "_fv"


def with_vector(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(VEC, array_to_vector(F.col(col)))


def positive_weight(train: DataFrame, label: str) -> float:
    """Negatives per positive among training rows (1 when there are none)."""
    row = train.agg(F.count_if(F.col(label) == 0).alias("n"), F.count_if(F.col(label) == 1).alias("p")).first()
    return float(row["n"]) / row["p"] if row["p"] else 1.0


# rows of training vectors per partition (about 50 MB for 60 doubles a row)
TRAINING_ROWS_PER_PARTITION = 100_000


def training_input(rows: DataFrame, rows_per_partition: int = TRAINING_ROWS_PER_PARTITION,
                   level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER) -> DataFrame:
    """Cache training rows in ``ceil(rows / rows_per_partition)`` partitions.

    Iterative estimators run several jobs per boosting round or epoch, so on
    small inputs the cost is per-task overhead; on large inputs the count keeps
    partitions near the size the shuffle would choose anyway.
    """
    n = rows.count()
    parts = max(1, -(-n // rows_per_partition))
    return rows.repartition(parts).persist(level)


def fit_binary_gbt(train: DataFrame, label: str, max_iter: int = 40, depth: int = 4, step: float = 0.1,
                   subsample: float = 0.5, seed: int = 7) -> GBTClassificationModel:
    """Boosted trees for a 0/1 label, positives weighted by the class ratio."""
    w = positive_weight(train, label)
    data = with_vector(train).withColumn("_w", F.when(F.col(label) == 1, F.lit(w)).otherwise(F.lit(1.0))) \
        .withColumn("_y", F.col(label).cast("double"))
    gbt = GBTClassifier(featuresCol=VEC, labelCol="_y", weightCol="_w", maxIter=max_iter, maxDepth=depth,
                        stepSize=step, subsamplingRate=subsample, seed=seed)
    return gbt.fit(data)


def save_models(models: dict, settings: dict, path: str) -> None:
    """Save named models with their settings in ``path``."""
    for name, m in models.items():
        m.write().overwrite().save(f"{path}/{name}")
    write_text(f"{path}/settings.json", json.dumps(settings))


def load_models(path: str, names=("bull", "bear"), kind=GBTClassificationModel) -> tuple[dict, dict]:
    settings = json.loads(read_text(f"{path}/settings.json"))
    return {n: kind.load(f"{path}/{n}") for n in names}, settings


def models_exist(path: str, names=("bull", "bear")) -> bool:
    return all(is_directory(f"{path}/{n}") for n in names) and path_exists(f"{path}/settings.json")


def positive_probability(model, df: DataFrame, out: str) -> DataFrame:
    """Add the model's probability of class 1 as ``out``."""
    cols = df.columns
    scored = model.transform(with_vector(df))
    return scored.select(*cols, vector_to_array("probability")[1].alias(out))


def score_moves(models: dict, rows: DataFrame) -> DataFrame:
    """Add ``p_bull`` and ``p_bear`` from the two move models."""
    out = positive_probability(models["bull"], rows, "p_bull")
    return positive_probability(models["bear"], out, "p_bear")


def decide(scored: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Binary calls: a probability strictly above ``threshold``."""
    return scored.withColumn("call_bull", F.col("p_bull") > threshold) \
        .withColumn("call_bear", F.col("p_bear") > threshold)


def score_histogram(scored: DataFrame, score: str = "p", label: str = "label", bins: int = 1024) -> DataFrame:
    """``bin``, ``rows`` and ``hits`` (label 1): scores above ``bin / bins``, up to the next limit."""
    # a power of two keeps the limits exact
    return scored.groupBy(F.greatest(F.ceil(F.col(score) * bins) - 1, F.lit(0)).cast("int").alias("bin")) \
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label)).alias("hits"))


def best_limit(scored: DataFrame, score: str = "p", label: str = "label", bins: int = 1024) -> float:
    """The limit above which calls have the best F1 score, the highest of equals.

    Searched over a histogram, so the rows are read once and at most ``bins`` counts
    leave the cluster. Without a row of label 1 no limit is better than another: 0.5.
    """
    table = sorted((r["bin"], r["rows"], r["hits"] or 0) for r in score_histogram(scored, score, label, bins).collect())
    total, calls, found, best = sum(r[2] for r in table), 0, 0, (0.0, 0.5)
    for edge, rows, hits in table[::-1]:
        calls, found = calls + rows, found + hits
        if total and 2 * found / (calls + total) > best[0]:
            best = 2 * found / (calls + total), edge / bins
    return best[1]


def without_copies(probabilities: Column, label: int, copies: int) -> Column:
    """Class probabilities of a model that saw every row of ``label`` ``copies`` times,
    as they are for the rows as they came."""
    single = F.transform(probabilities, lambda p, k: F.when(k == label, p / copies).otherwise(p))
    total = F.aggregate(single, F.lit(0.0), lambda a, p: a + p)
    return F.transform(single, lambda p: p / total)


def multi_call(probabilities: Column, threshold: float = 0.5) -> Column:
    """Sum of the class indices whose probability reaches ``threshold`` (0 if none)."""
    idx = F.sequence(F.lit(0), F.size(probabilities) - 1)
    return F.aggregate(idx, F.lit(0), lambda acc, i: acc + F.when(
        F.element_at(probabilities, i + 1) >= threshold, i).otherwise(0))


def fits_at_once(rows: DataFrame, most: int = 9) -> int:
    """How many models to fit at the same time on cached ``rows``.

    Each fit keeps its own binned copy of the rows. One that has a partition for every core
    leaves nothing for a second, which would only take more memory and disk.
    """
    return max(1, min(most, rows.sparkSession.sparkContext.defaultParallelism // max(1, rows.rdd.getNumPartitions())))


def fit_direction_model(train: DataFrame, label: str = "label", rounds: int = 30, seed: int = 7,
                        at_once: int = 1) -> OneVsRestModel:
    """Three classes from boosted stumps, one-vs-rest, ``at_once`` of them at a time.

    The classes are fitted on ``train`` as it is cached, without the copy that ``OneVsRest`` keeps.
    """
    data = with_vector(train).select(VEC, F.col(label).cast("double").alias("_y"))
    classes = int(data.agg(F.max("_y")).first()[0]) + 1

    def fit(k: int) -> GBTClassificationModel:
        stumps = GBTClassifier(featuresCol=VEC, labelCol="_is", maxIter=rounds, maxDepth=1, stepSize=0.3, seed=seed)
        return stumps.fit(data.select(VEC, (F.col("_y") == k).cast("double").alias("_is")))

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        model = OneVsRestModel(list(pool.map(fit, range(classes))))
    return model.setFeaturesCol(VEC)


def score_direction(model, rows: DataFrame) -> DataFrame:
    """``prediction`` and the normalised one-vs-rest probability of that class.

    Each binary stump ensemble gives a margin ``m``; its class probability is
    ``1/(1+exp(-2m))``, and the three are normalised to sum to one.
    """
    cols = rows.columns
    scored = model.transform(with_vector(rows))
    raw = vector_to_array("rawPrediction")
    probs = F.transform(raw, lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m)))
    total = F.aggregate(probs, F.lit(0.0), lambda a, x: a + x)
    pred = F.col("prediction").cast("int")
    return scored.select(*cols, pred.alias("prediction"),
                         (F.element_at(probs, pred + 1) / total).alias("probability"))


def fit_regressor(train: DataFrame, label: str, validation_col: str, max_iter: int = 60, depth: int = 3,
                  seed: int = 7):
    """Boosted regression with early stopping on the rows flagged in ``validation_col``.

    Absolute loss: the target is a skewed excursion, and the fitted values move
    toward its conditional median rather than being pulled by outliers.
    """
    data = with_vector(train).withColumn("_y", F.col(label).cast("double"))
    gbt = GBTRegressor(featuresCol=VEC, labelCol="_y", validationIndicatorCol=validation_col, lossType="absolute",
                       maxIter=max_iter, maxDepth=depth, stepSize=0.1, validationTol=0.001, seed=seed)
    return gbt.fit(data)


def fit_mlp(train: DataFrame, label: str, layers: list[int], max_iter: int = 100, seed: int = 7):
    data = with_vector(train).withColumn("_y", F.col(label).cast("double"))
    mlp = MultilayerPerceptronClassifier(featuresCol=VEC, labelCol="_y", layers=layers, maxIter=max_iter,
                                         blockSize=256, seed=seed)
    return mlp.fit(data)


def fit_linear(train: DataFrame, label: str, reg: float = 0.0):
    data = with_vector(train).withColumn("_y", F.col(label).cast("double"))
    return LinearRegression(featuresCol=VEC, labelCol="_y", regParam=reg, elasticNetParam=0.0,
                            solver="normal").fit(data)


def predict(model, rows: DataFrame, col: str = "features", out: str = "prediction") -> DataFrame:
    cols = [c for c in rows.columns if c != out]
    return model.transform(with_vector(rows, col)).select(*cols, F.col("prediction").alias(out))


def importance_rows(spark, model, names: list[str] | None = None) -> DataFrame:
    """Ranked table of a model's feature importances (trees) or weights (linear)."""
    if hasattr(model, "featureImportances"):
        values = model.featureImportances.toArray().tolist()
        kind = "importance"
    else:
        values = model.coefficients.toArray().tolist()
        kind = "weight"
    names = names or [f"f{i}" for i in range(len(values))]
    df = spark.createDataFrame([(i, names[i], float(v)) for i, v in enumerate(values)],
                               "feature_index int, feature string, value double")
    from pyspark.sql.window import Window
    # one row per feature: a table as wide as the model's input
    return df.withColumn("kind", F.lit(kind)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.abs(F.col("value")).desc(), "feature_index")).cast("int"))


def boosted_trees(model) -> list[tuple]:
    """The trees of a boosted model, to evaluate on whole batches of rows: ``(value,)`` for
    a leaf, with the tree's weight in it, and ``(feature, threshold, left, right)`` above."""
    def read(node, weight: float) -> tuple:
        if node.subtreeDepth() == 0:
            return (weight * node.prediction(),)
        split = node.split()
        return split.featureIndex(), split.threshold(), read(node.leftChild(), weight), read(node.rightChild(), weight)

    return [read(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]


def round_losses(model, rows: DataFrame, label: str, by: str, col: str = "features") -> dict[str, list[float]]:
    """Mean log-loss (twice the usual one, as in training) of a boosted classifier after
    each of its rounds, for every value of ``by``. All groups and rounds share one pass over ``rows``."""
    trees = boosted_trees(model)

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, y = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            x = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1)
            found = np.empty((len(trees), len(y)))
            for k, tree in enumerate(trees):
                todo = [(tree, np.arange(len(y)))]
                while todo:
                    node, at = todo.pop()
                    if len(node) == 1:
                        found[k, at] = node[0]
                        continue
                    left = x[at, node[0]] <= node[1]
                    todo += [(node[2], at[left]), (node[3], at[~left])]
            loss = 2 * np.logaddexp(0, -2 * (2 * y - 1) * found.cumsum(axis=0))
            names = sorted(set(groups))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), _lists(np.stack([loss[:, groups == g].sum(axis=1) for g in names]), len(trees)),
                 pa.array([int((groups == g).sum()) for g in names])], ["part", "losses", "n"])

    sums = rows.select(by, F.col(label).cast("double"), col).mapInArrow(losses, "part string, losses array<double>, n bigint")
    means = sums.select("part", "n", F.posexplode("losses")).groupBy("part", "pos").agg(F.sum("col") / F.sum("n"))
    out: dict[str, list[float]] = {}
    for part, _, mean in sorted(means.collect()):
        out.setdefault(part, []).append(mean)
    return out


# Input rows whose contributions are computed together.
SHAPLEY_ROWS = 1024


def switched_margins(trees: list[tuple], x: np.ndarray, base: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """The model's margin after 0, 1, ... ``d`` features went from ``base`` to a row of ``x``.

    ``turn`` (rows, orders, ``d``) says when each feature does. A hybrid vector stays in its
    leaf until a feature of the path switches, so each leaf counts for one run of steps,
    and no hybrid vector is built.
    """
    rows, orders, d = turn.shape
    turn, change = turn.reshape(-1, d), np.zeros((rows * orders, d + 2))
    for tree in trees:
        # walks in a node, with the first and last step at which they are there
        every = np.arange(rows * orders)
        todo = [(tree, every, np.zeros_like(every), np.full_like(every, d))]
        while todo:
            node, at, first, last = todo.pop()
            if len(node) == 1:
                change[at, first] += node[0]
                change[at, last + 1] -= node[0]
                continue
            feature, threshold, *children = node
            switch, left = turn[at, feature], x[at // orders, feature] <= threshold
            for child, side in zip(children, (True, False)):
                start = first if (base[feature] <= threshold) == side else np.maximum(first, switch + 1)
                end = np.where(left == side, last, np.minimum(last, switch))
                if (there := start <= end).any():
                    todo.append((child, at[there], start[there], end[there]))
    return change.cumsum(axis=1)[:, :-1].reshape(rows, orders, d + 1)


def sampled_shapley(model, rows: DataFrame, baseline: list[float], permutations: int = 4, seed: int = 11,
                    keys=("symbol", "ts"), col: str = "features") -> DataFrame:
    """Additive per-row contributions by sampled Shapley values (Strumbelj and
    Kononenko, 2014) against a baseline vector.

    For each row and each of ``permutations`` seeded feature orders, features
    switch from the baseline to the row's value one at a time; the change in
    the positive-class probability at each switch is that feature's
    contribution. Each order telescopes, so the contributions of every row sum
    to ``prediction - base_value``. ``model`` is a boosted classifier.
    """
    d, n = len(baseline), len(keys)
    base, trees = np.array(baseline, float), boosted_trees(model)

    # seeded orders of the feature indices per row, independent of partitioning
    hashes = F.array(*[F.xxhash64(F.lit(seed), F.lit(m), *[F.col(c) for c in keys], F.lit(j))
                       for m in range(permutations) for j in range(d)])

    def contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SHAPLEY_ROWS):
                part = batch.slice(at, SHAPLEY_ROWS)
                x = part.column(n).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
                drawn = part.column(n + 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, permutations, d)
                turn = drawn.argsort(axis=2, kind="stable").argsort(axis=2)  # when each feature switches
                p = 1 / (1 + np.exp(-2 * switched_margins(trees, x, base, turn)))
                change = np.take_along_axis(np.diff(p, axis=2), turn, axis=2).mean(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:n], _lists(change, d), pa.array(p[:, 0, 0]), pa.array(p[:, 0, -1])],
                    [*keys, "contributions", "base_value", "prediction"])

    numbers = ArrayType(DoubleType())
    made = {"contributions": numbers, "base_value": DoubleType(), "prediction": DoubleType()}
    return rows.select(*keys, F.col(col).cast(numbers).alias("_x"), hashes.alias("_drawn")).mapInArrow(
        contributions, StructType([*rows.select(*keys).schema, *[StructField(c, t) for c, t in made.items()]]))


def _lists(values: np.ndarray, length: int) -> pa.Array:
    """Numbers of any shape as an array of lists of ``length``."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, length), pa.int32()), pa.array(values.ravel()))
