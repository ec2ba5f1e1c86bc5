"""Splitting, rebalancing and scaling of training rows.

Random choices come from a seeded hash of each row's key, so results do not
depend on partitioning or reruns. Exact ranks within a class are built from
hash buckets: per-bucket counts form a small table whose running sums give each
bucket's offset, and rows are only sorted within their bucket, so no class is
ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEY = ("symbol", "ts")
HASH_BUCKET_BITS = 10


def key_hash(seed: int, keys=KEY) -> Column:
    """A non-negative 63-bit hash of the key columns under ``seed``."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def key_uniform(seed: int, keys=KEY) -> Column:
    """A uniform number in [0, 1) fixed by the key and ``seed``."""
    return key_hash(seed, keys).cast("double") / F.lit(float(2 ** 63))


def hash_rank(df: DataFrame, seed: int, groups=(), keys=KEY) -> DataFrame:
    """Add ``hash_rank`` (0-based) and ``group_rows``: each row's position within
    its group when rows are ordered by the seeded key hash (ties by key)."""
    h = key_hash(seed, keys)
    df = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 63 - HASH_BUCKET_BITS))
    counts = df.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    order = Window.partitionBy(*groups).orderBy("_b")
    counts = counts.withColumn("_off", F.sum("_bn").over(order) - F.col("_bn")) \
        .withColumn("group_rows", F.sum("_bn").over(Window.partitionBy(*groups)))
    # at most 2^HASH_BUCKET_BITS rows per group: a size bound that permits broadcasting
    df = df.join(F.broadcast(counts), [*groups, "_b"])
    within = Window.partitionBy(*groups, "_b").orderBy("_h", *keys)
    return (
        df.withColumn("hash_rank", F.col("_off") + F.row_number().over(within) - 1)
        .drop("_h", "_b", "_bn", "_off")
    )


def time_split(numbered: DataFrame, fraction: float = 0.9, keys=("symbol",)) -> DataFrame:
    """Per symbol (or other ``keys``), the first ``floor(fraction*m)`` bars by time are 'train'."""
    totals = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    df = numbered.join(totals, [*keys])
    split = F.when(F.col("seq") < F.floor(F.col("_m") * fraction), "train").otherwise("test")
    return df.withColumn("split", split).drop("_m")


def session_split(rows: DataFrame, one_in: int = 10) -> DataFrame:
    """Of the distinct sessions among the rows, the latest ``ceil(n / one_in)`` are
    'test' for every symbol, the earlier ones 'train'; a lone session is 'train'.

    Labels end with their session, so no training label looks into the test span.
    """
    df = rows.withColumn("_day", F.to_date("ts"))
    days = df.select("_day").distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy())
    held = F.when(n > 1, F.ceil(n / one_in)).otherwise(0)
    split = F.when(F.row_number().over(Window.orderBy(F.desc("_day"))) <= held, "test").otherwise("train")
    # one row per calendar day: a bounded broadcast
    return df.join(F.broadcast(days.withColumn("split", split)), "_day").drop("_day")


def session_parts(sessions: DataFrame, one_in: int = 10) -> DataFrame:
    """``session`` and ``split``: of the distinct sessions, the latest ``ceil(n / one_in)``
    are 'test', as many before them 'validate', the rest 'train'."""
    days = sessions.select("session").distinct()  # one row per calendar day
    held = F.ceil(F.count(F.lit(1)).over(Window.partitionBy()) / one_in)
    back = F.row_number().over(Window.orderBy(F.desc("session")))
    return days.withColumn("split", F.when(back <= held, "test").when(back <= 2 * held, "validate").otherwise("train"))


def three_way_split(rows: DataFrame, parts: DataFrame, label_end: str = "label_session") -> DataFrame:
    """``rows`` with the ``split`` of their ``session``, without those whose label looks
    into a later part: ``label_end`` names the session of the last bar that it looks at."""
    ends = parts.select(F.col("session").alias(label_end), F.col("split").alias("_end"))
    # one row per calendar day: a bounded broadcast
    return rows.join(F.broadcast(parts), "session").join(F.broadcast(ends), label_end) \
        .where(F.col("split") == F.col("_end")).drop("_end")


def fit_ranges(rows: DataFrame, columns: list[str], keys=("symbol",)) -> DataFrame:
    """A scaler: smallest and largest value of each column per key, as ``<column>_range``."""
    return rows.groupBy(*keys).agg(*[F.struct(F.min(c).cast("double").alias("low"), F.max(c).cast("double").alias("high"))
                                     .alias(f"{c}_range") for c in columns])


def to_range(value: Column, fitted: Column) -> Column:
    """``value`` on the scale that takes the fitted range to [-1, 1]; 0 if that is a point."""
    width = fitted["high"] - fitted["low"]
    return F.when(width > 0, 2 * (value - fitted["low"]) / width - 1).otherwise(0.0)


def from_range(scaled: Column, fitted: Column) -> Column:
    """The value that ``to_range`` takes to ``scaled``."""
    return fitted["low"] + (scaled + 1) * (fitted["high"] - fitted["low"]) / 2


def random_split(rows: DataFrame, test: float = 0.2, seed: int = 42, keys=KEY) -> DataFrame:
    """Seeded, repeatable split: a row is 'test' when its key hash falls below ``test``."""
    return rows.withColumn("split", F.when(key_uniform(seed, keys) < test, "test").otherwise("train"))


def undersample(rows: DataFrame, label: int = 0, keep: float = 0.6, seed: int = 42,
                label_col: str = "label", keys=KEY) -> DataFrame:
    """Exactly ``round_half_even(keep * n)`` rows of one class (chosen by key hash)
    and every row of the other classes."""
    target = rows.filter(F.col(label_col) == label)
    ranked = hash_rank(target, seed, (), keys)
    k = F.bround(F.col("group_rows") * F.lit(keep), 0)
    kept = ranked.filter(F.col("hash_rank") < k).drop("hash_rank", "group_rows")
    others = rows.filter((F.col(label_col) != label) | F.col(label_col).isNull())
    return kept.unionByName(others)


def replicate_class(rows: DataFrame, label: int = 1, copies: int = 5, label_col: str = "label") -> DataFrame:
    """Every row of one class ``copies`` times (``copy`` 1..copies); others once."""
    n = F.when(F.col(label_col) == label, F.lit(copies)).otherwise(F.lit(1))
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), n)))


def one_hot(rows: DataFrame, classes: int = 3, label_col: str = "label") -> DataFrame:
    """Class label to an indicator array of length ``classes``."""
    return rows.withColumn("onehot", F.transform(
        F.sequence(F.lit(0), F.lit(classes - 1)), lambda i: F.when(i == F.col(label_col), 1).otherwise(0)))


def stratified_folds(rows: DataFrame, k: int = 10, seed: int = 42, label_col: str = "label",
                     keys=KEY) -> DataFrame:
    """Fold 0..k-1 per row: the seeded hash rank within its class, modulo ``k``,
    so fold sizes within a class differ by at most one."""
    ranked = hash_rank(rows, seed, (label_col,), keys)
    return ranked.withColumn("fold", (F.col("hash_rank") % k).cast("int")).drop("hash_rank", "group_rows")


def max_norm_rows(rows: DataFrame, col: str = "features", digits: int = 1, out: str = "scaled") -> DataFrame:
    """Each vector divided by its largest magnitude, rounded half to even; an
    all-zero vector stays zeros."""
    from barflow.functions.stats import rint_round

    m = F.array_max(F.transform(col, lambda x: F.abs(x)))
    return rows.withColumn(out, F.transform(
        col, lambda x: F.when(m == 0, F.lit(0.0)).otherwise(rint_round(x / m, digits))))


def vector_summary(rows: DataFrame, col: str = "features", head: int = 12) -> DataFrame:
    """Sum of all elements and of the first ``head`` elements."""
    total = F.aggregate(col, F.lit(0.0), lambda a, x: a + x)
    first = F.aggregate(F.slice(col, 1, head), F.lit(0.0), lambda a, x: a + x)
    return rows.withColumn("total", total).withColumn("head12", first)
