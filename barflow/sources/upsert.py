"""Batch-by-batch merge of vendor bar loads into a stored bar table.

Loads arrive in batches (one per load date). Each batch inserts new bars and
replaces a stored bar only with a strictly later load; the set of load times
seen per bar is kept so replaying a batch changes nothing. A batch writes new
versions of only the sessions it touches, once, into a folder of its own; the
latest committed version of each session is the table.
A commit marker per batch lets a restarted run resume after the last
committed batch; replaying a half-applied batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from barflow.session import list_names, make_dirs, write_text
from barflow.sources.bars import PRICE_COLUMNS, plain_symbol, split_valid

BAR_KEY = ["symbol", "interval_min", "ts"]
STATE_COLUMNS = [*BAR_KEY, *PRICE_COLUMNS, "volume", "loaded_at", "seen", "session"]


def prepare_loads(raw: DataFrame) -> DataFrame:
    """Accepted vendor rows in table form, tagged with their load batch date."""
    ok, _ = split_valid(raw)
    return ok.select(
        plain_symbol(F.col("symbol")).alias("symbol"), "interval_min", F.col("bar_ts").alias("ts"),
        *PRICE_COLUMNS, "volume", "loaded_at", F.to_date("bar_ts").alias("session"),
        F.to_date("loaded_at").alias("batch"),
    )


def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one batch into stored rows of the sessions it touches.

    Per bar, the version with the latest ``loaded_at`` wins (the stored one on
    a tie), and ``seen`` is the union of load times.
    """
    inc = batch.withColumn("seen", F.array(F.col("loaded_at"))).withColumn("_src", F.lit(1)) \
        .select(*STATE_COLUMNS, "_src")
    old = stored.withColumn("_src", F.lit(0)).select(*STATE_COLUMNS, "_src")
    both = old.unionByName(inc)
    w = Window.partitionBy(*BAR_KEY)
    best = Window.partitionBy(*BAR_KEY).orderBy(F.col("loaded_at").desc(), F.col("_src").asc())
    return (
        both.withColumn("_seen_all", F.array_distinct(F.flatten(F.collect_list("seen").over(w))))
        .withColumn("_r", F.row_number().over(best))
        .filter(F.col("_r") == 1)
        .withColumn("seen", F.array_sort("_seen_all"))
        .select(*STATE_COLUMNS)
    )


def _current(spark: SparkSession, root: str, done: list[str]) -> dict[str, str]:
    """The folder of the latest version of each session that the ``done`` batches wrote."""
    return {name: f"{root}/table/load={b}/{name}" for b in sorted(done)
            for name in list_names(f"{root}/table/load={b}", spark) if name.startswith("session=")}


def _stored(spark: SparkSession, root: str, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/table").parquet(*folders).select(*schema.names)


def run_upsert(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Apply every load batch in date order to the table under ``root``.

    Batches already committed are skipped, so a rerun resumes where a stopped
    run left off. Returns the final table with ``versions`` per bar.
    """
    loads = prepare_loads(raw)
    schema = loads.withColumn("seen", F.array(F.col("loaded_at"))).select(*STATE_COLUMNS).schema
    # one row per load date and session that it touches: a small, bounded list that drives the batch loop
    touched: dict[str, set[str]] = {}
    for r in loads.select("batch", "session").distinct().collect():
        touched.setdefault(r["batch"].isoformat(), set()).add(f"session={r['session'] or '__HIVE_DEFAULT_PARTITION__'}")
    make_dirs(f"{root}/_commits", spark)
    done = list_names(f"{root}/_commits", spark)
    current = _current(spark, root, done)
    for b in sorted(touched.keys() - set(done)):
        batch = loads.filter(F.col("batch") == F.lit(b).cast("date")).drop("batch")
        stored = _stored(spark, root, [current[name] for name in sorted(touched[b] & current.keys())], schema)
        merge_batch(stored, batch).write.mode("overwrite").partitionBy("session").parquet(f"{root}/table/load={b}")
        write_text(f"{root}/_commits/{b}", "committed\n", spark)
        current |= {name: f"{root}/table/load={b}/{name}" for name in touched[b]}
    final = _stored(spark, root, sorted(current.values()), schema)
    return final.select(*BAR_KEY[:2], "ts", *PRICE_COLUMNS, "volume", "loaded_at",
                        F.size("seen").cast("long").alias("versions"))
