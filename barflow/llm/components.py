"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import new_run_path


def _stored(edges: DataFrame, root: str, name: str) -> DataFrame:
    """``edges`` written to the shared folder and read again: a short lineage that survives lost executors."""
    edges.write.parquet(f"{root}/{name}")
    return edges.sparkSession.read.schema("a bigint, b bigint").parquet(f"{root}/{name}")


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns ``a`` and ``b``).

    A component is named by its smallest id. Each step points every neighbour of a
    node at the smallest node among them, first for larger neighbours, then for
    smaller ones, until each node points straight at its component. A node with very
    many links is only ever aggregated and joined, never collected.
    """
    root = new_run_path(links.sparkSession, "components")
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, step, before = _stored(ordered, root, "0"), 0, None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("m").alias("b")).where("a <> b").distinct()
        step += 1
        edges = _stored(small, root, str(step))
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
