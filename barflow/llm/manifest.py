"""A Merkle manifest of a dataset: proofs that a row is unchanged, without the other rows.

Rows are leaves, ordered within their group. Every 16 neighbours form a parent:
conditional aggregates spread them into 16 columns, whose concatenation is hashed.
The same columns without a child's own are that child's siblings. Each group ends
in one digest, and these digests form one more tree with the root of the dataset.
Only digests are moved, and a parent never has more than 16 children, so a group of
any size spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import new_run_path

FANOUT = 16
_PROOF = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column | str) -> Column:
    """Lowercase hex SHA-256 of a row's fields, each with its length in bytes, so that
    no two rows are written alike; null is told apart from an empty text."""
    def field(c: Column | str) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(proof, leaf, lambda at, s: F.sha2(F.concat(s["left"], at, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _placed(nodes: DataFrame, order: list[str], save: Callable) -> DataFrame:
    """``nodes`` (``tree``, ``node``) with their ``place`` in the tree and its ``size``.

    Rows are range-partitioned in order, so a place is the row's number in its part
    plus the counts of earlier parts (one row per part and tree)."""
    keys = ["tree", *order]
    ordered = save(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .select("tree", "node", F.monotonically_increasing_id().alias("at")))
    ordered = ordered.withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    starts = parts.select("tree", "part", F.sum("n").over(tree).alias("size"),
                          (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return save(ordered.join(starts, ["tree", "part"]).select("tree", "node", "size", (F.col("at") + F.col("shift")).alias("place")))


def _levels(nodes: DataFrame, save: Callable) -> list[DataFrame]:
    """Parents, grandparents and so on: ``tree``, ``place``, ``size`` (nodes of the tree
    on this level), ``node`` and the children ``c0`` to ``c15``."""
    levels, most = [], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        slots = [F.first(F.when(F.col("place") % FANOUT == k, F.col("node")), ignorenulls=True).alias(f"c{k}")
                 for k in range(FANOUT)]
        runs = nodes.where("size > 1").groupBy(
            "tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("size") / FANOUT).alias("size")).agg(*slots)
        digest = F.sha2(F.concat_ws("", *[F.col(f"c{k}.digest") for k in range(FANOUT)]), 256)
        levels.append(save(runs.withColumn("node", F.struct(digest.alias("digest")))))
        nodes, most = levels[-1], -(-most // FANOUT)
    return levels


def _tops(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The one node that is left of each tree: ``tree``, ``digest``."""
    tops = nodes.where("size = 1").select("tree", "node.digest")
    for level in levels:
        tops = tops.union(level.where("size = 1").select("tree", "node.digest"))
    return tops


def _descend(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``node`` of every leaf with its ``proof``: its siblings on each level, then the
    ``proof`` that ``tops`` has for its tree, and the column ``of`` of ``tops``."""
    digests = [F.col(f"c{k}.digest") for k in range(FANOUT)]
    children = F.explode(F.array(*[F.struct(
        F.lit(k).alias("slot"), F.col(f"c{k}").alias("node"),
        F.concat_ws("", *digests[:k]).alias("left") if k else F.lit("").alias("left"),
        F.concat_ws("", *digests[k + 1:]).alias("right") if k < FANOUT - 1 else F.lit("").alias("right"))
        for k in range(FANOUT)])).alias("child")
    leaves, above = nodes.where("size = 1").join(tops, "tree").select("node", "proof", "of"), None
    for number, level in reversed(list(enumerate(levels))):
        reached = level.where("size = 1").join(tops, "tree")
        if above is not None:
            reached = reached.unionByName(level.where("size > 1").join(above, ["tree", "place"]))
        below = reached.select("tree", "place", "proof", "of", children).where("child.node is not null").select(
            "tree", (F.col("place") * FANOUT + F.col("child.slot")).alias("place"), "child.node",
            F.concat(F.array(F.struct("child.left", "child.right")), "proof").alias("proof"), "of")
        if not number:
            return leaves.unionByName(below.select("node", "proof", "of"))
        above = below.drop("node")
    return leaves


def add_proofs(leaves: DataFrame, group: str = "source", order: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's group), ``root`` and ``proof``.

    ``digest`` names a column with a hex digest per row (see ``row_digest``); give the
    digests and the columns that you need back, not whole texts. Leaves are ordered by
    ``order``, nulls first, and then by digest, so repeated rows stand side by side,
    each with its own proof. Rows with a null group form a group of their own, before
    the others. Columns named like a new one are replaced. An empty table stays empty.
    """
    spark, root = leaves.sparkSession, new_run_path(leaves.sparkSession, "manifest")
    written = iter(range(1000))

    def save(df: DataFrame) -> DataFrame:
        path = f"{root}/{next(written)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    kept = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before "="
    nodes = _placed(save(leaves.select(
        name.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest"),
        F.struct(F.col(digest).alias("digest"), F.struct(*[leaves[f"`{c}`"] for c in kept]).alias("row")).alias("node"))),
        ["key", "digest"], save)
    levels = _levels(nodes, save)
    groups = _placed(save(_tops(nodes, levels).select(
        F.lit("").alias("tree"), F.col("tree").alias("key"),
        F.struct("digest", F.struct("tree", "digest").alias("row")).alias("node"))), ["key"], save)
    group_levels = _levels(groups, save)
    whole = _tops(groups, group_levels).select("tree", F.col("digest").alias("of"), F.array().cast(_PROOF).alias("proof"))
    tops = save(_descend(groups, group_levels, whole).select(
        "node.row.tree", "proof", F.struct(F.col("node.row.digest").alias("subroot"), F.col("of").alias("root")).alias("of")))
    return _descend(nodes, levels, tops).select("node.row.*", "of.subroot", "of.root", "proof")


def verified_rows(leaves: DataFrame, received: str = "received", **options) -> DataFrame:
    """Check received rows against the manifest of the original ones.

    ``leaves`` as in ``add_proofs``, with one more digest per row in ``received``. Adds
    ``folded_root``, what that digest and the original siblings lead to, and ``verified``.
    A row without a received digest is not verified."""
    return add_proofs(leaves, **options).withColumn("folded_root", fold_proof(F.col(received), F.col("proof"))) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
