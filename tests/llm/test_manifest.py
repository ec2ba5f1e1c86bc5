"""The Merkle manifest against a plain recursive version, on rows made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from barflow.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each node's siblings (left, right) level by level."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for i, members in enumerate(groups):
            run, k = runs[i // 16], i % 16
            for m in members:
                proofs[m].append(("".join(run[:k]), "".join(run[k + 1:])))
        groups = [sum(groups[i:i + 16], []) for i in range(0, len(groups), 16)]
        nodes = [sha(*run) for run in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def leaves(spark):
    sizes = {None: 3, "": 1, "a": 600, "b": 16, "c": 17, "é": 257, "A": 2}
    rows = [(s, i * 7 % n, f"{s}/{i * 7 % n}") for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "source string, doc_id bigint, root string")
    return df.withColumn("leaf", manifest.row_digest("source", "doc_id", "root")).withColumn(
        "received", F.when(F.col("doc_id") != 1, F.col("leaf")).otherwise(F.sha2("leaf", 256)))


def test_proofs_equal_a_plain_tree(leaves):
    groups: dict = {}
    for r in leaves.orderBy("doc_id").collect():
        groups.setdefault(r["source"], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([r["leaf"] for r in groups[s]]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    want = {(s, r["doc_id"]): (r["leaf"], trees[s][0], root, trees[s][1][i] + tops[k])
            for k, s in enumerate(names) for i, r in enumerate(groups[s])}
    found = manifest.verified_rows(leaves)
    assert found.columns == ["source", "doc_id", "leaf", "received", "subroot", "root", "proof", "folded_root", "verified"]
    rows = found.withColumn("digest", manifest.proof_digest(F.col("proof"))).collect()
    assert {(r["source"], r["doc_id"]): (r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in rows} == want
    assert all(r["verified"] == (r["doc_id"] != 1) == (r["folded_root"] == root) for r in rows)
    assert all(r["digest"] == sha(*[left + right for left, right in want[r["source"], r["doc_id"]][3]]) for r in rows)


def test_fields_are_told_apart(spark):
    rows = [(1, "a", "b"), (1, "ab", ""), (1, "ab", None), (None, "1", "é"), (1, None, "ab"), (1, "-", None), (1, None, "-")]
    df = spark.createDataFrame(rows, "n bigint, a string, b string")
    found = [r[0] for r in df.select(manifest.row_digest("n", "a", "b")).collect()]
    assert found[0] == sha("1:1", "1:a", "1:b") and found[3] == sha("-", "1:1", "2:é") and len(set(found)) == len(rows)


def test_repeated_rows_nulls_and_small_tables(spark, leaves):
    rows = [(None, None, "x"), (None, None, "x"), ("s", 4, "y"), ("s", 4, "y"), ("s", None, None)]
    df = spark.createDataFrame(rows, "source string, doc_id bigint, text string") \
        .withColumn("leaf", manifest.row_digest("source", "doc_id", "text")).withColumn("received", F.lit(None).cast("string"))
    found = manifest.verified_rows(df).collect()
    assert len(found) == 5 and not any(r["verified"] for r in found)
    proven = manifest.add_proofs(df).withColumn("again", manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert all(r["again"] == r["root"] for r in proven)
    assert manifest.add_proofs(leaves.where("false")).count() == 0
    one = manifest.add_proofs(leaves.where("source = ''")).first()
    assert one["root"] == one["subroot"] == one["leaf"] and one["proof"] == []
