"""Dropping lines that many documents share, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from barflow.llm import common_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts: dict[int, str | None], least: int, keep_first: bool = False) -> dict[int, tuple[int, str]]:
    lines = {k: (t or "").split("\n") for k, t in texts.items()}
    keys = {k: [x.strip(" \t\n\v\f\r").translate(LOWER) for x in v] for k, v in lines.items()}
    places: dict[str, dict[int, int]] = {}
    for doc in sorted(keys):
        for at, key in enumerate(keys[doc]):
            places.setdefault(key, {}).setdefault(doc, at)
    common = {k: min(p.items()) for k, p in places.items() if k and len(p) >= least}
    return {k: (len(v), "\n".join(x for at, x in enumerate(v) if keys[k][at] not in common
                                  or keep_first and common[keys[k][at]] == (k, at))) for k, v in lines.items()}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    r = random.Random(3)
    pool = [f"line {i}" for i in range(30)] + ["", " ", "Menu", " MENU\t", "É", "é", " x"]
    made = {i: "\n".join(r.choice(pool[: 5 + i % 33]) for _ in range(r.randint(1, 12))) for i in range(400)}
    return made | {1000: None, 1001: "", 1002: "\n", 1003: "menu", 1004: "\n".join(["line 1"] * 20_000 + ["end"])}


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("batch", [10_000, 7])
def test_common_lines_go_from_all_documents(spark, texts, keep_first, batch):
    docs = spark.createDataFrame([(k, t, 5) for k, t in texts.items()], "doc_id bigint, text string, n_lines int")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # lines at the borders of small batches
    try:
        found = {r["doc_id"]: (r["n_lines"], r["kept_text"]) for r in
                 common_lines.drop_common_lines(docs, least_docs=15, keep_first=keep_first).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == expected(texts, 15, keep_first)
    assert found[1000] == (1, "") == found[1003]


def test_rows_with_equal_or_no_ids(spark):
    rows = [(i, "shared\nown") for i in range(9)] + [(None, "shared\nother"), (None, "alone"), (3, "x\ny\nshared"), (3, "x\ny\nshared")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = common_lines.drop_common_lines(docs, least_docs=11).collect()
    assert sorted(r["kept_text"] for r in found) == sorted(t.replace("shared\n", "").replace("\nshared", "") for _, t in rows)
    assert common_lines.drop_common_lines(docs.where("false")).count() == 0


def test_bitmaps_are_read_back():
    r = random.Random(1)
    for n in (1, 7, 8, 9, 5000):
        dropped = sorted(r.sample(range(n), r.randint(1, min(n, 40))))
        keep = common_lines.unpack_bitmap(common_lines.pack_bitmap(dropped), n)
        assert len(keep) == n and np.flatnonzero(~keep).tolist() == dropped
    assert len(common_lines.pack_bitmap([0, 50_000])) < 100


def test_digests_of_whole_table(spark, sf001):
    stored = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = expected(stored, 10)
    found = common_lines.line_removal(spark, sf001).collect()
    assert {r["doc_id"]: (r["n_lines"], r["kept_sha256"]) for r in found} == {
        k: (n, hashlib.sha256(t.encode()).hexdigest()) for k, (n, t) in want.items()}
    assert sum(r["n_dropped"] for r in found) > 0
    assert all(r["n_dropped"] == len((stored[r["doc_id"]] or "").split("\n")) - len(want[r["doc_id"]][1].split("\n"))
               for r in found if want[r["doc_id"]][1])
