"""Exact nearest neighbours and SMOTE against brute force on small built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators import neighbours


def _rows(spark):
    rng = np.random.default_rng(3)
    data = []
    n = 0
    # two groups; class 0 is the largest in each, class 1 and 2 smaller
    for grp, sizes in (("a", {0: 60, 1: 23, 2: 1}), ("b", {0: 31, 1: 9})):
        for label, size in sizes.items():
            for _ in range(size):
                vec = [float(x) for x in np.round(rng.normal(label, 1.0, 3), 1)]
                data.append((f"s{n}", grp, label, vec))
                n += 1
    # repeated vectors: one vector six times in class 1 of group a
    for _ in range(6):
        data.append((f"s{n}", "a", 1, [0.5, 0.5, 0.5]))
        n += 1
    # odd rows: null label, null vector, NaN element
    data.append((f"s{n}", "a", None, [1.0, 2.0, 3.0]))
    data.append((f"s{n + 1}", "a", 1, None))
    data.append((f"s{n + 2}", "b", 1, [float("nan"), 0.0, 0.0]))
    return spark.createDataFrame(data, "key string, grp string, label int, features array<double>")


def _brute_distances(vecs, mults, i, k):
    """k smallest distances from vector i to its class (repeats counted, self
    copies excluded)."""
    out = []
    for j, (v, m) in enumerate(zip(vecs, mults)):
        d = float(np.sqrt(((np.asarray(v) - np.asarray(vecs[i])) ** 2).sum()))
        out += [d] * (m - 1 if j == i else m)
    return sorted(out)[:k]


@pytest.mark.parametrize("cell_rows", [3, 1000])
def test_nearest_neighbours_equal_brute_force(spark, cell_rows):
    rows = _rows(spark)
    vectors = neighbours.distinct_vectors(rows, ["grp", "label"]).checkpoint()
    nn = neighbours.nearest_neighbours(vectors.select("cid", "vkey", "features", "mult"), k=5,
                                       cell_rows=cell_rows, probe_chunk=4)
    got = {r["vkey"]: r["nn_d"] for r in nn.collect()}
    vs = vectors.collect()
    by_class = {}
    for r in vs:
        by_class.setdefault(r["cid"], []).append(r)
    checked = 0
    for members in by_class.values():
        vecs = [m["features"] for m in members]
        mults = [m["mult"] for m in members]
        for i, m in enumerate(members):
            want = _brute_distances(vecs, mults, i, 5)
            have = got.get(m["vkey"], [])
            assert len(have) == len(want)
            assert np.allclose(have, want, rtol=0, atol=1e-12)
            checked += 1
    assert checked == len(vs)


def test_smote_balances_and_interpolates(spark):
    rows = _rows(spark)
    out = neighbours.smote(rows, label="label", groups=("grp",), k=5, seed=11, cell_rows=4)
    res = out.collect()
    # every input row is kept, unchanged
    assert sum(1 for r in res if not r["synthetic"]) == rows.count()
    sizes = {}
    for r in res:
        if r["label"] is not None:
            sizes[(r["grp"], r["label"])] = sizes.get((r["grp"], r["label"]), 0) + 1
    assert sizes[("a", 0)] == sizes[("a", 1)] == sizes[("a", 2)] == 60
    # class 1 of group b has 9 usable rows plus one NaN row; it grows to 31
    assert sizes[("b", 0)] == sizes[("b", 1)] == 31

    orig = [r for r in res if not r["synthetic"]]
    for r in res:
        if not r["synthetic"]:
            continue
        assert r["key"] is None
        cls = [o for o in orig if o["grp"] == r["grp"] and o["label"] == r["label"]
               and o["features"] is not None and not any(math.isnan(x) for x in o["features"])]
        vecs = [o["features"] for o in cls]
        s = np.asarray(r["features"])
        if len(cls) == 1:
            assert np.allclose(s, vecs[0])
            continue
        ok = False
        for i, v in enumerate(vecs):
            v = np.asarray(v)
            dists = np.sqrt(((np.asarray(vecs) - v) ** 2).sum(axis=1))
            dists[i] = np.inf
            kth = np.sort(dists)[4]
            for j in np.nonzero(dists <= kth + 1e-12)[0]:
                w = np.asarray(vecs[j])
                step = w - v
                if not step.any():
                    ok = ok or np.allclose(s, v)
                    continue
                t = float(step @ (s - v) / (step @ step))
                if -1e-12 <= t < 1 and np.allclose(v + t * step, s, atol=1e-9):
                    ok = True
                    break
            if ok:
                break
        assert ok, r


def test_smote_is_repeatable(spark):
    rows = _rows(spark)
    a = neighbours.smote(rows, groups=("grp",), seed=5).filter("synthetic")
    b = neighbours.smote(rows.repartition(7), groups=("grp",), seed=5).filter("synthetic")
    key = F.sort_array(F.collect_list(F.to_json(F.struct("grp", "label", "features"))))
    assert a.agg(key).first()[0] == b.agg(key).first()[0]


def test_cell_search_same_for_any_block_size(monkeypatch):
    import pandas as pd

    rng = np.random.default_rng(1)
    members = pd.DataFrame({
        "vkey": np.arange(40, dtype="int64"),
        "features": [list(v) for v in np.round(rng.normal(0, 1, (40, 4)), 1)],
        "mult": rng.integers(1, 3, 40)})
    probes = pd.DataFrame({
        "cid": np.zeros(15, dtype="int64"), "vkey": np.arange(15, dtype="int64"),
        "features": list(members["features"][:15]), "r": np.full(15, np.inf)})
    wide = neighbours._search_cell(5, members, probes)
    monkeypatch.setattr(neighbours, "BLOCK_ELEMENTS", 1)
    narrow = neighbours._search_cell(5, members, probes)
    assert wide["vkey"].tolist() == narrow["vkey"].tolist()
    assert [list(x) for x in wide["cand_d"]] == [list(x) for x in narrow["cand_d"]]
    assert [list(x) for x in wide["cand_n"]] == [list(x) for x in narrow["cand_n"]]
    assert all(sum(n) == 5 for n in wide["cand_n"])


def test_neighbours_of_large_values():
    import pandas as pd

    x = 1e8 + np.random.default_rng(3).normal(size=(300, 4))
    rows = pd.DataFrame({"cid": 1, "vkey": range(300), "features": list(x), "mult": 1, "r": np.inf})
    found = neighbours._search_cell(5, rows, rows).set_index("vkey")
    for i in range(300):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        assert np.allclose(found.cand_d[i], np.sort(np.delete(d, i))[:5])
