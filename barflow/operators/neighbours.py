"""Exact k nearest neighbours within classes, and SMOTE oversampling.

Neighbours are found without comparing all pairs of a class. Repeated vectors
are first collapsed into one row with a count, so a vector that fills a third
of a table is a single row here. The distinct vectors of each class are then
split into cells around pivot vectors (a seeded sample of the class, about
``cell_rows`` vectors per cell). A search runs in two rounds of the same
per-cell task:

1. every vector searches its own cell, which gives its k-th neighbour
   distance ``r`` (infinite when the cell holds fewer than k other copies);
2. it is then sent only to the other cells that could hold something closer.
   Every vector ``x`` of cell ``j`` lies within the cell radius ``R_j`` of the
   cell's pivot ``p_j``, so ``d(q, x) >= d(q, p_j) - R_j``; a cell is searched
   only when that bound is below ``r``.

Each cell search keeps at most k candidates per query, and merging the rounds
per query gives the exact k nearest neighbours (ties at equal distance are
broken arbitrarily, as in any k-nearest search). Cells that receive many
queries are split into parts by query hash, with the cell's vectors copied to
each part, so no task holds more than ``probe_chunk`` queries of one cell.

Neighbour lists count repeats: a vector stored m times has m - 1 copies of
itself at distance zero among its neighbours.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.session import work_root

# queries compared with a cell's vectors at once inside a task, and a bound on
# the distance block (queries x cell vectors) so large cells stay within memory
QUERY_BLOCK = 256
BLOCK_ELEMENTS = 8_000_000
# bucket bits for running sums over seeded hash order
HASH_BUCKET_BITS = 10
# relative slack on the cell bound, so rounding never skips a cell at the boundary
BOUND_SLACK = 1e-9
# size limit of the broadcast pivot table (all classes)
PIVOT_TABLE_BYTES = 64 * 1024 * 1024
# class-plan tables up to this many rows are broadcast; larger ones are shuffled
BROADCAST_CLASS_ROWS = 100000

CANDIDATE_SCHEMA = ("cid long, vkey long, cand_d array<double>, cand_n array<int>, "
                    "cand_v array<array<double>>")


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length arrays, JVM-side."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)


def usable_vector(col: str) -> Column:
    """A non-empty vector without nulls or NaN."""
    return (F.col(col).isNotNull() & (F.size(col) > 0)
            & F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x)))


def all_present(cols) -> Column:
    """True when none of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def distinct_vectors(rows: DataFrame, class_cols, features: str = "features") -> DataFrame:
    """One row per distinct usable vector of each class: ``cid`` (class hash),
    the class columns, ``features``, ``vkey`` (vector hash) and ``mult``."""
    cls = [F.col(c) for c in class_cols]
    usable = rows.filter(usable_vector(features) & all_present(class_cols))
    return (
        usable.groupBy(*class_cols, F.col(features).alias("features"))
        .agg(F.count(F.lit(1)).alias("mult"))
        .withColumn("cid", F.xxhash64(*cls))
        .withColumn("vkey", F.xxhash64("cid", "features"))
    )


def _seeded_hash(seed: int, *cols) -> Column:
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def _choose_pivots(vectors: DataFrame, cell_rows: int, max_pivots: int, seed: int) -> DataFrame:
    """Per class, the ``P = clamp(ceil(n / cell_rows), 1, max_pivots)`` distinct
    vectors with the smallest seeded hash, as one row ``(cid, pivots)``.

    The threshold hash is found from per-bucket counts (a table of at most
    2^HASH_BUCKET_BITS rows per class), so no class is gathered into one task.
    """
    h = _seeded_hash(seed, "vkey")
    df = vectors.select("cid", "vkey", "features", h.alias("_h")) \
        .withColumn("_b", F.shiftright("_h", 63 - HASH_BUCKET_BITS))
    counts = df.groupBy("cid", "_b").agg(F.count(F.lit(1)).alias("_bn"))
    counts = counts.withColumn("_off", F.sum("_bn").over(Window.partitionBy("cid").orderBy("_b")) - F.col("_bn")) \
        .withColumn("_n", F.sum("_bn").over(Window.partitionBy("cid")))
    p = F.least(F.lit(max_pivots), F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(float(cell_rows)))))
    # buckets that hold at least one of the first P vectors of the class
    needed = counts.withColumn("_p", p).filter(F.col("_off") < F.col("_p"))
    # at most 2^HASH_BUCKET_BITS rows per class: a bounded broadcast
    cand = df.join(F.broadcast(needed.select("cid", "_b", "_off", "_p")), ["cid", "_b"])
    within = Window.partitionBy("cid", "_b").orderBy("_h", "vkey")
    cand = cand.withColumn("_rank", F.col("_off") + F.row_number().over(within) - 1) \
        .filter(F.col("_rank") < F.col("_p"))
    return cand.groupBy("cid").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rank", "features"))),
                    lambda s: s["features"]).alias("pivots"))


def _best_slots(k: int, d: np.ndarray, counts: np.ndarray, order: np.ndarray, limit: float):
    """Walk candidates in distance order, taking copies until k are held or the
    distance reaches ``limit``."""
    took_d, took_n, took_i = [], [], []
    held = 0
    for j in order:
        n = int(counts[j])
        if n <= 0:
            continue
        if d[j] >= limit or held >= k:
            break
        t = min(n, k - held)
        took_d.append(float(d[j]))
        took_n.append(t)
        took_i.append(int(j))
        held += t
    return took_d, took_n, took_i


def _search_cell(k: int, members: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
    """k nearest (with repeats) among one cell's vectors for each routed query,
    keeping only candidates closer than the query's bound ``r``."""
    cols = ["cid", "vkey", "cand_d", "cand_n", "cand_v"]
    if members.empty or probes.empty:
        return _no_candidates()
    X = np.stack([np.asarray(v, dtype=float) for v in members["features"]])
    mult = members["mult"].to_numpy().astype(np.int64)
    mkeys = members["vkey"].to_numpy()
    # distances from the cell's centre keep their digits where the values are large
    centre = X.mean(axis=0)
    near_x = X - centre
    xx = np.einsum("ij,ij->i", near_x, near_x)
    Q = np.stack([np.asarray(v, dtype=float) for v in probes["features"]])
    qkeys = probes["vkey"].to_numpy()
    limits = probes["r"].to_numpy().astype(float)
    cid = int(probes["cid"].iloc[0])
    keep = min(len(X), k + 8)
    out = {c: [] for c in cols}
    block = max(1, min(QUERY_BLOCK, BLOCK_ELEMENTS // len(X)))
    for s in range(0, len(Q), block):
        q = Q[s:s + block]
        near_q = q - centre
        approx = np.einsum("ij,ij->i", near_q, near_q)[:, None] + xx[None, :] - 2.0 * (near_q @ near_x.T)
        if keep < len(X):
            near = np.argpartition(approx, keep - 1, axis=1)[:, :keep]
        else:
            near = np.broadcast_to(np.arange(len(X)), (len(q), len(X)))
        for i in range(len(q)):
            idx = near[i]
            # exact distances for the shortlist, so bounds and ties are computed alike
            d = np.sqrt(((X[idx] - q[i]) ** 2).sum(axis=1))
            counts = mult[idx] - ((mkeys[idx] == qkeys[s + i]) & (d == 0.0)).astype(np.int64)
            order = np.lexsort((mkeys[idx], d))
            took_d, took_n, took_i = _best_slots(k, d, counts, order, limits[s + i])
            if not took_d:
                continue
            out["cid"].append(cid)
            out["vkey"].append(int(qkeys[s + i]))
            out["cand_d"].append(took_d)
            out["cand_n"].append(took_n)
            out["cand_v"].append([X[idx[j]].tolist() for j in took_i])
    if not out["cid"]:
        return _no_candidates()
    return pd.DataFrame(out)


def _no_candidates() -> pd.DataFrame:
    return pd.DataFrame({
        "cid": pd.Series([], dtype="int64"), "vkey": pd.Series([], dtype="int64"),
        "cand_d": pd.Series([], dtype=object), "cand_n": pd.Series([], dtype=object),
        "cand_v": pd.Series([], dtype=object)})


def _routed_search(members: DataFrame, probes: DataFrame, k: int, probe_chunk: int) -> DataFrame:
    """Run the cell search for ``probes (cid, cell, vkey, features, r)`` against
    ``members (cid, cell, vkey, features, mult)``, splitting busy cells."""
    # fresh column ids: members and probes come from the same table
    members = members.select(*[F.col(c).alias(c) for c in ("cid", "cell", "vkey", "features", "mult")])
    probes = probes.select(*[F.col(c).alias(c) for c in ("cid", "cell", "vkey", "features", "r")])
    load = probes.groupBy("cid", "cell").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(float(probe_chunk))).cast("int").alias("parts"))
    probes = probes.join(load, ["cid", "cell"]) \
        .withColumn("part", F.pmod(F.col("vkey"), F.col("parts")).cast("int")).drop("parts")
    members = members.join(load, ["cid", "cell"]) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return (
        members.select("cid", "cell", "part", "vkey", "features", "mult")
        .groupBy("cid", "cell", "part")
        .cogroup(probes.select("cid", "cell", "part", "vkey", "features", "r").groupBy("cid", "cell", "part"))
        .applyInPandas(functools.partial(_search_cell, k), CANDIDATE_SCHEMA)
    )


def pivot_budget(vectors: DataFrame, max_pivots: int, max_bytes: int = PIVOT_TABLE_BYTES) -> int:
    """The pivot count per class that keeps the broadcast pivot table (classes x
    pivots x vector length doubles) under ``max_bytes``. Fewer pivots only make
    cells larger; the search stays exact."""
    row = vectors.agg(F.count_distinct("cid").alias("c"), F.max(F.size("features")).alias("d")).first()
    classes, dim = int(row["c"] or 0), int(row["d"] or 0)
    if classes == 0 or dim == 0:
        return max_pivots
    return int(max(1, min(max_pivots, max_bytes // (classes * dim * 8))))


def nearest_neighbours(vectors: DataFrame, k: int = 5, cell_rows: int = 2000, max_pivots: int = 4096,
                       probe_chunk: int = 4096, seed: int = 7) -> DataFrame:
    """Exact k nearest neighbours of each distinct vector within its class.

    ``vectors`` is the output of :func:`distinct_vectors`. Returns ``(cid, vkey,
    nn_d, nn)``: up to k neighbour distances and vectors in distance order,
    with repeated vectors counted once per copy. Fewer than k appear only when
    the class holds fewer than k + 1 rows.
    """
    work_root(vectors.sparkSession)
    pivots = _choose_pivots(vectors, cell_rows, pivot_budget(vectors, max_pivots), seed)
    # one row per class, under PIVOT_TABLE_BYTES by pivot_budget: a checked broadcast
    pivots = F.broadcast(pivots)
    pdist = F.transform("pivots", lambda p: squared_distance(F.col("features"), p))
    placed = (
        vectors.join(pivots, "cid")
        .withColumn("_pd", pdist)
        .withColumn("_own", F.array_min("_pd"))
        .withColumn("cell", (F.array_position("_pd", F.col("_own")) - 1).cast("int"))
        .select("cid", "cell", "vkey", "features", "mult", F.sqrt("_own").alias("own_d"))
        .checkpoint()
    )
    radii = placed.groupBy("cid", "cell").agg(F.max("own_d").alias("radius"))
    radii = radii.groupBy("cid").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cell", "radius"))), lambda s: s["radius"]).alias("radii"))
    # one row per class: pivots and their cell radii, bounded by max_pivots
    cells = F.broadcast(pivots.join(radii, "cid"))
    members = placed.select("cid", "cell", "vkey", "features", "mult")

    own = placed.select("cid", "cell", "vkey", "features", F.lit(float("inf")).alias("r"))
    first = _routed_search(members, own, k, probe_chunk).checkpoint()

    held = F.aggregate("cand_n", F.lit(0), lambda s, x: s + x)
    bound = first.select("cid", "vkey", F.when(held >= k, F.element_at("cand_d", -1))
                         .otherwise(F.lit(float("inf"))).alias("r"))
    queries = members.join(bound, ["cid", "vkey"], "left") \
        .withColumn("r", F.coalesce("r", F.lit(float("inf")))) \
        .join(cells, "cid")
    others = F.filter(
        F.sequence(F.lit(0), F.size("pivots") - 1),
        lambda j: (j != F.col("cell"))
        & ((F.sqrt(squared_distance(F.col("features"), F.element_at("pivots", j + 1)))
            - F.element_at("radii", j + 1)) < F.col("r") * F.lit(1.0 + BOUND_SLACK) + F.lit(BOUND_SLACK)))
    probes = queries.select("cid", "vkey", "features", "r", F.explode(others).alias("cell"))
    second = _routed_search(members, probes, k, probe_chunk)

    cands = first.unionByName(second).select(
        "cid", "vkey", F.explode(F.arrays_zip("cand_d", "cand_n", "cand_v")).alias("c"))
    merged = cands.groupBy("cid", "vkey").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("c.cand_d").alias("d"), F.col("c.cand_n").alias("n"), F.col("c.cand_v").alias("v")))).alias("cs"))
    copies = F.flatten(F.transform("cs", lambda c: F.array_repeat(F.struct(c["d"].alias("d"), c["v"].alias("v")),
                                                                    c["n"])))
    merged = merged.withColumn("_slots", F.slice(copies, 1, k))
    return merged.select(
        "cid", "vkey",
        F.transform("_slots", lambda s: s["d"]).alias("nn_d"),
        F.transform("_slots", lambda s: s["v"]).alias("nn"))


def _weighted_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add ``_off``: the number of rows (counting ``mult``) of earlier vectors of
    the class in seeded hash order, from per-bucket sums (a small table)."""
    df = df.withColumn("_h", _seeded_hash(seed, "vkey")).withColumn("_b", F.shiftright("_h", 63 - HASH_BUCKET_BITS))
    sums = df.groupBy("cid", "_b").agg(F.sum("mult").alias("_bm"))
    sums = sums.withColumn("_boff", F.sum("_bm").over(Window.partitionBy("cid").orderBy("_b")) - F.col("_bm"))
    # at most 2^HASH_BUCKET_BITS rows per class: a bounded broadcast
    df = df.join(F.broadcast(sums.select("cid", "_b", "_boff")), ["cid", "_b"])
    within = Window.partitionBy("cid", "_b").orderBy("_h", "vkey").rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_off", F.col("_boff") + F.coalesce(F.sum("mult").over(within), F.lit(0))) \
        .drop("_h", "_b", "_boff")


def smote(rows: DataFrame, label: str = "label", features: str = "features", groups=(), k: int = 5,
          seed: int = 42, cell_rows: int = 2000, max_pivots: int = 4096, gen_chunk: int = 100000) -> DataFrame:
    """Grow every smaller class to the size of the largest by SMOTE (Chawla et
    al., 2002), separately within each combination of ``groups`` (for example a
    train/test split column).

    Each class needs ``largest - size`` new rows. They are shared out over the
    class's usable rows as in the original method: every row seeds
    ``floor(need / usable)`` new rows and the first ``need mod usable`` rows in
    seeded hash order seed one more. A new row lies at a seeded uniform gap in
    [0, 1) on the segment from its seed vector to one of the seed's k exact
    nearest neighbours in the same class, picked by a seeded hash. A class of
    one row repeats it; rows with a null label or a null/NaN vector are kept
    but seed nothing.

    Returns the input rows with ``synthetic`` false, followed by the new rows
    (``synthetic`` true, other input columns null).
    """
    class_cols = [*groups, label]
    work_root(rows.sparkSession)
    # the input is read three times (vectors, class sizes, pass-through): cut its lineage once
    rows = rows.checkpoint()
    vectors = distinct_vectors(rows, class_cols, features).checkpoint()

    sizes = rows.filter(all_present(class_cols)).groupBy(*class_cols).agg(F.count(F.lit(1)).alias("_size"))
    target = Window.partitionBy(*groups) if groups else Window.partitionBy()
    usable = vectors.groupBy(*class_cols).agg(F.sum("mult").alias("_usable"))
    plan = sizes.withColumn("_need", F.max("_size").over(target) - F.col("_size")) \
        .join(usable, class_cols) \
        .withColumn("_base", F.floor(F.col("_need") / F.col("_usable"))) \
        .withColumn("_rem", F.col("_need") - F.col("_base") * F.col("_usable")) \
        .filter(F.col("_need") > 0)
    # one row per class; broadcast when the class count is checked small. Only
    # growing classes are searched.
    plan = plan.checkpoint()
    if plan.count() <= BROADCAST_CLASS_ROWS:
        plan = F.broadcast(plan)
    growing = vectors.join(plan, class_cols)
    nn = nearest_neighbours(growing.select("cid", "vkey", "features", "mult"), k=k, cell_rows=cell_rows,
                            max_pivots=max_pivots)
    seeds = _weighted_offsets(growing, seed)
    extra = F.least(F.col("mult"), F.greatest(F.lit(0), F.col("_rem") - F.col("_off")))
    seeds = seeds.withColumn("_count", F.col("_base") * F.col("mult") + extra).filter(F.col("_count") > 0)
    seeds = seeds.join(nn, ["cid", "vkey"], "left")

    chunk = seeds.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0), (F.ceil(F.col("_count") / F.lit(float(gen_chunk))) - 1).cast("long")))) \
        .repartition("cid", "vkey", "_chunk")
    first = F.col("_chunk") * F.lit(gen_chunk)
    last = F.least(F.col("_count"), first + F.lit(gen_chunk)) - 1
    made = chunk.withColumn("_j", F.explode(F.sequence(first, last)))
    n_nn = F.coalesce(F.size("nn"), F.lit(0))
    slot = F.pmod(F.xxhash64(F.lit(seed), "vkey", "_j"), F.greatest(n_nn, F.lit(1))).cast("int")
    gap = _seeded_hash(seed + 1, "vkey", "_j").cast("double") / F.lit(float(2 ** 63))
    partner = F.when(n_nn > 0, F.element_at("nn", slot + 1)).otherwise(F.col("features"))
    made = made.withColumn("_partner", partner).withColumn("_gap", gap) \
        .withColumn("_new", F.zip_with("features", "_partner", lambda a, b: a + F.col("_gap") * (b - a)))

    original = rows.withColumn("synthetic", F.lit(False))
    new = made.select(*[F.col(c) for c in class_cols], F.col("_new").alias(features), F.lit(True).alias("synthetic"))
    return original.unionByName(new, allowMissingColumns=True)
