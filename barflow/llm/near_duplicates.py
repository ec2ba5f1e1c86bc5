"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact checks.

Documents with equal shingle sets are one from the start. The others are grouped by
the bands of their MinHash signatures, and each is compared with the first document
of its groups. That settles most groups, also very large ones, with one comparison
per document. Documents that are still apart from the rest of a group are then
compared with that rest, block by block inside tasks, which return only the links
that join components. A pair's signatures are compared batch by batch; it is dropped
as soon as the posterior probability of enough similarity falls below the chosen miss
probability. Survivors are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.columns import add_columns, map_rows
from barflow.llm.components import connected_components
from barflow.llm.id_filter import mark_possible
from barflow.session import new_run_path
from barflow.sources.tables import read_table

#: 32 bands of 4 miss a pair with a similarity of 0.8 with a probability of 5e-8.
BANDS, BAND_ROWS = 32, 4
#: Signature values compared before each decision.
BATCH = 32
#: Chance to drop a pair that is similar enough, at each decision.
MISS = 1e-7
#: Documents of each side that a task compares at once.
BLOCK = 1024

_ASCII_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
_MIX = np.random.default_rng(20).integers(1, 2**63, (2, BANDS * BAND_ROWS), np.uint64) | np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of ``size`` consecutive words, ASCII letters
    lower-cased; of the whole sequence if it is shorter; none without words."""
    words = text.encode("utf-8", "replace").translate(_ASCII_LOWER).split() if text else []
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(ids))
    out = np.zeros(len(ids) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + len(out)]
    return np.unique(out ^ (out >> np.uint64(29)))


def signature(hashes: np.ndarray) -> bytes:
    """The smallest of the hashes under each of the mixing functions (32 bits each)."""
    low = np.full(_MIX.shape[1], 2**32 - 1, np.uint32)
    for at in range(0, len(hashes), 512):
        part = hashes[at:at + 512]
        mixed = ((part[:, None] * _MIX[0] + _MIX[1]) >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, mixed.min(axis=0), out=low)
    return low.tobytes()


def fewest_matches(compared: int, similarity: float, miss: float = MISS) -> int:
    """Fewest equal values among ``compared`` with which the posterior probability of
    at least ``similarity`` (uniform prior) is ``miss`` or more."""
    # P(Beta(m + 1, n - m + 1) >= s) = P(Binomial(n + 1, s) <= m)
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * similarity**m * (1 - similarity)**(compared + 1 - m)
        if total >= miss:
            return m
    return compared


def _steps(similarity: float) -> list[tuple[int, int]]:
    """Numbers of compared values, each with the fewest matches that let a pair go on."""
    return [(n, fewest_matches(n, similarity)) for n in range(BATCH, BANDS * BAND_ROWS + 1, BATCH)]


def _overlap(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(two) - both)


def _promising(pairs: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose signatures do not rule out enough similarity."""
    steps = _steps(similarity)
    left = signatures.select(F.col("id").alias("a"), F.col("signature").alias("sig_a"))
    right = signatures.select(F.col("id").alias("b"), F.col("signature").alias("sig_b"))

    def start():
        def compare(a, b, sig_a, sig_b):
            a, b = (np.asarray(c) for c in (a, b))
            one, two = (np.frombuffer(b"".join(s.to_pylist()), np.uint32).reshape(len(s), -1) for s in (sig_a, sig_b))
            left, same, done = np.arange(len(a)), np.zeros(len(a), int), 0
            for n, least in steps:
                same = same + (one[left, done:n] == two[left, done:n]).sum(axis=1)
                keep = same >= least
                left, same, done = left[keep], same[keep], n
            return [a[left], b[left]]

        return compare

    return map_rows(pairs.join(left, "a").join(right, "b"), ["a", "b", "sig_a", "sig_b"], "a bigint, b bigint", start)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with ``100 * intersection >= percent * union`` on their full sets."""
    left = sets.select(F.col("id").alias("a"), F.col("hashes").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("hashes").alias("set_b"))

    def start():
        def check(a, b, set_a, set_b):
            kept = []
            for one, two, x, y in zip(*(c.to_pylist() for c in (a, b, set_a, set_b))):
                if _overlap(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent):
                    kept.append((one, two))
            return list(zip(*kept)) or [[], []]

        return check

    return map_rows(pairs.join(left, "a").join(right, "b"), ["a", "b", "set_a", "set_b"], "a bigint, b bigint", start)


def _heads(signatures: DataFrame) -> DataFrame:
    """Each document with the first document of every band group that both are in."""
    width = 4 * BAND_ROWS
    groups = F.explode(F.array(*[F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width))
                                 for i in range(BANDS)]))
    members = signatures.select("id", groups.alias("grp"))
    heads = members.groupBy("grp").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    return members.join(heads, "grp").select("id", "head").distinct()


def _open_blocks(heads: DataFrame, components: DataFrame) -> DataFrame:
    """What is left to compare once documents are linked with the heads of their groups.

    Documents that share a group are gathered under the component of its head. Those
    outside that component (``seeks``) may still be linked with any other document
    there. Both sides are cut into blocks, and every block of one meets every block of
    the other, so a task never holds more than two blocks.
    """
    known = components.select("id", "component")
    of_head = known.select(F.col("id").alias("head"), F.col("component").alias("main"))
    rows = heads.join(of_head, "head", "left").join(known, "id", "left").select(
        "id", F.coalesce("main", "head").alias("main"), F.coalesce("component", "id").alias("component")).distinct()
    seeks = F.col("component") != F.col("main")
    sizes = rows.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).alias("n_all"),
                                     F.ceil(F.count_if(seeks) / BLOCK).alias("n_seeking")).where("n_seeking > 0")
    rows = rows.join(sizes, "main")

    def dealt(side: DataFrame, own: str, other: str, seeking: bool) -> DataFrame:
        return side.select("main", "id", "component", F.lit(seeking).alias("seeks"),
                           F.pmod(F.xxhash64("id"), F.col(own)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other))

    return dealt(rows, "n_all", "n_seeking", False).unionByName(dealt(rows.where(seeks), "n_seeking", "n_all", True))


def _links_in_block(rows, steps: list[tuple[int, int]], percent: int):
    """Links between the seeking and the other documents of a block, as few as join
    the same components."""
    import pandas as pd

    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(len(rows), -1)
    sets = [np.frombuffer(h, np.uint64) for h in rows["hashes"]]
    sizes, ids, own = np.array([len(x) for x in sets]), rows["id"].tolist(), rows["component"].tolist()
    others, links = np.flatnonzero(~rows["seeks"].to_numpy()), []
    for i in np.flatnonzero(rows["seeks"].to_numpy()).tolist():
        fits = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        left = others[fits]
        for at, (n, least) in enumerate(steps):
            before = steps[at - 1][0] if at else 0
            same = (signatures[left, before:n] == signatures[i, before:n]).sum(axis=1) + (same[keep] if at else 0)
            keep = same >= least
            left = left[keep]
        for j in left.tolist():
            if root(own[i]) != root(own[j]) and _overlap(sets[i], sets[j], percent):
                links.append((ids[i], ids[j]))
                parent[root(own[i])] = root(own[j])
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of word shingles overlap by ``percent`` of
    their union; a component is everything reachable by links and is named by its
    smallest ``doc_id``. Null, empty and blank texts have no shingles and stay alone.
    Repeated ids count as one document per row, with one id; rows with a null id
    stay alone under a null component.
    """
    spark, root = docs.sparkSession, new_run_path(docs.sparkSession, "near_duplicates")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def sign(texts):
        rows = []
        for text in texts:
            found = shingles(text, shingle_words)
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found)) if len(found)
                        else (0, None, None))
        return rows

    signed = save(add_columns(docs.select("doc_id", "text"), ["text"],
                              "n_shingles bigint, set_key binary, signature binary", lambda: sign, ("text",)), "signed")
    filled = signed.where("doc_id is not null and set_key is not null")
    unique = save(filled.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")),
                  "unique")
    heads = save(_heads(unique), "heads")
    wanted = heads.select(F.col("id").alias("doc_id")).distinct()
    possible = mark_possible(docs.select("doc_id", "text"), "doc_id", wanted, "possible").where("possible").drop("possible")
    sets = save(add_columns(possible.join(wanted, "doc_id", "left_semi"), ["text"], "hashes binary",
                            lambda: lambda texts: [(shingles(t, shingle_words).tobytes(),) for t in texts], ("text",))
                .select(F.col("doc_id").alias("id"), "hashes").dropDuplicates(["id"]), "sets")

    pairs = heads.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b"))
    to_heads = save(_confirmed(_promising(pairs, unique, percent / 100), sets, percent), "links_to_heads")
    linked = connected_components(to_heads)
    steps = _steps(percent / 100)
    between = save(_open_blocks(heads, linked).join(unique, "id").join(sets, "id")
                   .select("main", "n_all", "n_seeking", "id", "component", "seeks", "signature", "hashes")
                   .groupBy("main", "n_all", "n_seeking")
                   .applyInPandas(lambda rows: _links_in_block(rows, steps, percent), "a bigint, b bigint"), "links_between")
    components = linked if between.isEmpty() else connected_components(
        between.union(linked.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    by_set = unique.select("set_key", "id").join(components, "id", "left") \
        .select("set_key", F.coalesce("component", "id").alias("id"))
    return signed.join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One row of each component, with the smallest ``doc_id`` there, and one of each
    document without shingles; rows without an id all stay. The columns stay as they are.

    A row that came twice counts once. Different texts under one ``doc_id`` are
    different documents, so rows are told apart by a hash of both.
    """
    spark, root = docs.sparkSession, new_run_path(docs.sparkSession, "near_duplicates")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    keyed = docs.withColumn("__key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    found = save(near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"), **options)
                 .where("doc_id is not null").groupBy(F.col("doc_id").alias("__key"))
                 .agg(F.min("component_id").alias("component"), F.count("*").alias("n"))
                 .where("n > 1 or component <> __key"), "repeated")
    linked = found.where("component <> __key").select("__key", "component")
    members = linked.union(linked.select("component", "component").distinct())
    ids = mark_possible(keyed.select("__key", "doc_id"), "__key", members.select("__key"), "__possible") \
        .where("__possible").select("__key", "doc_id").distinct().join(members, "__key")
    kept = ids.groupBy("component").agg(F.min(F.struct("doc_id", "__key")).alias("first")).select("first.__key")
    dropped = save(members.select("__key").join(kept, "__key", "left_anti"), "dropped")
    marked = mark_possible(keyed, "__key", dropped.union(found.where("n > 1").select("__key")), "__possible")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return marked.where("not __possible").select(*columns).union(
        marked.where("__possible").join(dropped, "__key", "left_anti").dropDuplicates(["__key"]).select(*columns))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups by three-word shingles at a similarity of 0.85."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, shingle_words=3, percent=85) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
