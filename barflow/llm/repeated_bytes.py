"""Substring dedup on bytes: remove what an earlier document already says.

Every 50-byte string is a suffix cut at 50 bytes; a byte goes if such a string
around it also starts in a document with a smaller id. Sorting all suffixes would
multiply the corpus by fifty, so strings first meet by their anchors (see
``anchors``): surroundings of an anchor that are equal as a whole, or have no
counterpart, are settled by their hashes. The suffixes of the rest are sorted in
runs, exchanged front-coded, and merged by a loser tree that never compares a known
common prefix again.

Nothing that is common lands in one task: a run passes on each string for its
earliest document only, a bucket with many strings is split by the strings, and the
anchors of a very common piece are dealt by their surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.anchors import find_anchors, mix, span_hashes
from barflow.llm.columns import add_columns
from barflow.llm.suffix_runs import decode, front_code, merge_runs
from barflow.session import new_run_path
from barflow.sources.tables import read_table

SIZE, PIECE = 50, 16
#: A string around a piece holds at least this much on one of its sides.
SIDE = (SIZE - PIECE) // 2
#: Text per bucket of anchors; anchors and suffixes held by a task before it passes them on.
BUCKET_BYTES, HELD_ANCHORS, HELD_SUFFIXES = 8 << 20, 1_000_000, 400_000
#: Strings that are merged in one task, on average; anchors that make a piece a very
#: common one, and the share of documents that this is estimated from.
MERGED_STRINGS, COMMON_ANCHORS, SAMPLE = 1_000_000, 1_000_000, 1 / 256

_ANCHOR = np.dtype([("left", "<u4"), ("right", "<u4"), ("around", "<u8"), ("start", "<u4"), ("n", "u1"),
                    ("back", "u1")])


def _anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of a text: the piece's hash, and the hashes of what is around it."""
    symbols = np.frombuffer(data, np.uint8).astype(np.uint64)
    first, n, at, piece = find_anchors(symbols, SIZE, PIECE)
    out = np.zeros(len(first), _ANCHOR)
    if len(first):
        end = len(symbols)
        sides = [span_hashes(symbols, np.maximum(at + a, 0), np.minimum(at + b, end)) >> np.uint64(32)
                 for a, b in ((-SIDE, PIECE), (0, PIECE + SIDE))]
        around = span_hashes(symbols, first, first + n - 1 + SIZE) + mix((at - first).astype(np.uint64))
        for name, values in zip(_ANCHOR.names, (*sides, around, first, n, at - first)):
            out[name] = values
    return piece, out


def _common_pieces(docs: DataFrame) -> np.ndarray:
    """Hashes of the pieces with about ``COMMON_ANCHORS`` anchors or more."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = find_anchors(np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint64), SIZE, PIECE)[3]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["piece"])

    counts = docs.where("text is not null").sample(SAMPLE, seed=1).select("text").mapInArrow(pieces, "piece bigint") \
        .groupBy("piece").count().where(F.col("count") >= COMMON_ANCHORS * SAMPLE)
    return np.sort(np.array([r["piece"] for r in counts.collect()], np.int64).view(np.uint64))


def _deal_anchors(n_buckets: int, common: np.ndarray):
    """Arrow batches of ``(doc_id, text)`` to arrays of anchors per bucket.

    Anchors of ``common`` pieces go to the buckets from ``n_buckets`` on, by their
    surroundings; those that an earlier document of the batch has are settled, and go
    to buckets below 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def pass_on():
            piece, rows, docs = (np.concatenate(c) for c in zip(*held))
            bucket = (mix(piece) % np.uint64(n_buckets)).astype(np.int64)
            if len(at := np.flatnonzero(np.isin(piece, common))):
                spread = (mix(rows["around"][at]) % np.uint64(n_buckets)).astype(np.int64)
                settled = docs[at] > _spread(rows["around"][at], docs[at])[0]
                own = int(docs[at[0]]) % n_buckets  # any bucket will do, but not the same for all batches
                bucket[at] = np.where(settled, -1 - own, n_buckets + spread)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=bucket[order[0]] - 1))
            made = [(int(bucket[at[0]]), docs[at].tobytes(), *(rows[name][at].tobytes() for name in _ANCHOR.names))
                    for at in np.split(order, cuts[1:])]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int64())
                                               for i, c in enumerate(zip(*made))], ["bucket", "docs", *_ANCHOR.names])

        count = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                piece, rows = _anchors(text.encode("utf-8", "replace") if text else b"")
                if len(rows):
                    held.append((piece, rows, np.full(len(rows), doc, np.int64)))
                    count += len(rows)
                if count > HELD_ANCHORS:
                    yield pass_on()
                    count = 0
        if held:
            yield pass_on()

    return run


def _spread(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest of ``values`` among equal ``keys``, for each row."""
    _, group = np.unique(keys, return_inverse=True)
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
    return np.minimum.reduceat(values[order], cuts)[group], np.maximum.reduceat(values[order], cuts)[group]


def _settle(rows, n_buckets: int):
    """Spans of a bucket that an earlier document has (``open`` false), and those
    whose single strings must be compared. Of a very common piece these are all that
    are not known as a whole; they share the bucket ``n_buckets``."""
    import pandas as pd

    x = {name: np.frombuffer(b"".join(rows[name]), _ANCHOR[name]) for name in _ANCHOR.names}
    docs = np.frombuffer(b"".join(rows["docs"]), np.int64)
    left, right, kind = x["left"], x["right"], x["around"]
    bucket = int(rows["bucket"].iloc[0])
    known = docs > _spread(kind, docs)[0] if bucket >= 0 else np.ones(len(docs), bool)
    unsure = []
    for side in (left, right):
        (low, high), (one, other) = _spread(side, docs), _spread(side, kind)
        unsure.append((low != high) & (one != other) | (bucket >= n_buckets))
    # strings up to the middle one hold the left side, those from it on the right side
    middle, n = x["back"].astype(np.int64) - SIDE, x["n"].astype(np.int64)
    first = np.where(known | unsure[0], 0, np.maximum(middle, 0))
    end = np.where(known | unsure[1], n, np.minimum(middle + 1, n))
    keep = (known | unsure[0] | unsure[1]) & (first < end)
    return pd.DataFrame({"doc_id": docs[keep], "start": x["start"][keep] + first[keep],
                         "n": (end - first)[keep].astype(np.int32), "bucket": min(bucket, n_buckets),
                         "open": ~known[keep]})


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``(doc_id, text, asked)`` to front-coded runs per bucket and part.

    A run has each string for the earliest of its documents. The others are known to
    repeat it: their places go without strings to a part of their own below 0.
    """
    held: list[tuple] = []
    schema = ["bucket", "part", "common", "tails", "repeats", "docs", "starts"]

    def pass_on():
        buckets, parts, docs, starts, strings = (np.concatenate(c) for c in zip(*held))
        held.clear()
        order = np.lexsort((docs, strings.view(f"S{SIZE}").reshape(-1), parts, buckets))
        buckets, parts, docs, starts, strings = (x[order] for x in (buckets, parts, docs, starts, strings))
        other = np.concatenate([[True], (np.diff(buckets) != 0) | (np.diff(parts) != 0)])
        new = other | np.concatenate([[True], (strings[1:] != strings[:-1]).any(axis=1)])
        later = docs > docs[np.flatnonzero(new)][np.cumsum(new) - 1]
        made = []
        for a, b in zip(cuts := np.flatnonzero(other).tolist(), cuts[1:] + [len(buckets)]):
            left = a + np.flatnonzero(~later[a:b])
            first = np.flatnonzero(new[left])
            made.append((int(buckets[a]), int(parts[a]), *front_code(strings[left[first]]),
                         np.diff(np.append(first, len(left))).astype("<u4").tobytes(),
                         docs[left].tobytes(), starts[left].astype("<u4").tobytes()))
        if later.any():
            made.append((int(buckets[0]), -1 - int(docs[0] & 0xFFFF), b"", b"", b"", docs[later].tobytes(),
                         starts[later].astype("<u4").tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i > 1 else pa.int64())
                                           for i, c in enumerate(zip(*made))], schema)

    count = 0
    for batch in batches:
        for doc, text, asked in zip(*(c.to_pylist() for c in batch.columns)):
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            n = np.array([r["n"] for r in asked])
            starts = np.repeat([r["start"] for r in asked], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            strings = np.lib.stride_tricks.sliding_window_view(data, SIZE)[starts]
            parts = np.repeat([r["parts"] for r in asked], n)
            if parts.max() > 1:
                parts = (span_hashes(data.astype(np.uint64), starts, starts + SIZE) % parts.astype(np.uint64)).astype(np.int64)
            else:
                parts = np.zeros(len(starts), np.int64)
            held.append((np.repeat([r["bucket"] for r in asked], n), parts, np.full(len(starts), doc, np.int64), starts, strings))
            count += len(starts)
            if count > HELD_SUFFIXES:
                yield pass_on()
                count = 0
    if held:
        yield pass_on()


def _merge_bucket(rows):
    """Starts of the strings of a bucket that a document with a smaller id has too."""
    import pandas as pd

    if rows["part"].iloc[0] < 0:
        return pd.DataFrame({"doc_id": np.frombuffer(b"".join(rows["docs"]), np.int64),
                             "start": np.frombuffer(b"".join(rows["starts"]), "<u4").astype(np.int64)})
    repeats = [np.frombuffer(r, "<u4").astype(np.int64) for r in rows["repeats"]]
    docs = [np.frombuffer(d, np.int64) for d in rows["docs"]]
    earliest = [d[np.cumsum(r) - r] for d, r in zip(docs, repeats)]  # equal strings of a run stand by document
    own, lowest = [e.tolist() for e in earliest], [e.tolist() for e in earliest]
    position, group = [0] * len(own), []

    def close():
        if len(group) > 1:
            low = min(own[run][at] for run, at in group)
            for run, at in group:
                lowest[run][at] = low
        group.clear()

    for run, shared, _ in merge_runs([decode(c, t, SIZE) for c, t in zip(rows["common"], rows["tails"])]):
        if shared < SIZE:
            close()
        group.append((run, position[run]))
        position[run] += 1
    close()
    hits = [d > np.repeat(np.array(low, np.int64), r) for d, low, r in zip(docs, lowest, repeats)]
    return pd.DataFrame({"doc_id": np.concatenate([d[h] for d, h in zip(docs, hits)]),
                         "start": np.concatenate([np.frombuffer(s, "<u4")[h].astype(np.int64) for s, h in zip(rows["starts"], hits)])})


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``strings`` (``start``, ``n``: ``n`` strings of 50 bytes from byte
    ``start`` on) of documents with strings that a document with a smaller id has too.

    ``doc_id`` must be unique; rows without one are ignored. Texts under 50 bytes, null
    ones too, have none.
    """
    spark, path = docs.sparkSession, new_run_path(docs.sparkSession, "repeated_bytes")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    n_buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    docs.mapInArrow(_deal_anchors(n_buckets, _common_pieces(docs)), ", ".join(
        ["bucket bigint", "docs binary", *(f"`{name}` binary" for name in _ANCHOR.names)])).groupBy("bucket") \
        .applyInPandas(lambda rows: _settle(rows, n_buckets), "doc_id bigint, start bigint, n int, bucket bigint, open boolean").write.parquet(path)
    found = spark.read.schema("doc_id bigint, start bigint, n int, bucket bigint, open boolean").parquet(path)
    large = found.where("open").groupBy("bucket").agg(F.ceil(F.sum("n") / MERGED_STRINGS).alias("parts")).where("parts > 1")
    asked = found.where("open").join(F.broadcast(large), "bucket", "left").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n", "bucket", F.coalesce("parts", F.lit(1)).alias("parts"))).alias("asked"))
    single = docs.join(asked, "doc_id").select("doc_id", "text", "asked").mapInArrow(
        _sorted_runs, "bucket bigint, part bigint, common binary, tails binary, repeats binary, docs binary, starts binary") \
        .groupBy("bucket", "part").applyInPandas(_merge_bucket, "doc_id bigint, start bigint").withColumn("n", F.lit(1))
    return found.where("not open").select("doc_id", "start", "n").unionByName(single) \
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("strings"))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the other bytes of the UTF-8 text; a character may be cut)."""

    def start():
        def strip(texts, strings):
            rows = []
            for text, found in zip(texts, strings):
                data = text.encode("utf-8", "replace") if text else b""
                change = np.zeros(len(data) + 1, np.int32)
                if found:
                    at, n = (np.array([r[k] for r in found]) for k in ("start", "n"))
                    np.add.at(change, at, 1)
                    np.add.at(change, at + n - 1 + SIZE, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            return rows

        return strip

    # the same filter as in repeated_bytes, so that both joins share one exchange of the texts
    found = docs.where("doc_id is not null").join(repeated_bytes(docs), "doc_id", "left")
    alone = docs.where("doc_id is null").withColumn("strings", F.lit(None).cast(found.schema["strings"].dataType))
    return add_columns(found.unionByName(alone), ["text", "strings"],
                       "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", start, ("strings",))


def byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings that an earlier one has."""
    stripped = remove_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return stripped.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
