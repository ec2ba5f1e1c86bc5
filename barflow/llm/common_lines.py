"""Line dedup: drop the lines that many documents share, such as menus and licences.

Lines travel as hashes, never as text. The hashes are range-partitioned with
document and position as further sort keys, so equal lines stand side by side in
document order, and those of a very common line spread over many tasks. A task streams
them batch by batch: a line that lies inside a batch is settled there; of the lines
at its borders only a few rows are passed on and settled together. The result is one
compressed bitmap of kept lines for each document that loses any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.columns import add_columns, map_rows
from barflow.llm.id_filter import mark_possible
from barflow.session import new_run_path
from barflow.sources.tables import read_table

#: A line found in so many documents goes.
COMMON_DOCS = 10

_ASCII_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))


def line_keys(text: str | None) -> list[bytes]:
    """The text's lines without white space at their ends, A-Z lower-cased."""
    return [line.strip() for line in (text or "").encode("utf-8", "replace").translate(_ASCII_LOWER).split(b"\n")]


def pack_bitmap(dropped: list[int]) -> bytes:
    """Which lines stay, one bit each up to the last dropped one; compressed if that is shorter."""
    keep = np.ones(max(dropped) // 8 * 8 + 8, bool)
    keep[dropped] = False
    bits = np.packbits(keep, bitorder="little").tobytes()
    return min(b"\0" + bits, b"\1" + zlib.compress(bits), key=len)


def unpack_bitmap(data: bytes, n_lines: int) -> np.ndarray:
    """One boolean for each of ``n_lines`` lines; those past the bitmap's end stay."""
    bits = np.frombuffer(zlib.decompress(data[1:]) if data[0] else data[1:], np.uint8)
    keep = np.ones(max(n_lines, len(bits) * 8), bool)
    keep[:len(bits) * 8] = np.unpackbits(bits, bitorder="little")
    return keep[:n_lines]


def _settle_batch(hashes: np.ndarray, docs: np.ndarray, at: np.ndarray, least_docs: int, keep_first: bool):
    """``(rows to drop, rows for later, whether those are known to be common)`` of sorted lines."""
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    other_doc = new | np.concatenate([[True], (docs[1:] != docs[:-1]) | (at[1:] >> 32 != at[:-1] >> 32)])
    run, starts = np.cumsum(new) - 1, np.flatnonzero(new)
    common = (np.add.reduceat(other_doc, starts, dtype=np.int64) >= least_docs)[run]
    border = (run == 0) | (run == run[-1])
    later = border & (~common | new)  # a common line's first row speaks for the rest
    drop = common & ~later & (~new | (not keep_first))
    return np.flatnonzero(drop), np.flatnonzero(later), common[later]


def common_lines(docs: DataFrame, least_docs: int = COMMON_DOCS, least_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``doc``, ``version`` and the bitmap ``keep`` of each document with a common line.

    ``doc`` and ``version`` are those of ``document_key``. A line is common if its key
    (see ``line_keys``) has at least ``least_chars`` characters and is found in
    ``least_docs`` documents; with ``keep_first`` its first line in the first document stays.
    """
    spark, root = docs.sparkSession, new_run_path(docs.sparkSession, "common_lines")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def hashed(ids, versions, texts):
        out = [], [], []
        for doc, version, text in zip(ids.to_pylist(), versions.to_pylist(), texts.to_pylist()):
            for at, key in enumerate(line_keys(text), version << 32):
                if len(key) >= least_chars and (least_chars < 2 or len(key.decode()) >= least_chars):
                    for held, value in zip(out, (xxhash.xxh3_64_intdigest(key) - (1 << 63), doc, at)):
                        held.append(value)
        return out

    lines = save(map_rows(docs.select(*document_key(), "text").where("text <> ''"), ["doc", "version", "text"],
                          "hash bigint, doc bigint, at bigint", lambda: hashed), "lines")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hashes, ids, at = (c.to_numpy() for c in batch.columns)
                drop, later, common = _settle_batch(hashes, ids, at, least_docs, keep_first)
                rows = np.concatenate([drop, later])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array(at[rows]), pa.array(hashes[rows]),
                     pa.array([None] * len(drop) + common.tolist(), pa.bool_())], ["doc", "at", "hash", "common"])

    keys = ["hash", "doc", "at"]
    found = save(lines.repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .mapInArrow(settle, "doc bigint, at bigint, hash bigint, common boolean"), "found")
    later = found.where("common is not null")
    by_doc = later.groupBy("hash", "doc", F.shiftright("at", 32)).agg(
        F.max("common").alias("common"), F.min("at").alias("at"))
    by_line = by_doc.groupBy("hash").agg(F.max("common").alias("common"), F.count("*").alias("n"),
                                         F.min(F.struct("doc", "at")).alias("first")).where(f"common or n >= {least_docs}")
    late = later.join(by_line.select("hash", "first"), "hash")
    if keep_first:
        late = late.where(F.struct("doc", "at") != F.col("first"))
    dropped = found.where("common is null").select("doc", "at").union(late.select("doc", "at"))
    lost = dropped.groupBy("doc", F.shiftright("at", 32).alias("version")).agg(
        F.collect_list(F.col("at").bitwiseAND(0xFFFFFFFF)).alias("lines"))
    return save(add_columns(lost, ["lines"], "keep binary", lambda: lambda lines: [(pack_bitmap(x),) for x in lines],
                            ("lines",)), "bitmaps")


def document_key() -> tuple[Column, Column]:
    """``doc`` and ``version``: what tells documents apart, also different texts under
    one ``doc_id`` or under none. Equal rows are one document."""
    return (F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("doc"),
            F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(1 << 31)).alias("version"))


def drop_common_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text`` (the other lines, joined
    by newlines); options as in ``common_lines``.

    Null and empty texts are one empty line, which stays. Equal rows count as one
    document and lose the same lines. Only texts that lose a line are moved.
    """
    doc, version = document_key()
    names = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped", "kept_text")]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in names]).alias("row"), doc, version)
    found = common_lines(docs.select("doc_id", "text"), **options)

    def start():
        def strip(texts, bitmaps):
            out = []
            for text, bits in zip(texts, bitmaps):
                lines = text.split("\n")
                kept = [x for x, stays in zip(lines, unpack_bitmap(bits, len(lines)).tolist()) if stays] if bits else lines
                out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
            return out

        return strip

    text = F.coalesce("row.text", F.lit(""))
    marked = mark_possible(rows, "doc", found.select("doc"), "possible")
    whole = marked.where("not possible").select(
        "row", F.size(F.split(text, "\n")).cast("bigint").alias("n_lines"),
        F.lit(0).cast("bigint").alias("n_dropped"), text.alias("kept_text"))
    cut = add_columns(marked.where("possible").join(found.hint("merge"), ["doc", "version"], "left").select("row", text.alias("text"), "keep"),
                      ["text", "keep"], "n_lines bigint, n_dropped bigint, kept_text string", start, ("text", "keep"))
    return whole.unionByName(cut).select("row.*", "n_lines", "n_dropped", "kept_text")


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten documents share."""
    return drop_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
