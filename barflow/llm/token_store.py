"""Token ids on disk: patched frame-of-reference blocks in Parquet.

Documents are tokenized, ordered by id and cut into segments of whole documents.
A segment packs its ids in blocks of 128: the block's minimum is subtracted, the
rest is packed at the bit width that holds 90 % of the block, and the few larger
values go to an exception list. An index of block starts lets a reader unpack any
range alone. Segments are rows of an ordinary Parquet table, so Spark's commit
protocol covers lost tasks and any store that Spark writes will do.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.tokens import word_tokenizer
from barflow.session import new_run_path
from barflow.sources.tables import read_table

BLOCK = 128
#: Share of a block's values that the packed width must hold.
PACKED_SHARE = 0.9
#: A segment ends with the document that reaches this many ids.
SEGMENT_IDS = 1 << 17
END_ID = 2

_SEGMENTS = ("part bigint, segment bigint, first_doc bigint, part_start bigint, doc_ids array<bigint>, "
             "n_tokens array<bigint>, packed binary")


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of values as rows of ``width * 16`` bytes, lowest bit first."""
    bits = (values[..., None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8).reshape(len(values), -1), axis=1, bitorder="little")


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(packed), BLOCK, width)
    return bits.astype(np.uint32) @ (np.uint32(1) << np.arange(width, dtype=np.uint32))


def pack(ids: np.ndarray) -> bytes:
    """Any array of unsigned 32-bit ids (also an empty one) as packed blocks.

    Layout, little-endian: id count and exception count (two 32-bit numbers); per
    block the minimum (32 bits), start of its bytes (32 bits) and width (8 bits);
    exception positions and excesses (32 bits each); the packed blocks.
    """
    n = len(ids)
    blocks = np.pad(ids.astype(np.uint32), (0, -n % BLOCK), mode="edge" if n else "constant").reshape(-1, BLOCK)
    low = blocks.min(axis=1, initial=2**32 - 1).astype(np.uint32)
    over = blocks - low[:, None]
    common = np.partition(over, int(PACKED_SHARE * BLOCK), axis=1)[:, int(PACKED_SHARE * BLOCK)]
    widths = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint32) * (BLOCK // 8))]).astype(np.uint32)
    body = np.zeros(int(starts[-1]), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        where = starts[at][:, None] + np.arange(width * (BLOCK // 8), dtype=np.uint32)
        body[where] = _pack_bits(over[at], width)
    flat, wide = over.reshape(-1), np.repeat(widths.astype(np.uint64), BLOCK)
    odd = np.flatnonzero(flat.astype(np.uint64) >> wide).astype(np.uint32)
    return b"".join([struct.pack("<II", n, len(odd)), low.tobytes(), starts[:-1].tobytes(), widths.tobytes(),
                     odd.tobytes(), flat[odd].tobytes(), body.tobytes()])


def unpack(data: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of packed data; only their blocks are unpacked."""
    n, n_odd = struct.unpack_from("<II", data)
    n_blocks, end = -(-n // BLOCK), n if end is None else min(end, n)
    if start >= end:
        return np.zeros(0, np.uint32)
    low = np.frombuffer(data, "<u4", n_blocks, 8)
    starts = np.frombuffer(data, "<u4", n_blocks, 8 + 4 * n_blocks)
    widths = np.frombuffer(data, np.uint8, n_blocks, 8 + 8 * n_blocks)
    odd = np.frombuffer(data, "<u4", n_odd, 8 + 9 * n_blocks)
    excess = np.frombuffer(data, "<u4", n_odd, 8 + 9 * n_blocks + 4 * n_odd)
    body = np.frombuffer(data, np.uint8, offset=8 + 9 * n_blocks + 8 * n_odd)
    first, last = start // BLOCK, -(-end // BLOCK)
    over = np.zeros((last - first, BLOCK), np.uint32)
    for width in np.unique(widths[first:last]).tolist():
        if width:
            at = np.flatnonzero(widths[first:last] == width)
            where = starts[first + at][:, None] + np.arange(width * (BLOCK // 8), dtype=np.uint32)
            over[at] = _unpack_bits(body[where], width)
    mine = slice(*np.searchsorted(odd, [first * BLOCK, last * BLOCK]))
    over.reshape(-1)[odd[mine] - first * BLOCK] = excess[mine]
    return (over + low[first:last, None]).reshape(-1)[start - first * BLOCK:end - first * BLOCK]


def write_token_store(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Tokenize ``text`` and write all ids in ascending ``doc_id`` order to ``path``.

    Each document's ids end with ``end_id``; null and empty texts have only that.
    Rows with a null id come first; repeated ids are all written, side by side.
    ``path`` gets two Parquet tables: ``segments`` and ``parts`` (where each
    written part starts in the whole sequence of ids).
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        schema = pa.schema([("part", pa.int64()), ("segment", pa.int64()), ("first_doc", pa.int64()),
                            ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("n_tokens", pa.list_(pa.int64())), ("packed", pa.binary())])
        held, docs_held, count, segment, written = [], [], 0, 0, 0

        def close():
            ids = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
                (part, segment, docs_held[0], written, docs_held, [len(h) // 4 for h in held], pack(ids)),
                schema.types)], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                piece = batch.slice(at, 128)
                for doc, ids in zip(piece.column(0).to_pylist(), tokenizer.encode(piece.column(1).to_pylist())):
                    held.append(ids + end)
                    docs_held.append(doc)
                    count += len(ids) // 4 + 1
                    if count >= SEGMENT_IDS:
                        yield close()
                        written, segment = written + count, segment + 1
                        held, docs_held, count = [], [], 0
        if held:
            yield close()

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _SEGMENTS).write.parquet(f"{path}/segments")
    # one row per written part
    parts = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments").groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it), ``n_tokens``
    and ``ids`` (little-endian 32-bit ids)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["n_tokens"], np.int64)
                ends, raw = np.cumsum(lengths), unpack(row["packed"]).astype("<u4").tobytes()
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                    pa.array(lengths), pa.array([raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())],
                                                pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    segments = spark.read.schema(_SEGMENTS).parquet(f"{path}/segments")
    parts = spark.read.schema("part bigint, start bigint").parquet(f"{path}/parts")
    return segments.join(parts, "part").select(
        "doc_ids", "n_tokens", "packed", (F.col("part_start") + F.col("start")).alias("start")) \
        .mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids, read them back, and sum them up per document."""
    path = new_run_path(spark, "token_store")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_store(read_table(spark, data_dir, "documents"), tokenizer, path)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
