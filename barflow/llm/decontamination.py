"""Benchmark decontamination: find and remove test-set passages in training text.

The benchmark's word n-grams form a hash set that every task holds. A task
turns a document into numbers of benchmark words, hashes all its windows at
once, looks them up, and confirms each hit word by word. Benchmarks larger than
one bounded set are scanned in several sets, one after another over the same
rows, so neither side is ever shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.columns import add_columns
from barflow.sources.tables import read_table

#: Words in a window; shorter items count as one window of their own length.
WINDOW_WORDS = 10
#: Text of the benchmark held as one hash set in each task.
SET_BYTES = 16 << 20

_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_TO_WORDS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c in _WORD_BYTES else 0x20 for c in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, ASCII letters (lower-cased) and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split() if text else []


def window_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each window of ``width`` numbers."""
    n = len(ids) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        out = (out ^ (out >> np.uint64(29))) * _FACTOR + ids[k:k + n]
    return out


class NgramSet:
    """The windows of a list of ``(item_id, text)``, ready for lookups."""

    def __init__(self, items: list[tuple], width: int):
        self.numbers: dict[bytes, int] = {}
        self.owners: dict[tuple[int, ...], set] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(width, len(ids))
            for at in range(len(ids) - size + 1 if size else 0):
                self.owners.setdefault(tuple(ids[at:at + size]), set()).add(item)
        by_size: dict[int, list] = {}
        for gram in self.owners:
            by_size.setdefault(len(gram), []).append(gram)
        self.hashes = {size: np.unique(np.concatenate([window_hashes(np.array(g, np.uint64), size) for g in grams]))
                       for size, grams in by_size.items()}

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """``[start, end)`` of every window of the set in ``words``, and its items."""
        get = self.numbers.get
        ids = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
        spans, found = [], set()
        for size, known in self.hashes.items():
            seen = window_hashes(ids, size)
            at = np.minimum(np.searchsorted(known, seen), len(known) - 1)
            for start in np.flatnonzero(known[at] == seen).tolist():
                if owners := self.owners.get(tuple(ids[start:start + size].tolist())):
                    spans.append([start, start + size])
                    found |= owners
        return spans, found


def merge_spans(spans: list) -> list[list[int]]:
    """Sorted, disjoint spans that cover the same positions."""
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def mark_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                       set_bytes: int = SET_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (disjoint word ranges covered by
    benchmark windows) and ``hit_items`` (ids of the items found, sorted as strings).

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``. Null and
    empty texts have no words and no hits. Repeated items are found under each of
    their ids; rows of ``benchmark`` with a null id count as item ``""``. An empty
    benchmark marks nothing.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text") \
        .where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_sets = -(-size // set_bytes)
    out = add_columns(docs, ["text"], "n_words bigint, hit_spans array<array<int>>, hit_items array<string>",
                      lambda: lambda texts: [(len(words_of(t)), [], []) for t in texts]) if not n_sets else docs
    for k in range(n_sets):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_sets)) == k)
        held = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part.toLocalIterator()])

        def start(held=held, first=not k):
            grams = NgramSet(held.value, width)

            def find(texts, old_spans, old_items):
                rows = []
                for text, spans, names in zip(texts, old_spans, old_items):
                    words = words_of(text)
                    more, found = grams.find(words)
                    rows.append((len(words), merge_spans(spans + more), sorted({*names, *found})))
                return rows

            return (lambda texts: find(texts, [[]] * len(texts), [[]] * len(texts))) if first else find

        out = add_columns(out, ["text", "hit_spans", "hit_items"] if k else ["text"],
                          "n_words bigint, hit_spans array<array<int>>, hit_items array<string>", start)
    return out


def hit_words() -> F.Column:
    """Words inside the spans of ``mark_contamination``."""
    return F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + (s[1] - s[0]))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.0, **options) -> DataFrame:
    """The documents whose share of benchmark words is at most ``max_hit_share``,
    with the columns they came with. Documents without words stay."""
    marked = mark_contamination(docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                                            docs["text"].alias("text")), benchmark, **options)
    return marked.where(hit_words() <= F.col("n_words") * F.lit(max_hit_share)).select("row.*")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))
