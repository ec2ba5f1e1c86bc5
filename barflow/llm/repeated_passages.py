"""Substring dedup on words: remove every passage that occurs more than once.

Windows of words meet by their anchors (see ``anchors``). Around an anchor that
occurs once nothing repeats; where the whole surroundings repeat, all of their
windows do. What is left are surroundings that agree only in part: the borders of
repeated passages. These are dealt to shards by anchor. A shard grows a suffix
automaton of the surroundings read so far and streams the next one through it: the
matching statistics tell which of its windows were seen before, and where first.
An anchor with more surroundings than a shard should hold is dealt to several, whose
windows then meet by their hashes.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.anchors import find_anchors, span_hashes
from barflow.llm.columns import add_columns, map_rows
from barflow.session import new_run_path
from barflow.sources.tables import read_table

WINDOW_WORDS, PIECE_WORDS = 35, 8
#: Surroundings per shard, on average; also the most of one anchor that stay together.
SHARD_ROWS = 4000


def word_hashes(text: str | None) -> np.ndarray:
    words = text.encode("utf-8", "replace").split() if text else []
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class SuffixAutomaton:
    """All substrings of the sequences added so far, with their first occurrences."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length, self.first = [-1], [0], [None]

    def _new(self, edges: dict, link: int, length: int, first) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, state: int, symbol: int, to: int) -> int:
        """The state for the strings of ``to`` that end a string of ``state``."""
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._new(dict(self.next[to]), self.link[to], self.length[state] + 1, self.first[to])
        self.link[to] = copy
        while state >= 0 and self.next[state].get(symbol) == to:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int], name: int) -> None:
        last = 0
        for end, symbol in enumerate(sequence, 1):
            if (to := self.next[last].get(symbol)) is not None:
                last = self._split(last, symbol, to)
                continue
            new = self._new({}, 0, self.length[last] + 1, (name, end))
            state = last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, symbol, self.next[state][symbol])
            last = new

    def matches(self, sequence: list[int], size: int):
        """``(end, first occurrence)`` of each run of ``size`` symbols that is known."""
        state = length = 0
        for end, symbol in enumerate(sequence, 1):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            if length >= size:
                while self.length[self.link[state]] >= size:  # the state that holds just these symbols
                    state = self.link[state]
                length = min(length, self.length[state])
                yield end, self.first[state]


def _shared_windows(sequences: list[list[int]], window: int) -> list[list[int]]:
    """For each sequence, the starts of its windows that another one has too."""
    seen, found = SuffixAutomaton(), [set() for _ in sequences]
    for name, sequence in enumerate(sequences):
        for end, (other, other_end) in seen.matches(sequence, window):
            found[name].add(end - window)
            found[other].add(other_end - window)
        seen.add(sequence, name)
    return [sorted(f) for f in found]


def _runs(starts: np.ndarray, size: int) -> np.ndarray:
    """Disjoint ``[start, end)`` of the positions covered by windows of ``size``."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    starts = np.unique(starts)
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > starts[:-1] + size]))
    return np.stack([starts[new], np.append(starts[new[1:] - 1], starts[-1]) + size], axis=1)


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and ``windows`` (``start``, ``n``: ``n`` repeated windows from word
    ``start`` on) of documents with passages of ``window`` words that also start
    elsewhere, in any document or at another place of the same one.

    Texts of fewer words, null ones too, have none. ``doc_id`` must be unique.
    """
    spark, root = docs.sparkSession, new_run_path(docs.sparkSession, "repeated_passages")
    docs = docs.select("doc_id", "text")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def anchors_of(doc_ids, texts):
        out = [[], [], [], [], []]
        for doc, text in zip(doc_ids.to_pylist(), texts.to_pylist()):
            words = word_hashes(text)
            first, n, at, hashes = find_anchors(words, window, PIECE_WORDS)
            if len(first):
                around = span_hashes(words, first, first + n - 1 + window) + (at - first).astype(np.uint64)
                for held, made in zip(out, (np.full(len(first), doc), first, n, hashes.view(np.int64), around.view(np.int64))):
                    held.append(made)
        return [np.concatenate(c) if c else [] for c in out]

    anchors = map_rows(docs, ["doc_id", "text"], "doc_id bigint, start int, n int, anchor bigint, around bigint",
                       lambda: anchors_of)
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("seen"), F.min("around").alias("a"), F.max("around").alias("b")) \
        .where("seen > 1").select("anchor", (F.col("a") != F.col("b")).alias("differ"))
    shared = save(anchors.join(repeated, "anchor"), "shared")
    kinds = shared.groupBy("anchor", "around", "differ").agg(
        F.count("*").alias("seen"), F.min(F.struct("doc_id", "start", "n")).alias("one"))
    whole = kinds.where("seen > 1").select("anchor", "around")

    def cut(requests, texts):
        rows = []
        for asked, text in zip(requests.to_pylist(), texts.to_pylist()):
            words = word_hashes(text)
            rows += [(r["anchor"], r["around"], words[r["start"]:r["start"] + r["n"] - 1 + window].tobytes()) for r in asked]
        return list(zip(*rows))

    asked = save(kinds.where("differ").select("one.*", "anchor", "around"), "asked")
    n_shards = -(-asked.count() // SHARD_ROWS) or 1
    texts = docs.join(asked.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "around", "start", "n")).alias("asked")),
                      "doc_id")
    borders = map_rows(texts, ["asked", "text"], "anchor bigint, around bigint, words binary", lambda: cut)

    def search(rows):
        import pandas as pd
        rows = rows.sort_values(["anchor", "around"])
        words = [np.frombuffer(w, np.uint64) for w in rows["words"]]
        found = _shared_windows([w.tolist() for w in words], window)
        hashes = [span_hashes(w, at := np.arange(len(w) - window + 1), at + window).view(np.int64) if parts > 1 else None
                  for w, parts in zip(words, rows["parts"])]
        made = pd.DataFrame({"anchor": rows["anchor"], "around": rows["around"], "shard": rows["shard"], "inside": found,
                             "hashes": hashes})
        return made[[bool(f) or h is not None for f, h in zip(found, hashes)]]

    parts = asked.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("parts")).where("parts > 1")
    dealt = borders.join(F.broadcast(parts), "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("shard", F.pmod(F.xxhash64("anchor", F.pmod(F.xxhash64("around"), "parts")), F.lit(n_shards)))
    searched = save(dealt.groupBy("shard").applyInPandas(
        search, "anchor bigint, around bigint, shard bigint, inside array<int>, hashes array<bigint>"), "searched")
    windows = searched.where("hashes is not null").select("anchor", "around", "shard", F.posexplode("hashes").alias("at", "hash"))
    across = windows.groupBy("anchor", "hash").agg(F.min("shard").alias("a"), F.max("shard").alias("b")).where("a <> b")
    partly = searched.where(F.size("inside") > 0).select("anchor", "around", "inside").unionByName(
        windows.join(across.select("anchor", "hash"), ["anchor", "hash"])
        .groupBy("anchor", "around").agg(F.collect_list("at").alias("inside")))
    inside = save(partly.join(whole, ["anchor", "around"], "left_anti")
                  .unionByName(whole.withColumn("inside", F.lit(None).cast("array<int>"))), "inside")
    spans = F.when(F.col("inside").isNull(), F.array(F.struct("start", "n"))).otherwise(
        F.transform("inside", lambda i: F.struct((F.col("start") + i).alias("start"), F.lit(1).alias("n"))))
    return shared.join(inside, ["anchor", "around"]).groupBy("doc_id").agg(F.flatten(F.collect_list(spans)).alias("windows"))


def remove_repeated(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` (the words outside
    repeated passages, joined by single spaces; empty for null texts)."""

    def start():
        def strip(texts, windows):
            rows = []
            for text, found in zip(texts, windows):
                words = text.encode("utf-8", "replace").split() if text else []
                starts = np.concatenate([np.arange(w["start"], w["start"] + w["n"]) for w in found or []] or [[]]).astype(int)
                kept, at = [], 0
                for a, b in _runs(starts, window).tolist():
                    kept += words[at:a]
                    at = b
                kept += words[at:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            return rows

        return strip

    found = repeated_passages(docs, window)
    return add_columns(docs.join(found, "doc_id", "left"), ["text", "windows"],
                       "n_words bigint, n_removed bigint, kept_text string", start, ("windows",))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without repeated passages, with the columns they came with.

    Texts without repeats stay as they are; documents of which nothing is left go."""
    stripped = remove_repeated(docs, window)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return stripped.where("n_removed = 0 or n_removed < n_words").withColumn("text", text).select(*docs.columns)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    stripped = remove_repeated(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
