"""Packing documents into training sequences of a fixed length.

Only lengths matter for packing, and there are at most as many lengths as a
sequence has tokens. So the plan is made on the histogram of lengths, whatever the
number of documents: first the sets that provably dominate every alternative are
fixed, then the rest is placed best-fit, longest first. Each step places whole
runs of equal pieces. The plan says where the n-th piece of each length goes;
pieces then find their places by their rank, in parallel.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.columns import add_columns, map_rows
from barflow.llm.tokens import CACHE_PIECES, word_tokenizer
from barflow.session import new_run_path
from barflow.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Groups that share the ranking of one length, so that a common length is no hot key.
RANK_GROUPS = 64


class Plan:
    """Runs of equal pieces: the pieces of ``length`` with ranks from ``first`` on
    go to ``count`` sequences from ``sequence`` on, at ``offset`` in each."""

    def __init__(self, counts: dict[int, int]):
        self.left = {length: n for length, n in counts.items() if n}
        self.used = dict.fromkeys(self.left, 0)
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first, count, sequence, offset
        self.sequences = 0

    def take(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.used[length], count, sequence, offset))
        self.used[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def fix(self, lengths: list[int], times: int) -> None:
        """``times`` new sequences, each with one piece of each of ``lengths``."""
        offset = 0
        for length in lengths:
            self.take(length, times, self.sequences, offset)
            offset += length
        self.sequences += times


def _dominating(plan: Plan, lengths: list[int], top: int, size: int) -> list[int] | None:
    """The set with ``top`` that every other feasible set with it can be exchanged for,
    piece by piece; none if no set is sure to be best. ``lengths``: those left, sorted."""
    room = size - top

    def smallest(k: int, above: int = 0) -> list[int]:
        found: list[int] = []
        for length in lengths[bisect_right(lengths, above):]:
            found += [length] * min(k - len(found), plan.left[length] - (length == top))
            if len(found) == k:
                break
        return found

    def longest(limit: int, taken: list[int]) -> int:
        at = bisect_right(lengths, limit) - 1
        while at >= 0 and plan.left[lengths[at]] <= taken.count(lengths[at]):
            at -= 1
        return lengths[at] if at >= 0 else 0

    partner, few = longest(room, [top]), smallest(3)
    if not partner:
        return [top]
    if partner == room or len(few) < 2 or few[0] + few[1] > room:
        return [top, partner]
    if len(few) == 3 and sum(few) <= room:
        return None
    # one or two pieces fit beside it
    if third := longest(room - partner, [top, partner]):
        longer = smallest(2, third)
        return [top, partner, third] if len(longer) < 2 or sum(longer) > room else None
    pairs = (one + other for one in lengths[:bisect_right(lengths, room)]
             if plan.left[one] > (one == top) and (other := longest(min(one, room - one), [top, one])))
    return [top, partner] if max(pairs, default=0) <= partner else None


def _fix_dominating(plan: Plan, size: int) -> None:
    """Fix the sets that no other set can beat, longest pieces first (the reduction of
    Martello and Toth); pieces without such a set are left."""
    lengths = sorted(plan.left)
    for top in lengths[::-1]:
        while top in plan.left and (best := _dominating(plan, lengths, top, size)):
            plan.fix(best, min(plan.left[length] // best.count(length) for length in best))
            lengths = [length for length in lengths if length in plan.left]


def _place_best_fit(plan: Plan, size: int) -> None:
    """Longest pieces first, each into the fullest open sequence that has room."""
    open_runs: list[tuple[int, int, int]] = []  # room, first sequence, number of sequences
    for length in sorted(plan.left, reverse=True):
        while n := plan.left.get(length, 0):
            at = bisect_left(open_runs, (length, -1, -1))
            if at < len(open_runs):
                room, first, count = open_runs.pop(at)
            else:
                room, first, count = size, plan.sequences, -(-n // (size // length))
                plan.sequences += count
            each = min(room // length, n)  # a sequence is filled before the next one is touched
            filled = min(count, n // each)
            for k in range(each):
                plan.take(length, filled, first, size - room + k * length)
            if room - each * length:
                insort(open_runs, (room - each * length, first, filled))
            if filled < count:
                insort(open_runs, (room, first + filled, count - filled))


def plan_packing(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Plan:
    """Where ``counts[length]`` pieces of each length (1 to ``size``) go."""
    plan = Plan(counts)
    _fix_dominating(plan, size)
    _place_best_fit(plan, size)
    return plan


def pack_pieces(pieces: DataFrame, order: list[str], size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` is a stored table (it is read three times) with ``length`` from 1 to
    ``size``; ``order`` names the columns that tell its rows apart. Equal rows are
    all placed. An empty table gives an empty result.
    """
    group = F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS))
    counts = pieces.groupBy("length", group.alias("__group")).count()  # at most size * RANK_GROUPS rows
    table = sorted((r["length"], r["__group"], r["count"]) for r in counts.collect())
    totals: dict[int, int] = {}
    before: dict[int, int] = {}
    for length, number, n in table:
        before[length * RANK_GROUPS + number] = totals.get(length, 0)
        totals[length] = totals.get(length, 0) + n
    runs = sorted(plan_packing(totals, size).runs)
    held = pieces.sparkSession.sparkContext.broadcast((before, np.array(runs, np.int64).reshape(-1, 5)))

    def start():
        firsts, runs = held.value
        keys = [(int(r[0]), int(r[1])) for r in runs]

        def place(lengths, groups, ranks):
            out = []
            for length, number, rank in zip(lengths, groups, ranks):
                rank += firsts[length * RANK_GROUPS + number] - 1
                run = runs[bisect_left(keys, (length, rank + 1)) - 1]
                out.append((int(run[3]) + rank - int(run[1]), int(run[4])))
            return out

        return place

    ranked = pieces.withColumn("__group", group).withColumn(
        "__rank", F.row_number().over(Window.partitionBy("length", "__group").orderBy(*order)))
    return add_columns(ranked, ["length", "__group", "__rank"], "sequence_id bigint, offset bigint", start) \
        .drop("__group", "__rank")


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 cache_pieces: int = CACHE_PIECES) -> DataFrame:
    """Each document's ids and ``end_id``, cut every ``size`` ids: ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``. Null texts count as empty."""
    end = np.array([end_id], "<u4").tobytes()

    def start():
        tokenizer = word_tokenizer(tokenizer_path, cache_pieces)

        def cut(doc_ids, texts):
            rows = []
            for doc, ids in zip(doc_ids.to_pylist(), tokenizer.encode(texts.to_pylist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            return list(zip(*rows))

        return cut

    return map_rows(docs, ["doc_id", "text"], "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint",
                    start)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, cache_pieces: int = CACHE_PIECES) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), keep the pieces in the shared work
    folder, and place them. The tokenizer defaults to the one in ``TOKENIZER_DIR``;
    with fewer ``cache_pieces`` it takes less memory and more time."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_run_path(docs.sparkSession, "token_pieces")
    token_pieces(docs, tokenizer_path, cache_pieces=cache_pieces).write.parquet(path)
    return pack_pieces(docs.sparkSession.read.parquet(path), ["doc_id", "piece", "start", "ids_crc32"])
