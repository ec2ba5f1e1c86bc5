"""Spelling variants: link each word to the far more frequent one that it is a slip of.

Words are found in an index of variable-length grams. A word is cut into grams from its
start and once more from its end. A gram grows as long as too many places hold it, so
all grams tell about equally much. One edit can affect only one gram of either cut:
those before its place in the one and those behind it in the other are bound to stay. So
for each place of an edit, the lists of all these grams are merged at once, by a join on
their combination, and words that meet there are verified on the spot.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.columns import map_rows
from barflow.session import new_run_path

#: Letters of a word: A-Z, a-z and U+00C0 to U+00FF.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_CHARS, LEAST_COUNT, LEAST_RATIO = 7, 2, 10
#: A gram grows up to ``LONGEST`` characters while it holds more than one in ``SHARE`` places;
#: so the dictionary of such grams has at most ``SHARE`` entries for each length.
LONGEST, SHARE = 4, 30
#: Different words counted in a task before it passes them on.
HELD_WORDS = 200_000


def lower_ascii(word: str) -> str:
    """``word`` with A-Z lower-cased; other letters stay."""
    return word.lower() if word.isascii() else word.encode().lower().decode()


def count_words(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words in ``text``; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted():
            kept = [(lower_ascii(w), n) for w, n in counts.items() if len(w) >= least_chars]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                               pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall(text.as_py() or ""))
                if len(counts) > HELD_WORDS:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame) -> set[str]:
    """The grams that hold more than one in ``SHARE`` of the places in ``words``."""
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    grams = F.flatten(F.array(*[F.transform(F.sequence(F.lit(1), F.length("word") - size + 1),
                                            lambda i, size=size: F.substring("word", i, F.lit(size)))
                                for size in range(1, LONGEST)]))
    found = words.where(F.length("word") >= LONGEST).select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return {r["gram"] for r in found.where(F.col("count") * SHARE > places).collect()}


def gram_ends(word: str, frequent: set[str]) -> list[int]:
    """0 and where each gram ends. That depends on its own characters alone, so words
    that begin alike have the same ends there; a last gram that could still grow has none."""
    ends, at = [0], 0
    for end in range(1, len(word) + 1):
        if end - at == LONGEST or word[at:end] not in frequent:
            ends.append(at := end)
    return ends


def merged_lists(word: str, frequent: set[str], backward: set[str]) -> set[int]:
    """Keys of the gram combinations that outlast one edit of ``word``: for a replaced
    character, or one that a shorter word lacks, and for one that a longer word has more.
    ``backward``: the reversed frequent grams."""
    n, starts = len(word), gram_ends(word, frequent)
    ends = [n - at for at in reversed(gram_ends(word[::-1], backward))]
    spans = {(n + 1 - width, starts[bisect_right(starts, at) - 1], ends[bisect_left(ends, at + width)])
             for width in (0, 1) for at in range(n + 1 - width)}
    return {xxhash.xxh3_64_intdigest(f"{longest} {word[:a]} {word[b:]}") - (1 << 63) for longest, a, b in spans}


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all ordered pairs of ``words`` (``word``, ``n``;
    stored, distinct) that differ by one inserted, deleted or replaced character."""
    frequent = frequent_grams(words)
    backward = {gram[::-1] for gram in frequent}

    def listed(names, counts):
        rows = [(key, word, n) for word, n in zip(names.to_pylist(), counts.to_pylist())
                for key in merged_lists(word, frequent, backward)]
        return list(zip(*rows)) or [[]] * 3

    lists = map_rows(words, ["word", "n"], "key bigint, word string, n bigint", lambda: listed).repartition("key")
    others = lists.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = lists.join(others.hint("merge"), "key").where(
        (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    # a word has few near ones, so all of them may meet in one task
    return pairs.select(F.inline(both)).repartition("word").dropDuplicates(["word", "near"])


def group_spellings(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT,
                    least_ratio: int = LEAST_RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word in ``text``.

    Words have ``least_chars`` characters and ``least_count`` occurrences or more. A word's
    ``form`` is its most frequent near word (ties: the first in code-point order), if
    that is ``least_ratio`` times as frequent; ``root`` is where forms of forms end.
    Null and empty texts have no words; repeated rows count each time.
    """
    if least_ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could go round in circles")
    spark, root = docs.sparkSession, new_run_path(docs.sparkSession, "spelling")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    words = save(count_words(docs, least_chars, least_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= least_ratio * F.col("n")
    formed = save(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    # each step looks twice as far ahead, and counts grow from form to form
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for number in range(math.ceil(math.log2(max(1.0, math.log(most, least_ratio))))):
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = save(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots{number}")
    return formed.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
