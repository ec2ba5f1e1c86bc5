"""Quality rules: text statistics and a decision list learned from labels.

Everything runs as Spark SQL expressions. A document's statistics are array
expressions over its own words, so nothing is shuffled. The decision list is
learned by sequential covering: each rule grows by the threshold that gains
most, is pruned on held-back rows, and removes the rows it covers before the
next one grows. Only histograms (one row per statistic and bin) leave the
cluster. The list becomes one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import new_run_path
from barflow.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repeats count.
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Candidate thresholds per statistic.
BINS = 32

#: Statistics the rules may test; each is null-free and independent of text length.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
}


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")


def _repeat_words(words: Column) -> Column:
    """Words covered by windows that occur at least twice in ``words``: sort the
    window hashes, keep positions with an equal neighbour, add up their cover."""
    k = REPEAT_WINDOW
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - k), lambda i: F.struct(
        F.xxhash64(*[F.get(words, i + j) for j in range(k)]).alias("h"), i.alias("at")))

    def repeated(s: Column) -> Column:
        return F.sort_array(F.filter(F.transform(s, lambda x, i: F.when(
            (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["at"])), lambda at: at.isNotNull()))

    def cover(at: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(at, start, lambda a, p: F.struct(
            (a["n"] + p + k - F.greatest(p, a["end"])).alias("n"), (p + k).alias("end")), lambda a: a["n"])

    found = _bind(F.sort_array(hashed), lambda s: cover(repeated(s)))
    return F.when(F.size(words) > k, found).otherwise(0).cast("bigint")


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row of counts per document (``doc_id``, then the counts as ``long``).

    Words are runs without white space. Null and empty texts have zero of
    everything. Repeated rows each get their own result row.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    both = _bind(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"), _repeat_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct_words")))
    by_line = _bind(lines, lambda x: F.struct(
        F.size(x).cast("bigint").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
    return docs.select(
        "doc_id", both.alias("w"), by_line.alias("l"),
        F.length(F.translate(text, SPACES, "")).cast("bigint").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"), _count_of(text, ".,;:!?").alias("n_marks"),
        _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
    ).select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_marks", "n_capitals")


def features() -> list[Column]:
    return [F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).alias(name) for name, (a, b) in FEATURES.items()]


@dataclass(frozen=True)
class Term:
    """``feature <= bound`` or ``feature > bound``."""
    feature: str
    above: bool
    bound: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > F.lit(self.bound) if self.above else value <= F.lit(self.bound)


def matches(rule: tuple[Term, ...]) -> Column:
    return reduce(lambda a, b: a & b, [t.column() for t in rule], F.lit(True))


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    """Information gained per covered positive row, times their number."""
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def _best_term(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Term, int, int] | None:
    """The threshold with the highest gain over ``rows``, and what it covers."""
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), sum(
        [(F.col(f) > c).cast("int") for c in bounds], F.lit(0)).alias("b")) for f, bounds in cuts.items()])).alias("x")
    counts = {(r.f, r.b): (r.p, r.n) for r in rows.select("bad", cells).groupBy("x.f", "x.b").agg(
        F.count_if("bad").alias("p"), F.count_if(~F.col("bad")).alias("n")).collect()}
    best = None
    for f, bounds in cuts.items():
        per_bin = [counts.get((f, b), (0, 0)) for b in range(len(bounds) + 1)]
        p0, n0 = (sum(c[i] for c in per_bin) for i in (0, 1))
        for b, bound in enumerate(bounds):
            low = [sum(c[i] for c in per_bin[:b + 1]) for i in (0, 1)]
            for above, p, n in ((False, *low), (True, p0 - low[0], n0 - low[1])):
                gain = _gain(p, n, p0, n0)
                if gain > 1e-9 and (best is None or gain > best[0]):
                    best = (gain, Term(f, above, bound), p, n)
    return best and best[1:]


def learn_rules(rows: DataFrame, max_rules: int = 8, max_terms: int = 3, min_precision: float = 0.97,
                min_rows: int = 5) -> list[tuple[Term, ...]]:
    """An ordered list of rules that single out the rows with ``bad`` set.

    ``rows`` holds ``doc_id``, ``bad`` (boolean, no nulls) and the statistics of
    ``FEATURES``. A third of the rows is held back to prune each rule and to judge
    it: a rule with fewer than ``min_rows`` hits there, or a lower precision than
    ``min_precision``, ends the list. Without rows of both kinds the list is empty.
    """
    quantiles = rows.groupBy("bad").agg(*[F.percentile_approx(
        f, [(i + 0.5) / (BINS // 2) for i in range(BINS // 2)], 10000).alias(f) for f in FEATURES]).collect()
    if len(quantiles) < 2:
        return []
    cuts = {f: sorted({float(v) for q in quantiles for v in q[f]}) for f in FEATURES}
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    rules: list[tuple[Term, ...]] = []
    while len(rules) < max_rules:
        left = reduce(lambda d, rule: d.where(~matches(rule)), rules, rows)
        terms: tuple[Term, ...] = ()
        while len(terms) < max_terms and (found := _best_term(left.where(~held & matches(terms)), cuts)):
            terms += (found[0],)
            if not found[2]:
                break
        if not terms:
            break
        seen = left.where(held).agg(*[F.count_if(matches(terms[:i]) & (F.col("bad") if bad else ~F.col("bad")))
                                      for i in range(1, len(terms) + 1) for bad in (True, False)]).first()
        scores = [((p - n) / max(p + n, 1), -i) for i, (p, n) in enumerate(zip(seen[::2], seen[1::2]))]
        size = 1 - max(scores)[1]
        p, n = seen[2 * size - 2], seen[2 * size - 1]
        if p < min_rows or p < min_precision * (p + n):
            break
        rules.append(terms[:size])
    return rules


def rule_verdict(rules: list[tuple[Term, ...]]) -> Column:
    """Number (from 1) of the first rule that rejects the row; null if none does."""
    return reduce(lambda c, ir: c.when(matches(ir[1]), F.lit(ir[0])), enumerate(rules, 1), F.when(F.lit(False), F.lit(0)))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of each document, ``base_failed``, ``rejected_by`` and ``kept``.

    ``labels`` holds ``doc_id`` and ``quality`` (0 for bad); rows with a null in
    either are ignored. The statistics are written to the shared work folder once,
    then serve both learning and judging.
    """
    path = new_run_path(docs.sparkSession, "text_statistics")
    text_statistics(docs).write.parquet(path)
    stats = docs.sparkSession.read.parquet(path).select("*", *features())
    known = labels.where("doc_id is not null and quality is not null") \
        .select("doc_id", (F.col("quality") == 0).alias("bad")).distinct()
    known_path = new_run_path(docs.sparkSession, "labelled_statistics")
    stats.join(known, "doc_id").select("doc_id", "bad", *FEATURES).write.parquet(known_path)
    rules = learn_rules(docs.sparkSession.read.parquet(known_path))
    failed = (F.col("n_words") < MIN_WORDS) \
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return stats.withColumn("base_failed", failed).withColumn("rejected_by", rule_verdict(rules)) \
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, with the statistics behind the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs, read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rejected_by")
