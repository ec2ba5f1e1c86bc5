"""Language identification: known words first, character n-grams for the rest.

A model holds, for each language, log frequencies of common words and of character
n-grams. A document's words are looked up one by one; an unseen word backs off to
its longest n-grams that the model knows, then to shorter ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.columns import add_columns
from barflow.sources.tables import read_table

UNKNOWN = "und"
GRAMS = (5, 4, 3, 2, 1)
#: Bounds of the model and of the labelled rows it is fitted on.
TRAIN_DOCS, MAX_WORDS, MAX_GRAMS = 20_000, 40_000, 60_000
#: Words whose scores a task remembers.
CACHE_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """The distinct runs of letters in ``text``, lower-cased; signs like ``½`` or ``²`` are none."""
    found = set(_WORD.findall(text.lower())) if text else set()
    mixed = [w for w in found if not w.isalpha()]
    return found.difference(mixed).union(*["".join(c if c.isalpha() else " " for c in w).split() for w in mixed])


@dataclass
class LanguageModel:
    """``words`` and ``grams`` map to one log frequency per language."""
    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    #: Rows of ``table`` with the scores of words met so far.
    seen: dict[str, int] = field(default_factory=dict)
    table: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))

    def word_scores(self, word: str) -> np.ndarray:
        """Log frequencies of ``word``, or of its longest known n-grams on average."""
        if (known := self.words.get(word)) is not None:
            return known
        padded = f" {word} "
        for n in GRAMS:
            hits = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i:i + n])) is not None]
            if hits:
                return sum(hits) / len(hits)
        return np.zeros(len(self.languages))

    def scores(self, words: set[str]) -> np.ndarray:
        """One row of :meth:`word_scores` per word."""
        if len(self.seen) + len(words) > len(self.table):
            self.seen.clear()
            if len(words) > len(self.table):
                self.table = np.zeros((max(CACHE_WORDS, len(words)), len(self.languages)), np.float32)
        rows = []
        for word in words:
            if (row := self.seen.get(word)) is None:
                row = len(self.seen)
                self.table[row] = self.word_scores(word)
                self.seen[word] = row
            rows.append(row)
        return self.table[rows]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the probability of a typical
        word; ``und`` and 0 for texts without letters or an empty model. Each word
        counts once, so that one repeated all over a text doesn't decide."""
        words = words_of(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        mean = self.scores(words).mean(axis=0, dtype=np.float64)
        odds = np.exp(mean - mean.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _log_frequencies(counts: DataFrame, languages: list[str], most: int) -> dict[str, np.ndarray]:
    """``most`` keys of ``(key, lang, n)`` with smoothed log frequencies: those with the
    largest share of any language, so that a rare language keeps its own."""
    if not languages:
        return {}
    by_lang = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}")
               for i, lang in enumerate(languages)]
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    share = F.array_max(F.array(*[F.col(f"n{i}") / totals.get(lang, 1) for i, lang in enumerate(languages)]))
    top = counts.groupBy("key").agg(*by_lang).orderBy(share.desc(), "key").limit(most).toPandas()
    n = top.drop(columns="key").to_numpy(np.float64)
    size = n.sum(axis=0) + 1
    # one floor for all languages: a word unseen in a small one must not look frequent there
    return dict(zip(top["key"], np.log(n / size + 0.1 / size.max(initial=1)).astype(np.float32)))


def hash_limit(wanted: int, rows: int) -> int:
    """The limit below which 64-bit hashes pick about ``wanted`` of ``rows`` rows."""
    return min((wanted << 64) // max(rows, 1), 1 << 64) - (1 << 63) - 1


def fit_language_model(labelled: DataFrame, train_docs: int = TRAIN_DOCS, max_words: int = MAX_WORDS,
                       max_grams: int = MAX_GRAMS) -> LanguageModel:
    """Fit on ``text`` and ``lang``; rows with a null in either are ignored.

    About ``train_docs`` rows are used, chosen by a hash of the text and, if there is one,
    of ``doc_id``, so that copies of one text are chosen one by one. The driver receives
    the model only: at most ``max_words`` words and ``max_grams`` n-grams.
    """
    rows = labelled.where("text is not null and lang is not null")
    key = F.xxhash64(*[c for c in ("doc_id", "text") if c in labelled.columns])
    picked = rows.where(key <= hash_limit(train_docs, rows.select("lang").count())).select("text", "lang")
    words = picked.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("key")).where("key <> ''") \
        .groupBy("lang", "key").agg(F.count("*").alias("n")).persist()
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    padded = F.concat(F.lit(" "), F.col("key"), F.lit(" "))
    grams = F.flatten(F.array(*[F.transform(
        F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i, n=n: F.substring(padded, i, F.lit(n)))
        if n <= 3 else F.when(F.length(padded) >= n, F.transform(
            F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i, n=n: F.substring(padded, i, F.lit(n))))
        .otherwise(F.array().cast("array<string>")) for n in GRAMS]))
    gram_counts = words.select("lang", F.explode(grams).alias("key")).where("key <> ' '") \
        .groupBy("lang", "key").agg(F.count("*").alias("n"))
    model = LanguageModel(languages, _log_frequencies(words, languages, max_words),
                          _log_frequencies(gram_counts, languages, max_grams))
    words.unpersist()
    return model


def identify_language(docs: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score"),
                      drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the language of ``text`` and its score (0 to 1) under ``names``,
    without the columns in ``drop``."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: [held.value.predict(t) for t in texts]

    return add_columns(docs, ["text"], f"{names[0]} string, {names[1]} double", start, drop)


def keep_identified(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """The documents in a recognisable language, with the columns they came with.

    The model is fitted on the documents' own ``lang`` labels. Documents without
    letters go, and so do those whose best language scores below ``min_score``.
    Without any labelled document nothing can be recognised, so all stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    found = identify_language(docs, model, ("__lang_pred", "__lang_score"))
    return found.where((F.col("__lang_pred") != UNKNOWN) & (F.col("__lang_score") >= min_score)) \
        .drop("__lang_pred", "__lang_score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of the fit."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2).alias("held_out"))
    model = fit_language_model(docs.where(~F.col("held_out")).select("doc_id", "text", "lang"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model, drop=("text",))
