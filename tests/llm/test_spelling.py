"""Spelling variants against all pairs of words, on rows made up for these tests."""

from __future__ import annotations

import random

import pytest

from barflow.llm import spelling


def differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def expected(counts: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and differ_by_one(w, v)] for w in counts}
    form = {w: best for w, vs in near.items() if vs and counts[best := min(vs, key=lambda v: (-counts[v], v))] >= ratio * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def found(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: tuple(r)[1:] for r in rows}


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    r, made = random.Random(5), {}
    for base in ("preference", "reference", "difference", "aaaaaaaa", "naïvement", "abababab"):
        for size in (1, 1, 12, 200):
            word = base
            for _ in range(r.randint(0, 3)):
                at = r.randrange(len(word) + 1)
                word = word[:at] + r.choice(["", r.choice("aeinrstÿ×")]) + word[at + r.randint(0, 1):]
            made[word] = size * r.randint(2, 4)
            for at in range(0, len(word), 2):
                made.setdefault(word[:at] + word[at + 1:], r.randint(2, 30))
                made.setdefault(word[:at] + r.choice("aeé") + word[at:], r.randint(2, 30))
    made |= {"exampling": 3, "examplings": 40, "examplingso": 500}  # a form of a form
    return {w: n for w, n in made.items() if len(w) >= 7}


@pytest.mark.parametrize("share", [30, 1, 10**6])
def test_forms_equal_a_search_of_all_pairs(spark, counts, monkeypatch, share):
    monkeypatch.setattr(spelling, "SHARE", share)  # grams of mixed lengths, all short, all long
    texts = [(" ".join([w] * n),) for w, n in counts.items()] + [("short words, once: exceptional",), (None,), ("",), ("12 %",)]
    got = found(spelling.group_spellings(spark.createDataFrame(texts, "text string")))
    want = expected(counts)
    assert got == want and sum(v[0] is not None for v in want.values()) > 20
    assert got["exampling"][:2] == ("examplings", "examplingso")


def test_words_one_edit_apart_share_a_combination_of_grams():
    r = random.Random(2)
    for _ in range(3000):
        word = "".join(r.choices("abc", k=r.randint(1, 9)))
        frequent = {"".join(r.choices("abc", k=r.randint(1, 3))) for _ in range(r.randint(0, 30))}
        backward, at = {g[::-1] for g in frequent}, r.randrange(len(word))
        keys = spelling.merged_lists(word, frequent, backward)
        assert keys & spelling.merged_lists(word[:at] + "d" + word[at + 1:], frequent, backward)
        assert keys & spelling.merged_lists(word[:at] + "a" + word[at:], frequent, backward)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = [("Überall ÜBERALL überall Example-example EXAMPLE's",), ("exampleĀexample ex4ample",), (None,)] * 2
    got = {r["word"]: r["n"] for r in spelling.count_words(spark.createDataFrame(texts, "text string"), 7, 2).collect()}
    assert got == {"Überall": 4, "überall": 2, "example": 10}  # only A-Z are lower-cased


def test_empty_table_and_small_ratio(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.group_spellings(docs).count() == 0
    with pytest.raises(ValueError):
        spelling.group_spellings(docs, least_ratio=1)
