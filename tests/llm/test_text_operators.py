"""Text operators against brute force, on rows made up for these tests."""

from __future__ import annotations

import os
import random
import tempfile
import uuid
import zlib
from bisect import bisect_left, insort
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.llm import (chat, decontamination, id_filter, language, near_duplicates, packing, quality,
                         repeated_bytes, repeated_passages, suffix_runs, token_store, tokens, urls)
from barflow.session import new_run_path

DOCS = "doc_id bigint, text string, score string, start string"


def sentence(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abdeiknorstu") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared, long = sentence(1, 60), sentence(2, 400)
    words = long.split()
    near = " ".join(words[:200] + ["changed"] + words[201:])
    return {0: None, 1: "", 2: " \n\t ", 3: "zz", 4: "zz", 5: long, 6: long, 7: near, 8: f"{sentence(3, 50)} {shared} end",
            9: f"{shared}\n{sentence(4, 30)}", 10: "x " * 120, 11: "É" * 80, 12: sentence(5, 3000), 13: "a  b\0c \n d"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "7", None) for k, v in texts.items()], DOCS)


def rows(df, key="doc_id") -> dict:
    return {r[key]: r for r in df.collect()}


def test_bytes_that_an_earlier_document_has_are_removed(docs, texts):
    found, seen = rows(repeated_bytes.remove_repeated_bytes(docs)), set()
    for doc, text in texts.items():
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + 50)}
        seen |= set(strings)
        assert found[doc]["kept"] == bytes(b for i, b in enumerate(data) if i not in gone)
        assert (found[doc]["n_bytes"], found[doc]["n_removed"]) == (len(data), len(gone))
        assert found[doc]["score"] == "7"


@pytest.mark.parametrize("anchors", [10**6, 50])
def test_strings_around_a_common_passage_are_dealt_to_several_tasks(spark, monkeypatch, anchors):
    merge, shared, folder = repeated_bytes._merge_bucket, sentence(50, 20), tempfile.mkdtemp()

    def watched(rows):
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as f:
            f.write(str(sum(map(len, rows["common"]))))
        return merge(rows)

    for name, value in {"MERGED_STRINGS": 500, "COMMON_ANCHORS": anchors, "SAMPLE": 1.0, "_merge_bucket": watched}.items():
        monkeypatch.setattr(repeated_bytes, name, value)
    made = [f"{sentence(100 + i, 12)}{shared}{sentence(1000 + i // 2, 3)}{sentence(2000 + i, 12)}" for i in range(300)]
    found, seen = rows(repeated_bytes.remove_repeated_bytes(
        spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string"))), set()
    for doc, text in enumerate(made):
        strings = [text[i:i + 50] for i in range(len(text) - 49)]
        gone = {j for i, x in enumerate(strings) if x in seen for j in range(i, i + 50)}
        seen |= set(strings)
        assert found[doc]["kept"].decode() == "".join(c for i, c in enumerate(text) if i not in gone)
    assert max(int(open(f"{folder}/{name}").read()) for name in os.listdir(folder)) < 1000


def test_rows_without_an_id_stay_whole(spark):
    text = sentence(40, 30)
    made = spark.createDataFrame([(1, text), (2, text), (None, text)], "doc_id bigint, text string")
    found = rows(repeated_bytes.remove_repeated_bytes(made))
    assert {k: r["kept"].decode() for k, r in found.items()} == {1: text, 2: "", None: text}


def test_surroundings_are_equal_only_if_all_of_their_hash_is():
    x = np.zeros(2, repeated_bytes._ANCHOR)  # the sides agree, the whole in the upper half of its hash
    x["around"], x["n"], x["back"] = [(7 << 32) + 1, (7 << 32) + 2], 30, 20
    row = {name: [x[name].tobytes()] for name in x.dtype.names}
    found = repeated_bytes._settle(pd.DataFrame(row | {"bucket": [0], "docs": [np.arange(2).tobytes()]}), 1)
    assert len(found) == 2 and found["open"].all()


def test_passages_that_occur_elsewhere_are_removed(docs, texts):
    found = rows(repeated_passages.remove_repeated(docs))
    words = {k: (t or "").split() for k, t in texts.items()}
    places: dict[tuple, int] = {}
    for w in words.values():
        for i in range(len(w) - 34):
            places[tuple(w[i:i + 35])] = places.get(tuple(w[i:i + 35]), 0) + 1
    for doc, w in words.items():
        gone = {j for i in range(len(w) - 34) if places[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert found[doc]["kept_text"] == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert found[10]["n_removed"] == 120  # its windows repeat within the document
    kept = repeated_passages.drop_repeated_passages(docs)
    assert kept.columns == docs.columns and {0, 1, 3, 12} <= set(rows(kept))


def test_surroundings_of_a_common_passage_are_dealt_to_several_shards(spark, monkeypatch):
    search, shared, folder = repeated_passages._shared_windows, sentence(30, 40), tempfile.mkdtemp()

    def watched(sequences, window):
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as f:
            f.write(str(len(sequences)))
        return search(sequences, window)

    monkeypatch.setattr(repeated_passages, "SHARD_ROWS", 20)
    monkeypatch.setattr(repeated_passages, "_shared_windows", watched)
    # the passage with other words around it; three words after it are the same in two documents
    made = [" ".join([*(f"b{i}.{k}" for k in range(40)), shared, *(f"c{i // 2}.{k}" for k in range(3)),
                      *(f"d{i}.{k}" for k in range(40))]) for i in range(400)]
    found = rows(repeated_passages.remove_repeated(spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")))
    assert all(found[i]["kept_text"].split() == (w := t.split())[:40] + w[83:] for i, t in enumerate(made))
    assert max(int(open(f"{folder}/{name}").read()) for name in os.listdir(folder)) < 200


def test_merged_runs_are_sorted_and_know_common_prefixes():
    for seed in range(60):
        r = random.Random(seed)
        runs = [sorted({bytes(r.choices(b"ab\0", k=6)) for _ in range(r.randint(0, 12))}) for _ in range(r.randint(1, 7))]
        coded = [suffix_runs.front_code(np.frombuffer(b"".join(x), np.uint8).reshape(-1, 6)) for x in runs]
        merged = list(suffix_runs.merge_runs([suffix_runs.decode(*c, 6) for c in coded]))
        assert [m[2] for m in merged] == sorted(s for x in runs for s in x)
        for before, (_, shared, now) in zip(merged, merged[1:]):
            assert shared == len(os.path.commonprefix([before[2], now]))


def test_near_duplicates_form_components(docs):
    found = {k: r["component_id"] for k, r in rows(near_duplicates.near_duplicates(docs)).items()}
    assert found == {k: {4: 3, 6: 5, 7: 5}.get(k, k) for k in found}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and set(rows(kept)) == set(found) - {4, 6, 7}


def test_rows_that_came_twice_stay_once(spark):
    one, two, three = (sentence(seed, 90) for seed in (20, 21, 22))
    # made-up deliveries: 1 came twice, 4 with two texts of which one is a copy, 5 twice without words
    made = [(1, one), (1, one), (2, two), (3, two), (4, two), (4, three), (5, ""), (5, ""), (None, one), (None, one)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(made, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.where("doc_id is not null").collect())) == [(1, one), (2, two), (4, three), (5, "")]
    assert kept.where("doc_id is null").count() == 2
    left = rows(repeated_passages.drop_repeated_passages(kept.where("doc_id is not null")))
    assert {k: r["text"] for k, r in left.items()} == {1: one, 2: two, 4: three, 5: ""}


def test_no_wanted_id_is_filtered_out(spark):
    df = spark.createDataFrame([(i, i) for i in range(500)] + [(None, -1)], "doc_id int, `odd.name` int")
    ids = spark.range(0, 500, 50)
    marked = id_filter.mark_possible(df, "doc_id", ids, "possible")
    found = {r["doc_id"] for r in marked.where("possible").collect()}
    assert marked.columns == [*df.columns, "possible"] and marked.count() == 501
    assert set(range(0, 500, 50)) <= found and len(found) < 50
    assert id_filter.mark_possible(df, "doc_id", ids.where("false"), "possible").where("possible").count() == 0


def test_links_are_found_beyond_the_first_of_a_group(spark):
    words = sentence(9, 300).split()
    made = [" ".join(words[:i * 9] + words[i * 9 + 9:]) for i in range(12)]  # neighbours differ little, ends much
    made = [" ".join(words[i * 10:i * 10 + 200]) for i in range(11)] + made
    df = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    sets = [set(near_duplicates.shingles(t, 5).tolist()) for t in made]
    parent = list(range(len(made)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in range(len(made)):
        for b in range(a):
            if len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert {k: r["component_id"] for k, r in rows(near_duplicates.near_duplicates(df)).items()} == \
        {k: root(k) for k in range(len(made))}


def test_benchmark_windows_are_found(spark, docs, texts):
    passage = " ".join(texts[12].split()[100:125]).upper()
    items = spark.createDataFrame([(1, passage), (2, "ZZ"), (3, None), (4, "never seen here")], "item_id bigint, text string")
    for limit in (1 << 20, 40):  # in one set, and in several
        found = rows(decontamination.mark_contamination(docs, items, set_bytes=limit))
        assert (found[12]["hit_spans"], found[12]["hit_items"]) == ([[100, 125]], ["1"])
        assert found[3]["hit_items"] == ["2"] and found[0]["n_words"] == 0 and not found[5]["hit_spans"]
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and set(rows(clean)) == set(texts) - {3, 4, 12}
    assert decontamination.drop_contaminated(docs, items.where("false")).count() == len(texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_stored_tokens_are_those_of_the_tokenizer(spark, docs, texts, name):
    from tokenizers import Tokenizer

    path, file = new_run_path(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], name)
    token_store.write_token_store(docs, file, path)
    found, start, plain = rows(token_store.read_token_store(spark, path)), 0, Tokenizer.from_file(file)
    for doc, text in texts.items():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert np.frombuffer(found[doc]["ids"], "<u4").tolist() == ids and found[doc]["start"] == start
        start += len(ids)


def test_packed_blocks_round_trip():
    for n in (0, 1, 127, 128, 129, 1000):
        ids = np.random.default_rng(n).integers(0, 50_000, n).astype(np.uint32)
        ids[3:5] = 2**32 - 1
        data = token_store.pack(ids)
        assert (token_store.unpack(data) == ids).all()
        assert (token_store.unpack(data, n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_every_piece_is_packed_once_without_gaps():
    for seed in range(40):
        r = random.Random(seed)
        size = r.choice([10, 50, 100])
        counts = {r.randint(1, size): r.randint(1, 9) for _ in range(r.randint(1, 12))}
        plan, held = packing.plan_packing(counts, size), {}
        for length, _, count, sequence, offset in plan.runs:
            for i in range(count):
                held.setdefault(sequence + i, []).append((offset, length))
        assert sum(len(h) for h in held.values()) == sum(counts.values())
        for pieces in held.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= size


def test_pieces_go_to_the_fullest_sequence():
    def best_fit(counts: dict[int, int], size: int) -> int:
        rooms: list[int] = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                at = bisect_left(rooms, length)
                insort(rooms, (rooms.pop(at) if at < len(rooms) else size) - length)
        return len(rooms)

    assert packing.plan_packing({2100: 2000, 900: 2000, 700: 2000, 590: 1000}, 4096).sequences == 2000
    for seed in range(200):
        r = random.Random(seed)
        counts = {r.randint(1, 100): r.randint(1, 60) for _ in range(r.randint(1, 15))}
        plan = packing.Plan(counts)
        packing._place_best_fit(plan, 100)
        assert plan.sequences == best_fit(counts, 100) and not plan.left


def test_fixed_sets_leave_the_best_packing_possible():
    @cache
    def fewest(pieces: tuple[int, ...], size: int) -> int:
        if not pieces:
            return 0
        rest, found = pieces[1:], len(pieces)
        for k in range(len(rest) + 1):
            for beside in set(combinations(rest, k)):
                if pieces[0] + sum(beside) <= size:
                    left = list(rest)
                    for piece in beside:
                        left.remove(piece)
                    found = min(found, 1 + fewest(tuple(left), size))
        return found

    plan = packing.Plan({80: 5, 70: 4, 30: 4, 5: 2})
    packing._fix_dominating(plan, 100)
    assert not {70, 30} & set(plan.left)  # though 80 has no sure partner
    for seed in range(400):
        r = random.Random(seed)
        pieces = tuple(sorted((r.randint(3, 30) for _ in range(r.randint(1, 8))), reverse=True))
        plan = packing.Plan(Counter(pieces))
        packing._fix_dominating(plan, 30)
        left = tuple(sorted(Counter(plan.left).elements(), reverse=True))
        assert plan.sequences + fewest(left, 30) == fewest(pieces, 30)


def test_tokenizer_remembers_words_that_come_again_within_its_bound():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    small, usual = tokens.WordTokenizer(file, cache_pieces=50), tokens.WordTokenizer(file)
    texts = [f"so the rare{i} word{i // 2} is the one" for i in range(400)]
    assert small.encode(texts) == usual.encode(texts) == [usual._ids(t) for t in texts]
    assert "the" in usual.pieces and "word7" in usual.pieces and sum(f"rare{i}" in usual.pieces for i in range(400)) < 5
    assert len(small.pieces) + len(small.words) < 60


def test_packed_documents_keep_all_tokens(docs, texts):
    found = packing.pack_documents(docs).toPandas()
    assert set(found.doc_id) == set(texts)
    for _, group in found.groupby("sequence_id"):
        group = group.sort_values("offset")
        assert (group.offset.to_numpy() == np.cumsum(group.length) - group.length).all() and group.length.sum() <= 4096


def test_languages_are_told_apart(spark):
    sample = {"x": "the cat and the dog are in the house", "y": "el gato y los perros en la casa grande"}
    labelled = spark.createDataFrame([(t, lang) for lang, t in sample.items() for _ in range(5)] + [(None, "x"), ("a", None)],
                                     "text string, lang string")
    model = language.fit_language_model(labelled)
    assert model.predict("the dogs")[0] == "x" and model.predict("LOS GATOS")[0] == "y"
    assert model.predict("123 !")[0] == model.predict(None)[0] == language.UNKNOWN
    assert language.fit_language_model(labelled.where("false")).predict("the") == (language.UNKNOWN, 0.0)
    kept = language.keep_identified(labelled.withColumn("score", F.lit("mine")))
    assert kept.columns == ["text", "lang", "score"] and kept.where("text is null").count() == 0


def test_only_letters_make_words():
    assert language.words_of("½ ² Ⅷ 12 _") == set() and language.words_of("x²y Été_1") == {"x", "y", "été"}


def test_sample_of_very_many_rows_and_of_copies(spark):
    assert -(1 << 63) < language.hash_limit(20_000, 10**11) < -(1 << 63) + (1 << 42)
    assert language.hash_limit(20_000, 5) == (1 << 63) - 1
    copies = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"), F.lit("x").alias("lang"))
    picked = copies.where(F.xxhash64("doc_id", "text") <= language.hash_limit(400, 4000)).count()
    assert 300 < picked < 500
    assert language.fit_language_model(copies, train_docs=400).predict("text")[0] == "x"


def test_rare_languages_keep_their_words(spark):
    rows = [(sentence(i, 60), "common") for i in range(60)] + [("zwölf zwerge", "rare")]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), max_words=20, max_grams=60)
    assert model.predict("zwerge")[0] == "rare" and "zwölf" in model.words


def test_longest_url_rule_wins(spark):
    made = ["https://WWW.Example.com/en/1?x", "http://m.example.com/en/1", "http://a.com/", "http://a.com", "x.com/", None,
            "http://b.net/fr/2#a", "http://notexample.com/en/"]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(made)], "page_id int, url string, host string")
    found = rows(urls.judge_urls(df, urls.CRAWL_RULES), "page_id")
    assert [found[i]["rule"] for i in range(len(made))] == \
        ["www.example.com/en/", "example.com/en/", "com/", None, None, None, "net/fr/", "com/"]
    assert [found[i]["verdict"] for i in (0, 1, 3, 6)] == ["allow", "block", "allow", "block"]
    assert (found[0]["host"], found[0]["path"], found[5]["host"]) == ("www.example.com", "/en/1", "")


def test_chat_layouts_become_the_same_turns(spark):
    # made-up chat records, one of each layout
    records = ['{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "a<|im_end|>\\n"}]}',
               '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "a<|im_end|>\\n"}]}',
               '{"instruction": "hi", "input": "", "output": "a<|im_end|>\\n"}', '{"prompt": "hi", "response": "a<|im_end|>\\n"}',
               '{"other": 1}', "broken", None]
    df = spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "conv_id bigint, turn bigint, record string")
    formatted = chat.format_turns(chat.canonical_turns(df))
    assert all(r["formatted"].count("<|im_end|>") == 1 for r in formatted.collect())
    found = rows(chat.conversation_digests(formatted), "conv_id")
    assert set(found) == {0, 1, 2, 3} and len({r["turns_sha256"] for r in found.values()}) == 1
    assert found[0]["n_turns"] == 2 and found[0]["loss_chars"] == len("a<|im_end|>\n")


def test_rules_are_learned_and_ordered(spark):
    clean = [(i, sentence(i, 60)) for i in range(120)]
    noisy = [(i, " ".join(w + "###" for w in sentence(i, 60).split())) for i in range(120, 200)]
    odd = [(900, None), (901, ""), (902, "w " * 40)]
    df = spark.createDataFrame(clean + noisy + odd, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(200)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    found = rows(quality.judge_quality(df, labels))
    assert all(found[i]["kept"] == (i < 120) for i in range(200))
    assert found[900]["base_failed"] and found[901]["n_words"] == 0 and found[902]["n_repeat_words"] == 40
    unlabelled = rows(quality.judge_quality(df, labels.where("false")))
    assert unlabelled[150]["kept"]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert repeated_passages.remove_repeated(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    path = new_run_path(spark, "tokens")
    token_store.write_token_store(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    assert token_store.read_token_store(spark, path).count() == 0


def test_pieces_know_their_ids(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    empty = docs.where("text is null")
    assert rows(packing.token_pieces(empty, file))[0]["ids_crc32"] == zlib.crc32((1).to_bytes(4, "little"))
