"""Operators on texts, against plain single-machine versions and planted cases. All texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from pluvium.llm import language
from pluvium.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from pluvium.llm.language import identify_language, learn_profiles
from pluvium.llm.mixing import draw_mix, fill_targets, mix_sources
from pluvium.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pluvium.llm.quality import learn_quality, score_quality
from pluvium.llm.token_counts import WordCounter, count_tokens, frequent_words
from pluvium.llm.tokens import CachedTokenizer, tokenizer_path

ODD = ["", " ", "  a  b ", "x\t y\n\n z.", "▁a ▁", "<|endoftext|> hi", "don't I'LL 's.", "ΟΔΟΣ İ.", "日本 語", "\x00a", "a" * 300, "🎉\n\n 🎉", "A.\nB, c"]
DOCS = "doc_id long, text string, source string"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def words(n, seed, letters="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


def odd_docs(spark):
    """Nulls in every column, repeated rows and ids, empty and long texts."""
    rows = [(None, "a b c", "s"), (1, None, None), (1, "", "s"), (1, "", "s"), (2, words(30000, 1), None), (2, "a b c", "t")]
    return spark.createDataFrame(rows, DOCS)


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_equal_the_tokenizers_library(name):
    with open(tokenizer_path(name)) as f:
        cached = CachedTokenizer(f.read(), cached_chunks=50)
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices([*"ab1 .,'\n\té’s", "  ", "中", "́"], k=20)) for _ in range(2000)]
    for text, ids in zip(texts, cached.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == cached.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@needs_tokenizers
def test_token_counts_equal_the_model(spark):
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = spark.createDataFrame([("the cat saw the dog " * 50,), (None,), ("",), ("the rare",)], "text string")
    frequent = frequent_words(docs, model)
    assert frequent.keys() == {b" the", b" cat", b" saw", b" dog", b" rare"} and frequent_words(docs.limit(0), model) == {}
    counter = WordCounter(model, frequent, cached_words=3)
    assert list(counter.count(ODD)) == [len(ids) for ids in counter.processor.encode(ODD)]
    got = count_tokens(odd_docs(spark), tokenizer_path("piece_bpe_32k.model"), limit=100).collect()
    assert [(r["n_bytes"], r["n_tokens"]) for r in got if not r["text"]] == [(0, 0)] * 3
    assert [r["over_limit"] for r in got] == [r["n_tokens"] > 100 for r in got]


@pytest.mark.parametrize("hashed", [None, lambda text: text.substr(1, 1)], ids=["md5", "colliding"])
@pytest.mark.parametrize("largest", [False, True])
def test_exact_duplicates_compare_bytes(spark, hashed, largest):
    rows = [(i, t, "s") for i, t in enumerate(["aa", "ab", "aa", "", None, "aa", "b"])] + [(5, "aa", "s"), (None, "b", "s")]
    docs = spark.createDataFrame(rows, DOCS)
    options = {"keep_largest": largest} | ({"hashed": hashed} if hashed else {})
    got = exact_duplicates(docs, **options).collect()
    pick = max if largest else min
    for text in ("aa", "ab", "", "b"):
        group = [r for r in got if r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()]
        ids = [i for i, t, _ in rows if (t or "") == text]
        assert len(group) == len(ids) == group[0]["group_size"]
        assert {r["keep_id"] for r in group} == {pick(i for i in ids if i is not None)}
        assert [r["doc_id"] for r in group if r["kept"]] == [group[0]["keep_id"]]
    kept = sorted(r["doc_id"] for r in drop_exact_duplicates(docs, **options).collect())
    assert kept == sorted(r["doc_id"] for r in got if r["kept"])
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    langs = {"xx": "abcdef", "yy": "uvwxyz", "zz": "éèàçùf"}
    rows = [(words(60, (lang, i).__repr__(), letters).upper() if i % 2 else words(60, repr((lang, i)), letters), lang) for lang, letters in langs.items() for i in range(20)]
    profiles = learn_profiles(spark.createDataFrame(rows[::2] + [("abc", None)], "text string, lang string"), length=100)
    odd = [(None, "und"), ("", "und"), ("12 !?", "und")]
    got = identify_language(spark.createDataFrame(rows[1::2] + odd, "text string, lang string"), profiles).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in got)
    empty = learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("abc") == ("und", 0.0)


def test_quality_of_held_out_texts(spark):
    good = [(i, words(80, i)) for i in range(120)]
    bad = [(1000 + i, words(80, i).upper().replace(" ", "!! ")) for i in range(120)]
    docs = spark.createDataFrame(good + bad + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good[:80] + bad[:80]] + [(None, 1), (5, 0), (6, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert all(got[i]["predicted"] == 1 for i, _ in good[80:]) and all(got[i]["predicted"] == 0 for i, _ in bad[80:])
    assert 0 <= got[5000]["score"] <= 1 and got[None]["score"] == got[5000]["score"]
    one_class = learn_quality(docs, labels.where("quality = 1"))
    assert score_quality(docs, one_class).select("score").distinct().count() == 1


def test_targets_are_filled_by_weight_up_to_the_limit():
    assert fill_targets([10, 1000, 0], [5, 2, 1], 3) == pytest.approx([30, 980, 0])
    assert fill_targets([100, 100], [1, 1], 3) == pytest.approx([100, 100])


def test_mix_reaches_its_targets(spark):
    rows = [(i, words(10 + i % 50, i), f"s{i % 4}" if i % 4 else None) for i in range(400)] + [(1, None, "s1"), (None, "a b", "s1")]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    for source in {r["source"] for r in mixed}:
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=1)
        assert sum(r["size"] for r in own) == own[0]["source_size"]
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in mixed)
    drawn = draw_mix(spark.createDataFrame(rows, DOCS)).collect()
    assert sum(len(r["text"].split()) for r in drawn) == sum(r["taken"] for r in mixed)
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_longer_documents_are_likelier_to_be_drawn(spark):
    # Source b comes second and gets two sevenths of all words, less than it has.
    rows = [(i, words(5 if i % 2 else 50, i), "b") for i in range(2000)] + [(5000 + i, words(30, i), "a") for i in range(1000)]
    own = [r for r in mix_sources(spark.createDataFrame(rows, DOCS)).collect() if r["source"] == "b"]
    short, long = (sum(r["taken"] > 0 for r in own if r["size"] == n) for n in (5, 50))
    assert 2 * short < long < 1000 and sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=1)


@pytest.mark.parametrize("operator", [drop_exact_duplicates, drop_near_duplicates, draw_mix])
def test_columns_that_clash_with_internal_names_come_out_unchanged(spark, operator):
    names = "size target taken row was_null _id _hash _text _row _source _copy id text_hash others".split()
    own = {f"mine {name}" for name in names}
    docs = spark.createDataFrame([(i, words(30, i), "s", *(f"mine {name}" for name in names)) for i in range(6)], DOCS + "".join(f", {n} string" for n in names))
    got = operator(docs)
    assert got.columns == docs.columns
    assert [own] * 6 == [set(list(r)[3:]) for r in got.collect()]


def test_long_words_are_not_cut_apart(monkeypatch):
    text = "a " + "abcdefghijklmnopqrstuvwxyz" * 2 + " b"
    whole = language.ngrams(text)
    monkeypatch.setattr(language, "_SEGMENT", 5)
    assert all((a == b).all() for a, b in zip(whole, language.ngrams(text)))


def brute_force_groups(rows, size, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {(rows[i][0], len(s), rows[root[i]][0]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark):
    passage, rows = words(60, "shared"), []
    for i in range(12):
        rows.append((len(rows), words(40, i) + " " + passage))  # share a long passage, not near copies
    base = words(120, "base").split()
    for i in range(14):  # near copies with one to four changed words
        copy = list(base)
        for at in random.Random(i).sample(range(120), 1 + i % 4):
            copy[at] = f"new{i}x{at}"
        rows.append((len(rows), " ".join(copy).upper()))
    rows += [(100, "one two"), (101, "One  two"), (102, ""), (103, None), (104, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicate_groups(docs, size=3, percent=90).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == brute_force_groups(rows, 3, 90)
    assert len(got) == len(rows)
    kept = {r["doc_id"] for r in drop_near_duplicates(docs, size=3, percent=90).collect()}
    assert kept == {r["doc_id"] for r in got if r["doc_id"] == r["component_id"]}


def test_near_duplicates_take_odd_and_empty_tables(spark):
    assert near_duplicate_groups(odd_docs(spark)).count() == 6
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_large_groups_of_copies_join_like_small_ones(spark):
    rows = [(i, "one text") for i in range(1500)] + [(i, f"text {i // 2}") for i in range(1500, 3500)]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), keep_largest=True).collect()}
    assert len(got) == 3500 and all(got[i] == (1499, 1500, i == 1499) for i in range(1500))
    assert all(got[i] == (i | 1, 2, i % 2 == 1) for i in range(1500, 3500))
