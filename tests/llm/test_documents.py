"""Importance resampling, line removal and fill-in-the-middle against plain versions. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from pluvium.llm import fill_in_middle, line_dedup
from pluvium.llm.importance import Buckets, resample

DOCS = "doc_id long, text string, weight string, row int, place int"  # the last three clash with names used inside


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "own", 1, 2) for i, t in rows], DOCS)


def sample_texts(n, seed=0):
    draw, vocabulary = random.Random(seed), ["Rain", "gauge", "río", "x1", "日本", "the", "a", "of", "MM", "storm-drain"]
    return [" ".join(draw.choices(vocabulary, k=draw.randint(0, 60))) for _ in range(n)]


def plain_resample(docs, target, percent, min_words, max_words, buckets, seed):
    def features(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    S, T, rows = source.total(), wanted.total(), []
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((source[b] + 1) * (T + buckets))))
    for i, text in docs:
        n, found = features(text)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= min_words])
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): k for k, r in enumerate(order[: percent * len(order) // 100], start=1)}
    return Counter((*r[:4], ranks.get(id(r))) for r in rows)


@pytest.mark.parametrize("max_words, buckets", [(1, 10_000), (3, 50)])
def test_resampling_equals_a_plain_version(spark, max_words, buckets):
    docs = list(enumerate(sample_texts(900))) + [(None, "a " * 30), (None, None), (5, ""), (7, "Word " * 40), (7, "Word " * 40), (901, "long " * 300_000)]
    target = [*sample_texts(20, 1), None, ""]
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(frame(spark, docs).repartition(5), goal, 30, 20, max_words, buckets, 9).collect()
    assert Counter(map(tuple, got)) == plain_resample(docs, target, 30, 20, max_words, buckets, 9)


def test_resampling_takes_equal_scores_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr("pluvium.llm.importance._noise", lambda *_: __import__("pyspark").sql.functions.lit(0))
    docs = frame(spark, [(i, "same words here") for i in range(500)])
    got = {r["doc_id"]: r["rank"] for r in resample(docs, docs, 50, 1).collect()}
    assert got == {i: i + 1 if i < 250 else None for i in range(500)}
    assert resample(docs.limit(0), docs, 50, 1).count() == 0
    assert {r["weight"] for r in resample(docs, docs.limit(0), 50, 1).collect()} != {None}


def test_words_are_never_cut(monkeypatch):
    text = " ".join(sample_texts(30)).encode()
    whole = [b for _, found in Buckets(1000).of_text(text, 4) for b in found.tolist()]
    monkeypatch.setattr("pluvium.llm.importance._SEGMENT_BYTES", 7)
    assert Counter(whole) == Counter(b for _, found in Buckets(1000).of_text(text, 4) for b in found.tolist())


def plain_lines(docs, min_chars):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    rank = lambda i: (i is None, i or 0)
    first = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), rank(i)), rank(i))
    rows = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or first[key(x)] == rank(i)]
        rows.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(rows)


def shared_lines(n=300):
    draw = random.Random(4)
    pool = ["A line that all documents hold", "short", "éééééééééé", "ééééé", " padded line \t", "PADDED LINE", "", *(f"line number {i}" for i in range(60))]
    docs = [(i, "\n".join(draw.choices(pool, [40, *[3] * 6, *[1] * 60], k=draw.randint(0, 12)))) for i in range(n)]
    return docs + [(None, "line number 1\nline number 2"), (None, None), (3, "line number 1\nnobody else has this"), docs[8], docs[8], (n, "again and again\n" * 5000)]


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_repeated_lines_equal_a_plain_version(spark, partitions):
    docs, before = shared_lines(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that one line spans many ranges
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        got = line_dedup.drop_repeated_lines(frame(spark, docs)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter((r["row"]["doc_id"], r["n_lines"], r["n_dropped"], r["text"] or "") for r in got) == plain_lines(docs, 10)
    assert {(r["row"]["weight"], r["row"]["place"]) for r in got} == {("own", 2)}


def test_no_documents_have_no_lines(spark):
    assert line_dedup.drop_repeated_lines(frame(spark, []).limit(0)).count() == 0


def plain_middle(i, text, seed, percent, percent_spm):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return i, len(units), "plain", None, None, text
    if h[3] % 100 < percent_spm:
        return i, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return i, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("percent, spm", [(100, 50), (60, 0)])
def test_filling_in_the_middle_equals_a_plain_version_and_restores(spark, percent, spm):
    docs = shared_lines(120) + [(200, "a\nb <M> c\n"), (201, "<"), (202, "<\nP>\n<\n"), (203, "\n\n"), (204, "línea ñ\n" * 9000), (205, "é" * 30000)]
    arrangement = fill_in_middle.Arrangement(7, percent, spm)
    want = [plain_middle(i, t, 7, percent, spm) for i, t in docs]
    got = fill_in_middle.output_texts(frame(spark, docs), arrangement).collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert Counter(fill_in_middle.restored_text(r["text"], r["form"]) for r in got) == Counter(t or "" for _, t in docs)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = Counter(map(tuple, fill_in_middle.round_trip(frame(spark, docs), arrangement).collect()))
    assert digests == Counter((*w[:5], sha(w[5]), sha(t or "")) for w, (_, t) in zip(want, docs))
    assert fill_in_middle.round_trip(frame(spark, []).limit(0)).count() == 0
