"""The registered training-data jobs and the document pipeline over one small data folder. All texts are made up."""

import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from pluvium.llm import queries
from pluvium.llm.tokens import tokenizer_path
from tests.llm.test_documents import plain_lines, plain_middle, plain_resample

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"aa": "bdeglmno", "bb": "aikrstuv"}
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def prose(draw, lang, n):
    words = ["".join(draw.choices(LETTERS[lang], k=draw.randint(2, 6))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 9]) for i in range(0, n, 9))


def document_rows():
    """Prose in two invented languages, then copies, near copies, shared lines and odd rows."""
    draw, rows = random.Random(11), []
    for i in range(320):
        lang = draw.choice("ab") * 2
        rows.append((i, prose(draw, lang, draw.randint(5, 200)), lang, draw.choice(["s", "s", "s", "t", "ü", None])))
    long = prose(draw, "aa", 400)
    texts = [long, long, long.replace(long[:9], "ed ol men", 1), rows[0][1], None, None, "", " \n\t", "12 34 !", "a <M> b\nc", "one", "one"]
    texts += [prose(draw, "bb", 30) + "\nA line that many documents hold\n" + prose(draw, "bb", 30) for _ in range(40)]
    texts += [prose(draw, "aa", 40_000), "x" * 100_000]
    rows += [(1000 + 3 * i, text, None, "copies") for i, text in enumerate(texts)]
    return [(*r, len(r[1]) if r[1] is not None else None) for r in rows]


@pytest.fixture(scope="module")
def folder(spark):
    root, draw, rows = tempfile.mkdtemp(prefix="pluvium-test-"), random.Random(5), document_rows()
    vectors = [(i, [draw.gauss(i % 5, 1) for _ in range(6)]) for i in range(400)] + [(400, None), (450, [0.5, None, 0.5, 0.5, 0.5, 0.5]), (500, [float("nan")] * 6), (550, [0.1] * 6), (551, [0.1] * 6)]
    tables = {
        "documents": (rows, DOCS),
        "benchmark": ([(i, prose(draw, "bb", 20)) for i in range(9)] + [(9, None)], "item_id long, text string"),
        "labels": ([(r[0], int(r[2] == "aa"), 0) for r in rows if r[2]], "doc_id long, quality int, toxic int"),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def docs():
    return [r[:2] for r in document_rows()]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def digest(text):
    return sha256(text.encode()).hexdigest()


def groups(shingles, percent):
    """The smallest id each document is linked to, from all pairs."""
    root = {i: i for i in shingles}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in shingles if shingles[i])
    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            both = len(shingles[a] & shingles[b])
            if 100 * both >= percent * (len(shingles[a]) + len(shingles[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in shingles}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_languages_of_all_documents(spark, folder, docs):
    got, langs = queries.document_languages(spark, folder).collect(), {r[0]: r[2] for r in document_rows()}
    assert {(r["doc_id"], r["held_out"]) for r in got} == {(i, held_out(i)) for i, _ in docs} and len(got) == len(docs)
    assert {r["doc_id"] for r in got if r["lang_pred"] == "und"} == {i for i, t in docs if not any(map(str.isalpha, t or ""))}
    tested = [r for r in got if r["held_out"] and langs[r["doc_id"]]]
    assert len(tested) > 50 and all(r["lang_pred"] == langs[r["doc_id"]] for r in tested)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_quality_of_all_documents(spark, folder, docs):
    got, labels = queries.document_quality(spark, folder).collect(), {r[0]: r[2] for r in document_rows()}
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, _ in docs)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) and r["held_out"] == held_out(r["doc_id"]) for r in got)
    tested = [r["predicted"] == (labels[r["doc_id"]] == "aa") for r in got if r["held_out"] and labels[r["doc_id"]]]
    assert np.mean(tested) > 0.9


def test_exact_duplicates_keep_the_latest(spark, folder, docs):
    same = defaultdict(list)
    for i, text in docs:
        same[text or ""].append(i)
    want = {(i, max(same[t or ""]), len(same[t or ""]), i == max(same[t or ""]), digest(t or "")) for i, t in docs}
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert set(map(tuple, queries.exact_duplicate_documents(spark, folder).select(columns).collect())) == want


def test_near_duplicates_of_all_pairs(spark, folder, docs):
    sets = {i: shingles(t, 3) for i, t in docs}
    want = {(i, len(sets[i]), first) for i, first in groups(sets, 90).items()}
    got = queries.near_duplicate_documents(spark, folder).select("doc_id", "n_shingles", "component_id").collect()
    assert len(got) == len(docs) and set(map(tuple, got)) == want


def test_source_mix_meets_its_targets(spark, folder, docs):
    got = {r["doc_id"]: r for r in queries.source_mix(spark, folder).collect()}
    sources, sizes = {r[0]: r[3] for r in document_rows()}, {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs}
    assert {i: r["size"] for i, r in got.items()} == sizes
    totals, taken, longest, target = Counter(), Counter(), Counter(), {}
    for i, r in got.items():
        source = sources[i]
        totals[source] += sizes[i]
        taken[source] += r["taken"]
        longest[source] = max(longest[source], sizes[i])
        assert target.setdefault(source, r["target"]) == r["target"] and r["taken"] <= 3 * sizes[i]
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source, wanted in target.items():
        assert wanted <= 3 * totals[source] + 1e-6 and abs(taken[source] - wanted) <= longest[source]
    again = queries.source_mix(spark, folder).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {i: r["taken"] for i, r in got.items()}


def test_nearest_embeddings_of_usable_vectors(spark, folder):
    table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    usable = {r[0]: np.floor(256 * np.array(r[1], np.float64)).astype(int) for r in table if r[1] and all(x is not None and np.isfinite(x) for x in r[1])}
    want = set()
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)}
    got = queries.nearest_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_target_like_documents_equal_a_plain_version(spark, folder, docs):
    target = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = queries.target_like_documents(spark, folder).collect()
    assert Counter(map(tuple, got)) == plain_resample(docs, target, 10, 20, 1, 10_000, 2024)


def test_lines_and_middles_equal_plain_versions(spark, folder, docs):
    lines = queries.documents_without_repeated_lines(spark, folder).select("doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert set(map(tuple, lines.collect())) == {(*row[:3], digest(row[3])) for row in plain_lines(docs, 10)}
    middles = [plain_middle(i, t, 7, 100, 50) for i, t in docs]
    got = queries.fill_in_middle_round_trip(spark, folder).collect()
    assert set(map(tuple, got)) == {(*m[:5], digest(m[5]), digest(t or "")) for m, (_, t) in zip(middles, docs)}


@needs_tokenizers
def test_token_jobs_equal_the_tokenizers(spark, folder, docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    model = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    counted = queries.document_token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    sizes = {i: len(model.encode(t or "")) for i, t in docs}
    assert set(map(tuple, counted)) == {(i, len((t or "").encode()), sizes[i], sizes[i] > 4096) for i, t in docs}

    def encoded(name):
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in docs}

    start, want = 0, []
    for i, ids in sorted(encoded("byte_bpe_50k.json").items()):
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_file_round_trip(spark, folder).collect())) == want

    ids, pieces, sequences = encoded("word_bpe_49k.json"), defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes())
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts, total in [(p, len(ids[i])) for i, p in pieces.items()] + [(s, None) for s in sequences.values()]:
        ends = np.cumsum([0, *(n for _, n in sorted(parts))]).tolist()
        assert [at for at, _ in sorted(parts)] == ends[:-1] and (ends[-1] == total if total else ends[-1] <= 4096)
    assert pieces.keys() == ids.keys()


@needs_tokenizers
def test_pipeline_drops_copies_and_keeps_clean_documents(spark, folder, docs):
    table, text_of, sets = spark.read.parquet(f"{folder}/documents.parquet"), dict(docs), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        table = stage(spark, table, folder)
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r["doc_id"] for r in table.collect()}
    worded = {i: shingles(t, 5) for i, t in docs if any(map(str.isalpha, t or ""))}
    for i, first in groups(worded, 80).items():
        sets.setdefault(first, set()).add(i)
    assert all(len(kept & group) == 1 for group in sets.values()) and len(kept) == len(sets)
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= text_of.keys()
    assert packed.count() > 0


@needs_tokenizers
def test_pipeline_takes_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="pluvium-test-")
    spark.createDataFrame([], DOCS).write.parquet(f"{root}/documents.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
