"""Packing, token files, vector search and preference pairs on made-up rows."""

import random
import struct

import numpy as np
import pytest

from pluvium.llm.packing import Packer, pack
from pluvium.llm.preferences import format_preferences
from pluvium.llm.token_files import read_token_files, write_token_files
from pluvium.llm.vector_search import exact_top_k


def ids_of(numbers):
    return struct.pack(f"<{len(numbers)}I", *numbers)


@pytest.mark.parametrize("segments, loss", [(256, 64), (3, 64), (256, 20)])
def test_packing_keeps_every_token_within_all_limits(spark, segments, loss):
    draw, rows = random.Random(1), []
    for i in range(300):
        n = draw.choice([1, 3, 10, 40, 200])
        rows.append((i, ids_of(range(n)), draw.randint(0, n)))
    rows += [(None, ids_of([7, 8]), None), (900, None, 0), (901, b"", 0)]
    examples = spark.createDataFrame(rows, "name long, ids binary, prompt int").repartition(3)
    pieces = pack(examples, "name", prompt="prompt", max_tokens=64, max_segments=segments, max_loss_tokens=loss).collect()
    found, sequences, prompts = {}, {}, {r[0]: r[2] or 0 for r in rows}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        found.setdefault(p["name"], []).append((p["start"], bytes(p["ids"])))
        size = len(p["ids"]) // 4
        tokens, count, lossy = sequences.get(p["sequence_id"], (0, 0, 0))
        assert p["offset"] == tokens
        lossy += max(0, p["start"] + size - max(p["start"], prompts[p["name"]]))
        sequences[p["sequence_id"]] = tokens + size, count + 1, lossy
    assert all(t <= 64 and c <= segments and x <= loss for t, c, x in sequences.values())
    assert {k: b"".join(ids for _, ids in sorted(v)) for k, v in found.items()} == {k: ids for k, ids, _ in rows if ids}


def test_many_short_examples_leave_next_to_no_padding():
    draw, packer, pieces = random.Random(2), Packer(4096, 4096, 4096), []
    sizes = [draw.randint(2, 15) for _ in range(60_000)]
    for i, size in enumerate(sizes):
        pieces += packer.add(i, size, 0)
        assert len(packer.kinds) <= 4096
    pieces += packer.finish()
    padded = {sequence: length for *_, sequence, _, length in pieces}
    assert sum(p[2] for p in pieces) == sum(sizes)
    assert sum(padded.values()) <= 1.01 * sum(sizes)


def test_token_files_round_trip_and_single_documents(spark, scratch):
    rows = [(i, "x" * (i % 7)) for i in range(50)] + [(None, "abc"), (3, "again"), (60, None)]
    encode = lambda texts: (ids_of([*map(ord, t or ""), 2]) for t in texts)
    manifest = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), encode, scratch)
    back = sorted(read_token_files(manifest).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in back]
    assert ids == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r["start"] for r in back] == np.cumsum([0, *(len(r["ids"]) // 4 for r in back)])[:-1].tolist()
    assert sorted(bytes(r["ids"]) for r in back) == sorted(encode(t for _, t in rows))
    assert {(r["doc_id"], r["start"]) for r in read_token_files(manifest, [60, 5]).collect()} == {(r["doc_id"], r["start"]) for r in back if r["doc_id"] in (5, 60)}
    path = manifest.first()["path"]
    with open(path, "r+b") as f:  # damaged on purpose
        f.seek(12)
        f.write(b"\xff\xff")
    with pytest.raises(Exception, match="damaged|decompress|zstd"):
        read_token_files(manifest).collect()


def test_no_documents_no_files(spark, scratch):
    manifest = write_token_files(spark.createDataFrame([], "doc_id long, text string"), lambda t: t, scratch)
    assert manifest.count() == read_token_files(manifest).count() == 0


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    x = (draw.normal(size=(600, 8)) * draw.choice([10, 200], size=(600, 1))).astype(int)
    x[100:200] = x[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows + [(None, [1]), (700, None)], "id long, vector array<long>")
    got = exact_top_k(table, table.where("id % 20 = 0"), k=5).collect()
    want = set()
    for q in range(0, 600, 20):
        order = sorted((i for i in range(600) if i != q), key=lambda i: (-int(x[q] @ x[i]), i))[:5]
        want |= {(q, rank, i, int(x[q] @ x[i])) for rank, i in enumerate(order, start=1)}
    assert {tuple(r) for r in got} == want
    few = table.where("id < 3")
    assert exact_top_k(few, few, k=5).count() == 6
    assert exact_top_k(table.limit(0), table.limit(0), k=5).count() == 0


def test_preferences_share_their_prompt_once(spark):
    turns = [("system", "be kind"), ("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "yes")]
    rows = [(1, side, i, role, text) for side in (True, False) for i, (role, text) in enumerate(turns)]
    rows[-1] = (1, False, 4, "assistant", "no way")
    rows += rows[:1] + [(2, True, 0, "user", "alone"), (3, True, 0, "user", "same"), (3, False, 0, "user", "same"), (None, True, 0, "user", "x")]
    got = {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(rows, "pair_id long, chosen boolean, turn int, role string, text string")).collect()}
    one = got[1]
    assert one["prompt_turns"] == 4 and one["prompt"].startswith("<|system|>\nbe kind\n<|user|>\nhi\n") and one["prompt"].endswith("<|user|>\n\n")
    for side, said in (("chosen", "yes\n"), ("rejected", "no way\n")):
        assert one[side] == f"<|assistant|>\n{said}"
        assert [one[side][s["start"] : s["end"]] for s in one[f"{side}_mask"]] == [said]
    assert (got[2]["prompt"], got[2]["chosen"], got[2]["rejected"], got[2]["chosen_mask"]) == ("", "<|user|>\nalone\n", "", [])
    assert (got[3]["prompt_turns"], got[3]["chosen"], got[3]["rejected"]) == (1, "", "") and set(got) == {1, 2, 3}
