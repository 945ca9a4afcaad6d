"""Near duplicates: an exact Jaccard self-join on word shingles, and the groups it links.

Texts with the same shingles are one set from the start. If two sets are
similar enough, then under any fixed order of all shingles they share one of
their first few (the prefix). The join uses several orders at once, all of which put common shingles last,
so that passages that many documents repeat bring nobody together:

* Sets meet only on a shared prefix shingle of the first order, and only if it
  comes early enough in both to be the first that two similar sets share.
* Pairs that met must also share a prefix shingle under each further order.
  Full sets are built, and compared, only for what passes all these filters.

Sets that share a prefix shingle are first compared with a few of them, the
pivots, which differ from shingle to shingle. That links nearly all of a
large group in as many steps as it has members. Pairs that still lie in
different components are compared in two parts: a fixed share of them links
most of what is left, and of the others only those still apart are compared.
So no link between components is missed and no group is expanded into all
its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvium.llm.chunks import small_parts
from pluvium.llm.components import components
from pluvium.llm.shingles import mix64, shingle_sets
from pluvium.runtime import fresh_dir, write_and_read

_COUNTERS = 1 << 20  # size of the frequency sketch, whatever the input
_BLOCK = 1 << 12
_EXTRA_ORDERS = (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)  # seeds of the orders after the first
_EXTRA_NAMES = [f"prefix{i + 2}" for i in range(len(_EXTRA_ORDERS))]
_BROADCAST_ROWS = 1_000_000  # rows of six numbers sent to all tasks at once (56 MB); beyond, the join shuffles the texts
_COMPARED = 500  # sets compared with one other set in the same task
_PIVOTS = 6  # sets per shingle that all its holders are compared with at first
_SHARE = 8  # one in so many pairs between components is compared before the others
_SALTS = 32  # parts that the holders of a common shingle are dealt out to


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (mix64(shingles) >> np.uint64(44)).astype(np.int64)


def count_sketch(docs: DataFrame, size: int) -> np.ndarray:
    """How many texts hold a shingle of each slot: a fixed number of counters over all texts.

    Every task counts its own rows; blocks of counters are then added up apart
    from each other, and only the sums (4 MB) reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, waiting, held = np.zeros(_COUNTERS, dtype=np.int64), [], 0
        for b in batches:
            for shingles in (s for (part,) in small_parts([b]) for s in shingle_sets(part, size)):
                waiting.append(_slots(shingles))
                held += len(shingles)
                if held >= _COUNTERS:
                    totals += np.bincount(np.concatenate(waiting), minlength=_COUNTERS)
                    waiting, held = [], 0
        if waiting:
            totals += np.bincount(np.concatenate(waiting), minlength=_COUNTERS)
        blocks = totals.reshape(-1, _BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([blocks[i].astype("<i8").tobytes() for i in used], pa.binary())], ["block", "counts"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for block, counts in zip(*(c.to_pylist() for c in b.columns)):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, dtype="<i8")
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([s.astype("<i8").tobytes() for s in sums.values()], pa.binary())],
            ["block", "counts"],
        )

    fields = "block long, counts binary"
    parts = docs.select("text").mapInArrow(count, fields).repartition("block").mapInArrow(add, fields)
    sketch = np.zeros((_COUNTERS // _BLOCK, _BLOCK), dtype=np.int64)
    for row in parts.collect():
        sketch[row["block"]] = np.frombuffer(row["counts"], dtype="<i8")
    return sketch.reshape(-1)


def commonness(counts: np.ndarray, usual: float) -> np.ndarray:
    """A small class per count: 0 for what chance fills, more by doublings above it."""
    excess = counts - usual - 4 * np.sqrt(usual) - 1
    return np.ceil(np.log2(np.maximum(excess, 0) + 1)).astype(np.uint8)


def prefix_length(n: int, percent: int) -> int:
    """How many leading shingles of a set of ``n`` must hold one that any similar set has too."""
    return n - -(-percent * n // 100) + 1 if n else 0


def outline(shingles: np.ndarray, sketch: np.ndarray, usual: float, percent: int) -> tuple:
    """A set's name and size, its prefix in rare and common shingles, and its prefixes under the further orders.

    The first order goes by count, so its rare shingles come before its common ones.

    The latter only serve to rule pairs out, so 16 bits of each shingle do.
    """
    length = prefix_length(len(shingles), percent)
    counts = sketch[_slots(shingles)]
    common = commonness(counts, usual)
    first = np.lexsort((shingles, counts))[:length]
    further = [np.lexsort((mix64(shingles * np.uint64(seed)), common))[:length] for seed in _EXTRA_ORDERS]
    rare = common[first] == 0
    own = shingles.view(np.int64)
    return (_signature(shingles), len(shingles), own[first[rare]], own[first[~rare]], *(own[p].astype(np.int16) for p in further))


def _signature(shingles: np.ndarray) -> bytes:
    """A 128-bit name for a set of shingles."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _batch(names: list[str], rows: Iterable[tuple]) -> pa.RecordBatch:
    """Rows of values and numpy arrays as one Arrow batch."""
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)


def _may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether a shared shingle can be the first that two similar sets share.

    ``a`` and ``b`` hold n, the set's size, and at, the shingle's place in it.
    All that comes before the first shared shingle is missing from the other
    set, so at most n less the needed overlap may come before it.
    """
    overlap = F.ceil(F.lit(percent) * (a["n"] + b["n"]) / (100 + percent))
    return (a["at"] <= a["n"] - overlap) & (b["at"] <= b["n"] - overlap)


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _first_document() -> Column:
    """Orders documents of the same set or group; the least is the one that stays."""
    return F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")


def _distinct_sets(outlines: DataFrame) -> DataFrame:
    """One row per set: a number for it, its outline and, as ``first``, the document that stands for it.

    Documents with the same set thus cost one posting, and never fill the places of pivots.
    """
    outline_of = [F.first(c).alias(c) for c in ("n", "rare", "common", *_EXTRA_NAMES)]
    sets = outlines.groupBy("signature").agg(F.min(_first_document()).alias("first"), *outline_of)
    return sets.withColumn("set", F.monotonically_increasing_id())


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Every set that shares a prefix shingle of the first order with another: shingle, set, n, at, pivots and repeated.

    n is the set's size, at the shingle's place in it, and ``pivots`` the few
    sets to compare it with at first. The holders of a common shingle are dealt
    out to several parts with pivots of their own; the first of these then meet
    each other's, in rows marked as repeated.
    """
    rare = sets.select("set", "n", F.lit(0).alias("before"), F.posexplode("rare").alias("at", "shingle"), F.lit(-1).alias("part"))
    part = F.pmod(F.xxhash64("set"), F.lit(_SALTS)).cast("int").alias("part")
    common = sets.select("set", "n", F.size("rare").alias("before"), F.posexplode("common").alias("at", "shingle"), part)
    posted = rare.unionByName(common).select("shingle", "part", "set", "n", (F.col("at") + F.col("before")).alias("at"))
    met = _with_pivots(posted, ["shingle", "part"])
    alone = F.col("last") & (F.col("set") == F.col("pivots")[0]["set"])
    leaders = met.where((F.col("part") >= 0) & (F.col("set") == F.col("pivots")[0]["set"])).select("shingle", "set", "n", "at")
    own = F.struct("set", "n", "at")
    near = F.filter("pivots", lambda p: (p["set"] != own["set"]) & _may_be_similar(own, p, percent))
    near = F.transform(near, lambda p: p["set"]).alias("pivots")
    columns = ["shingle", "set", "n", "at", near]
    once = met.where((F.col("part") >= 0) | ~alone).select(*columns, F.lit(False).alias("repeated"))
    return once.unionByName(_with_pivots(leaders, ["shingle"]).where(~alone).select(*columns, F.lit(True).alias("repeated")))


def _with_pivots(posted: DataFrame, keys: list[str]) -> DataFrame:
    """Add the first sets among the rows of the same keys, up to each row, and whether a row is the last.

    First come sets with few shingles rarer than this one: they have little
    that the others lack, so they lie in the middle of a group.
    """
    drawn = Window.partitionBy(*keys).orderBy("at", F.xxhash64("set", "shingle"), "set")
    so_far = drawn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = posted.repartition(*keys).withColumn("own", F.struct("set", "n", "at"))  # built after the shuffle, to keep that slim
    first = F.array_compact(F.array(*(F.nth_value("own", i + 1).over(so_far) for i in range(_PIVOTS))))
    return own.withColumns({"pivots": first, "last": F.lead("shingle").over(drawn).isNull()}).drop("own")


def _links(met: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The pairs (a, b) of ``met`` that pass the filters of the further orders and then are similar on their full sets."""
    passed = met.select("a", "b").distinct()
    for side in "ab":
        passed = passed.join(sets.select(F.col("set").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in _EXTRA_NAMES)), side)
    for name in _EXTRA_NAMES:
        passed = passed.where(F.arrays_overlap(f"{name}_a", f"{name}_b"))
    passed = write_and_read(passed.select("a", "b"), f"{folder}/passed")
    return write_and_read(_similar(passed, sets, texts, size, percent, folder), f"{folder}/links")


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The ``pairs`` whose full sets are similar.

    All sets that are compared with b travel to one task, as texts, and b
    once before them; a b with many pairs is sent to several tasks.
    """
    busy = pairs.groupBy("b").count().where(F.col("count") > _COMPARED)
    share = F.pmod(F.xxhash64("a"), F.ceil(F.coalesce("count", F.lit(1)) / _COMPARED)).cast("int").alias("share")
    dealt = pairs.join(busy, "b", "left").select("a", "b", share)
    trips = dealt.select(F.col("a").alias("set"), "b", "share", F.lit(1).alias("turn"))
    trips = trips.unionByName(dealt.select(F.col("b").alias("set"), "b", "share", F.lit(0).alias("turn")).distinct())
    trips = trips.join(sets.select("set", F.col("first.doc_id").alias("of"), F.col("first.text_hash").alias("hash")), "set")
    trips = write_and_read(trips, f"{folder}/trips")
    if trips.count() <= _BROADCAST_ROWS:
        trips = F.broadcast(trips)
    own = F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("hash"))
    sent = texts.where("text is not null").join(trips, own).select("b", "share", "turn", "set", "text")
    sent = sent.repartition("b", "share").sortWithinPartitions("b", "share", "turn")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        other = None
        for leaders, _, turns, own, part in small_parts(batches):
            found = []
            for b, turn, a, shingles in zip(leaders, turns, own, shingle_sets(part, size)):
                if turn == 0:
                    other = shingles
                    continue
                both = len(np.intersect1d(shingles, other, assume_unique=True))
                if both * 100 >= (len(shingles) + len(other) - both) * percent:
                    found.append((a, b))
            if found:
                yield _batch(["a", "b"], found)

    return sent.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text).

    Columns: doc_id, n_shingles, component_id, text_hash (``xxhash64``) and
    stays, which holds for one document of each group.

    Two texts are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; groups are what
    links connect. component_id is the smallest doc_id of the group, whose
    document stays. Texts without words have no shingles, belong to no group
    but their own and stay. Repeated ids are rows of their own, exact repeats
    of a row stay or go together, and a null id counts as the largest.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-duplicates")
    texts = docs.select("doc_id", "text")
    counts = count_sketch(texts, size)
    sketch, usual = spark.sparkContext.broadcast(counts), float(np.median(counts))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text_hash", "signature", "n", "rare", "common", *_EXTRA_NAMES]
    fields = f"doc_id {id_type}, text_hash long, signature binary, n long, rare array<long>, common array<long>"

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, part in small_parts(batches):
            found = (outline(s, sketch.value, usual, percent) for s in shingle_sets(part, size))
            yield _batch(names, ((i, h, *o) for i, h, o in zip(ids, hashes, found)))

    outlines = texts.select("doc_id", F.xxhash64("text"), "text").mapInArrow(outlined, ", ".join([fields, *(f"{x} array<smallint>" for x in _EXTRA_NAMES)]))
    outlines = write_and_read(outlines, f"{folder}/outlines")
    sets = write_and_read(_distinct_sets(outlines), f"{folder}/sets")
    met = write_and_read(_meetings(sets, percent), f"{folder}/met")

    near_pivot = met.select("set", F.explode("pivots").alias("pivot"))
    links = _links(near_pivot.select(*_pair("set", "pivot")), sets, texts, size, percent, f"{folder}/pivots")
    roots = components(links, f"{folder}/pivot-components")
    apart = met.where("not repeated").select("shingle", F.struct("set", "n", "at").alias("own"))
    for part, early in (("share", True), ("others", False)):
        apart = write_and_read(_several_components(apart, roots), f"{folder}/{part}-apart")
        more = _links(_between_components(apart, early, percent), sets, texts, size, percent, f"{folder}/{part}")
        if not more.isEmpty():
            known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
            roots = components(known.unionByName(more), f"{folder}/{part}-components")

    root = F.coalesce("root", "set").alias("root")
    rooted = sets.join(roots.withColumnRenamed("node", "set"), "set", "left").select("signature", "first", root)
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("keeper")), "root").select("signature", "keeper")
    empty = F.col("n") == 0
    same = F.struct("doc_id", "text_hash").eqNullSafe(F.struct("keeper.doc_id", "keeper.text_hash"))
    return outlines.select("doc_id", "text_hash", "signature", "n").join(groups, "signature").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(empty, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("component_id"),
        "text_hash",
        (empty | same).alias("stays"),
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one document of each group of near duplicates, all columns kept."""
    gone = near_duplicate_groups(docs, size, percent).where("not stays").select(F.col("doc_id").alias("id"), "text_hash").distinct()
    whole = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return whole.join(gone, same, "left_anti").select("row.*")


def _several_components(met: DataFrame, roots: DataFrame) -> DataFrame:
    """The meetings (shingle, own) at shingles that several components hold: also root and largest, the shingle's largest component."""
    roots = roots.select(F.col("node").alias("_node"), "root")
    placed = met.select("shingle", "own").join(roots, F.col("own.set") == F.col("_node"), "left")
    placed = placed.select("shingle", "own", F.coalesce("root", "own.set").alias("root"))
    counts = placed.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("members"))
    largest = counts.groupBy("shingle").agg(F.max_by("root", F.struct("members", "root")).alias("largest"), F.count(F.lit(1)).alias("roots"))
    return placed.join(largest.where("roots > 1").drop("roots"), "shingle")


def _between_components(split: DataFrame, early: bool, percent: int) -> DataFrame:
    """Pairs of sets that share a prefix shingle but lie in different components: the early share of them, or all others.

    Per shingle, every set outside the largest component is paired with all
    sets of other components; members of the largest need no pairs of their own.
    """
    outside = split.where("root != largest").select("shingle", "largest", F.col("own").alias("one"), F.col("root").alias("one_root"))
    others = split.select("shingle", F.col("own").alias("other"), F.col("root").alias("other_root"))
    once = (F.col("other_root") == F.col("largest")) | (F.col("one.set") < F.col("other.set"))
    in_turn = (F.pmod(F.xxhash64(*_pair("one.set", "other.set")), F.lit(_SHARE)) == 0) == F.lit(early)
    apart = once & in_turn & (F.col("one_root") != F.col("other_root")) & _may_be_similar(F.col("one"), F.col("other"), percent)
    return outside.join(others, "shingle").where(apart).select(*_pair("one.set", "other.set"))
