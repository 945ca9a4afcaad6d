"""Importance resampling: draw the documents that look most like a target collection.

Every feature (a run of words) falls into one of a fixed number of buckets.
How much more often the target uses a bucket than the documents do is its
gain; a document's weight is the sum of its features' gains, and random noise
added to the weights turns the highest scores into a draw without replacement.

The exact ranks come from parallel sorting by regular sampling. Every task
sorts its own rows; places at equal distances in these runs give splitters
that cut the whole order into segments of similar size; segments are exchanged
and sorted apart from each other, and the number of rows before each segment
turns places within it into ranks. Segments that lie wholly beyond the last
rank drawn are never exchanged.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvium.runtime import fresh_dir, write_and_read

_SEGMENT_BYTES = 1 << 20  # long texts are cut into words this many bytes at a time
_KNOWN_FEATURES = 1 << 18  # features whose buckets a task remembers
_SAMPLES = 1 << 16  # places in the sorted runs that splitters are chosen from
_SPLITTERS = 1 << 10
_PLACES = 1 << 33  # rows of one task are numbered from a multiple of this


def _word_bytes() -> bytes:
    """What each byte counts as: digits, a-z and all of non-ASCII characters stay, A-Z become a-z, the rest parts words."""
    return bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


_WORD_BYTES = _word_bytes()


def words_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, some at a time and never cut."""
    text, at = text or b"", 0
    while at < len(text):
        part = text[at : at + _SEGMENT_BYTES].translate(_WORD_BYTES)
        at += len(part)
        while at < len(text) and part[-1:] != b" ":
            more = text[at : at + _SEGMENT_BYTES].translate(_WORD_BYTES)
            end = more.find(b" ") + 1 or len(more)
            part, at = part + more[:end], at + end
        yield part.split()


class Buckets(dict):
    """The bucket of each feature: its checksum modulo the number of buckets, remembered for short features."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.count
        if len(feature) <= 64:
            if len(self) >= _KNOWN_FEATURES:
                self.clear()
            self[feature] = bucket
        return bucket

    def of_text(self, text: bytes | None, max_words: int) -> tuple[int, Iterator[np.ndarray]]:
        """The buckets of all features of a text, as arrays; the words come with them, some at a time."""
        before: list[bytes] = []
        for words in words_of(text):
            for size in range(1, max_words + 1):
                run = before[max(0, len(before) - size + 1) :] + words
                features = run if size == 1 else [b" ".join(run[i : i + size]) for i in range(len(run) - size + 1)]
                yield len(words) if size == 1 else 0, np.fromiter(map(self.__getitem__, features), np.int64, len(features))
            before = (before + words)[-max_words:] if max_words > 1 else []


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Batches of a bounded number of rows, each with its texts as bytes."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            yield part, part.column(column).to_pylist()


def feature_counts(texts: DataFrame, buckets: int, max_words: int) -> np.ndarray:
    """How many features of all ``texts`` (one column) fall into each bucket.

    Every task adds up its own rows first, so the shuffle and the driver see
    at most one number per bucket from each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals, waiting, held = Buckets(buckets), np.zeros(buckets, np.int64), [], 0
        for _, part in _texts(batches, 0):
            for text in part:
                for _, found in known.of_text(text, max_words):
                    waiting.append(found)
                    held += len(found)
                    if held >= 1 << 18:
                        totals += np.bincount(np.concatenate(waiting), minlength=buckets)
                        waiting, held = [], 0
        if waiting:
            totals += np.bincount(np.concatenate(waiting), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(count, "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target uses each bucket, rounded down, with one added to every count."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    ratios = (
        float((t + 1) * (all_source + buckets)) / float((s + 1) * (all_target + buckets))
        for s, t in zip(source.tolist(), target.tolist())
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, drawn from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def weigh(docs: DataFrame, gains: np.ndarray, max_words: int) -> DataFrame:
    """doc_id, n_features, n_words and weight of every row of ``docs`` (doc_id, text)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_features", "n_words", "weight"]
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets(len(shared.value))
        for part, texts in _texts(batches, 1):
            sums = np.zeros((3, len(texts)), np.int64)
            for i, text in enumerate(texts):
                for n_words, found in known.of_text(text, max_words):
                    sums[:, i] += len(found), n_words, shared.value[found].sum()
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, sums)], names)

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    return rows.mapInArrow(score, f"doc_id {id_type}, n_features long, n_words long, weight long")


def rank_highest(scored: DataFrame, eligible: Column, percent: int, folder: str) -> DataFrame:
    """Add ``rank`` (1, 2, ...) to the rows with the highest ``score``; all others get null.

    Ranked are ``percent`` hundredths of the rows that are ``eligible``, rounded
    down. Ties go to the smaller doc_id, a null one counting as the largest.
    """
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("weight"), F.asc("n_features")]
    runs = scored.withColumn("eligible", F.coalesce(eligible, F.lit(False))).sortWithinPartitions(F.desc("eligible"), *order)
    runs = write_and_read(runs.withColumn("place", F.monotonically_increasing_id() % _PLACES), f"{folder}/runs")
    candidates = runs.where("eligible")
    total = candidates.count()
    drawn = percent * total // 100
    distance = -(-total // _SAMPLES) or 1
    sample = candidates.where(F.col("place") % distance == distance // 2).select("score", "doc_id").collect()
    places = sorted((-r["score"], r["doc_id"] is None, r["doc_id"]) for r in sample)
    splitters = places[:: -(-len(places) // _SPLITTERS) or 1]

    @F.arrow_udf("int")
    def segment(scores: pa.Array, ids: pa.Array) -> pa.Array:
        rows = zip(scores.to_pylist(), ids.to_pylist())
        return pa.array([bisect_left(splitters, (-score, i is None, i)) for score, i in rows], pa.int32())

    candidates = candidates.withColumn("segment", segment("score", "doc_id"))
    sizes = {r["segment"]: r["count"] for r in candidates.groupBy("segment").count().collect()}
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(len(splitters) + 1))]).tolist()
    last = bisect_left(before, drawn)  # segments from here on hold no rank that is drawn
    within = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    rank = within + F.get(F.lit(before[: last + 1]).cast("array<long>"), F.col("segment"))
    ranked = candidates.where(F.col("segment") < last).withColumn("rank", rank)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = candidates.where(F.col("segment") >= last).unionByName(runs.where("not eligible"), allowMissingColumns=True)
    columns = [*scored.columns, "rank"]
    return ranked.select(*columns).unionByName(others.withColumn("rank", F.lit(None).cast("long")).select(*columns))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` hundredths of the documents with at least ``min_words`` words, those likest to ``target``.

    ``docs`` has doc_id and text, ``target`` has text; further columns are
    ignored. Words are runs of letters, digits and non-ASCII characters, with
    A-Z lower-cased; features are all runs of up to ``max_words`` words.
    Returns every row's doc_id, n_features, weight, score and rank (null if
    not drawn). A null or empty text has no features and weight 0. Repeated
    rows are weighed and ranked apart, a null id ranks last among equal scores,
    and empty tables give no rows or weights that favour nothing.
    """
    gains = bucket_gains(
        feature_counts(docs.select("text"), buckets, max_words), feature_counts(target.select("text"), buckets, max_words)
    )
    scored = weigh(docs, gains, max_words).withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
    folder = fresh_dir(docs.sparkSession, "importance")
    ranked = rank_highest(scored, F.col("n_words") >= min_words, percent, folder)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
