"""Removal of lines that several documents share, keeping each in the first document that has it.

Documents are never brought together: only hashes of their lines are. The
hashes are dealt out in ranges, ordered by hash, document and place, so a line
that a third of all documents hold is spread over many tasks. Each task
streams through its range and knows a line's first document when it meets it.
The result says which lines of each document to keep, as a compressed bitmap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from pluvium.runtime import fresh_dir, write_and_read

_LOWER = bytes(range(256)).lower()
_SPACE = b" \t\n\x0b\x0c\r"


def _code_points(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that is long enough: doc_id, copy (hash of the whole text), line (its place) and its hash in two halves."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "copy", "line", "high", "low"]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            rows, lines, digests = [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                for at, line in enumerate((text or b"").translate(_LOWER).split(b"\n")):
                    key = line.strip(_SPACE)
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or _code_points(key) >= min_chars):
                        rows.append(row)
                        lines.append(at)
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            own = batch.select([0, 1]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(lines, pa.int32()), *map(pa.array, halves.T.copy())], names)

    rows = docs.select("doc_id", _copy("text"), F.col("text").cast("binary"))
    return rows.mapInArrow(post, f"doc_id {id_type}, copy long, line int, high long, low long")


def _copy(text: str) -> Column:
    """Tells apart rows that share an id but not their text."""
    return F.xxhash64(F.col(text)).alias("copy")


class _FirstDocuments:
    """Streams lines ordered by hash, document and place, and picks those whose document is not the hash's first.

    A task may start or end amid the lines of one hash. What it can't know for
    its first hash is left open: those rows keep the hash, as does a row
    without a place that names the first document it saw of its last hash.
    """

    def __init__(self) -> None:
        self.hash = self.owner = self.last = None
        self.in_first, self.passed = True, False

    def pick(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(0)
        high, low = (batch.column(i).to_numpy() for i in (3, 4))
        codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
        new_hash, new_doc = np.ones(len(ids), bool), np.ones(len(ids), bool)
        new_hash[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new_doc[1:] = codes[1:] != codes[:-1]
        new_hash[0] = self.hash is not None and self.hash != (high[0], low[0])
        new_doc[0] = self.hash is not None and self.last != ids[0].as_py()
        docs, starts = np.cumsum(new_doc), np.flatnonzero(new_hash)
        group = np.cumsum(new_hash)
        first_doc = np.concatenate([[0], docs[starts]])[group]
        later = (docs > first_doc) | (self.passed & (group == 0))
        open_ = ~later & self.in_first & (group == 0)
        if len(starts):
            self.owner, self.in_first = ids[int(starts[-1])].as_py(), False
        elif self.hash is None:
            self.owner = ids[0].as_py()
        self.hash, self.last, self.passed = (high[-1], low[-1]), ids[-1].as_py(), bool(later[-1])
        chosen = np.flatnonzero(later | open_)
        hashes = [pa.array(half[chosen], mask=later[chosen]) for half in (high, low)]
        return pa.RecordBatch.from_arrays([*batch.select([0, 1, 2]).take(pa.array(chosen)).columns, *hashes], batch.schema.names)

    def end(self, schema: pa.Schema) -> pa.RecordBatch:
        values = [self.owner, None, None, *self.hash]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema.names)


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stream, schema = _FirstDocuments(), None
    for batch in batches:
        if batch.num_rows:
            schema = batch.schema
            yield stream.pick(batch)
    if schema is not None:
        yield stream.end(schema)


@F.arrow_udf(BinaryType())
def _bitmap(dropped: pa.Array) -> pa.Array:
    """Places of dropped lines as a compressed bitmap that reaches the last of them: 1 stays, 0 goes, and so stays all beyond it."""
    maps = []
    for places in dropped:
        places = places.values.to_numpy()
        keep = np.ones(int(places.max()) // 8 * 8 + 8, np.uint8)  # whole bytes
        keep[places] = 0
        maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
    return pa.array(maps, pa.binary())


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Which lines to keep of every document of ``docs`` (doc_id, text) that loses any.

    Lines are compared with white space stripped at both ends and A-Z
    lower-cased. A line of at least ``min_chars`` characters goes unless its
    document is the one with the smallest doc_id that holds it. Columns:
    doc_id, copy (``xxhash64`` of the text, for ids that repeat), n_dropped and
    keep, a compressed bitmap (see ``kept_lines``). Rows that share an id count
    as one document; a null id counts as the largest.
    """
    folder = fresh_dir(docs.sparkSession, "line-dedup")
    lines = write_and_read(_line_hashes(docs, min_chars), f"{folder}/lines")
    order = ["high", "low", F.asc_nulls_last("doc_id"), "line"]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    picked = write_and_read(ranges.mapInArrow(_picked, lines.schema), f"{folder}/picked")

    # Lines left open belong to the hashes at the ends of ranges: at most two hashes a task.
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id")
    firsts = picked.where("high is not null").groupBy("high", "low").agg(F.min(rank).alias("first"))
    settled = picked.where("line is not null").join(F.broadcast(firsts), ["high", "low"], "left")
    gone = settled.where(F.col("first").isNull() | (F.col("first") != rank))
    places = gone.groupBy("doc_id", "copy").agg(F.collect_set("line").alias("places"))
    return places.select("doc_id", "copy", F.size("places").cast("long").alias("n_dropped"), _bitmap("places").alias("keep"))


@F.arrow_udf(StringType())
def kept_lines(text: pa.Array, keep: pa.Array) -> pa.Array:
    """The lines of each text that its bitmap from ``keep_bitmaps`` keeps; without a bitmap, null."""
    texts = []
    for whole, bits in zip(text.to_pylist(), keep.to_pylist()):
        if bits is None:
            texts.append(None)
            continue
        marks = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), bitorder="little")
        lines = whole.split("\n")
        texts.append("\n".join([*compress(lines, marks.tolist()), *lines[len(marks) :]]))
    return pa.array(texts, pa.string())


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) as ``row``, with its shortened ``text`` and how many lines it had and lost.

    Columns: row (all columns as they were), text, n_lines and n_dropped.
    ``keep_bitmaps`` tells which lines go. A null text stays null and counts as
    one empty line; a text can become empty but no row goes.
    """
    maps = keep_bitmaps(docs, min_chars).withColumnRenamed("doc_id", "_id")
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), _copy("text").alias("own_copy"))
    both = whole.join(maps, F.col("own_id").eqNullSafe(F.col("_id")) & (F.col("own_copy") == F.col("copy")), "left")
    shortened = kept_lines(F.when(F.col("keep").isNotNull(), F.col("row.text")), "keep")
    return both.select(
        "row",
        F.when(F.col("keep").isNull(), F.col("row.text")).otherwise(shortened).alias("text"),
        F.size(F.split(F.coalesce("row.text", F.lit("")), "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
