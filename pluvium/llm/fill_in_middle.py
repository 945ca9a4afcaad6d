"""Fill-in-the-middle: documents cut into prefix, middle and suffix, with the middle moved to the end.

A document's lines are cut at two places drawn from a hash of its id. What
follows works on pieces of a few thousand bytes and not on whole texts: every
piece carries its document and its place in the output, one shuffle brings a
document's pieces together in that order, and each task streams through them.
The original comes back the same way: the markers among the output's pieces
tell where each belongs, and sorting by that place restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECE_BYTES = 1 << 13
PREFIX, MIDDLE, SUFFIX = range(3)  # in their order in the original text
_ORDERS = {"plain": (PREFIX,), "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_FACTS = "doc_id {id}, n long, form string, prefix_chars long, middle_chars long"
_PLACE = "document long, row long, place long"


@dataclass(frozen=True)
class Arrangement:
    """How often documents are rearranged, into which form, and the markers that open each part."""

    seed: int = 7
    percent: int = 100  # of documents that are rearranged
    percent_spm: int = 50  # of these, how many start with the suffix
    markers: tuple[bytes, bytes, bytes] = (b"<P>", b"<M>", b"<S>")  # of prefix, middle and suffix

    def cut(self, doc_id: object, text: bytes) -> tuple[int, str, list[bytes]]:
        """The number of lines, the form and the parts (prefix, middle, suffix; the whole text if plain) of one document.

        A text that holds a marker stays plain, or the original could not be told from the output.
        """
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
        if text and not text.endswith(b"\n"):
            ends = np.append(ends, len(text))
        n = len(ends)
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        one, two, kept, form = np.frombuffer(digest[:16], ">u4").tolist()
        if not text or kept % 100 >= self.percent or any(m in text for m in self.markers):
            return n, "plain", [text]
        first, second = (int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
        return n, "spm" if form % 100 < self.percent_spm else "psm", [text[:first], text[first:second], text[second:]]


def _code_points(text: bytes) -> int:
    """Characters of a UTF-8 text: all bytes but those that continue one."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


class _Rows:
    """Collects rows and yields them as Arrow batches of a bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows, self.held = schema, [], 0

    def add(self, row: tuple, size: int) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.held += size + 100
        if self.held >= 1 << 23:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*self.rows), self.schema.types)]
            yield pa.RecordBatch.from_arrays(columns, self.schema.names)
        self.rows, self.held = [], 0


def _places(id_type: pa.DataType, *more: tuple[str, pa.DataType]) -> pa.Schema:
    """The columns of pieces: their place, the facts on the document (on its first piece only) and more."""
    longs = ["document", "row", "place"]
    facts = [("doc_id", id_type), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
    return pa.schema([*((name, pa.int64()) for name in longs), *facts, *more])


def output_pieces(docs: DataFrame, arrangement: Arrangement = Arrangement()) -> DataFrame:
    """The rearranged documents as pieces: document and row (which tell rows apart), place (in the output) and piece.

    Place 0 has no piece but doc_id, n (lines), form, prefix_chars and
    middle_chars (null if plain). Each marker is a piece of its own.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in (b.slice(at, 100) for b in batches for at in range(0, b.num_rows, 100)):
            out = out or _Rows(_places(batch.schema.field(2).type, ("piece", pa.binary())))
            for document, row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                n, form, parts = arrangement.cut(doc_id, text or b"")
                chars = (None, None) if form == "plain" else map(_code_points, parts[:2])
                yield from out.add((document, row, 0, doc_id, n, form, *chars, None), 0)
                place = 0
                for part in _ORDERS[form]:
                    pieces = [parts[part][i : i + _PIECE_BYTES] for i in range(0, len(parts[part]), _PIECE_BYTES)]
                    for piece in pieces if form == "plain" else [arrangement.markers[part], *pieces]:
                        place += 1
                        yield from out.add((document, row, place, None, None, None, None, None, piece), len(piece))
        if out:
            yield from out.rest()

    key = F.xxhash64("doc_id", "text").alias("document")
    rows = docs.select(key, F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary"))
    return rows.mapInArrow(cut, f"{_PLACE}, {_FACTS.format(id=id_type)}, piece binary")


def _in_order(pieces: DataFrame) -> DataFrame:
    """Bring each document's pieces together, ordered by their place in the output."""
    return pieces.repartition("document").sortWithinPartitions("document", "row", "place")


def _each_document(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Every document's first row and an iterator over its other rows, as tuples of the named columns."""
    rows = (
        row
        for batch in batches
        for at in range(0, batch.num_rows, 1000)
        for row in zip(*(batch.slice(at, 1000).column(name).to_pylist() for name in names))
    )
    for _, own in groupby(rows, key=itemgetter(0, 1)):
        yield next(own), own


def output_texts(docs: DataFrame, arrangement: Arrangement = Arrangement()) -> DataFrame:
    """doc_id, n (lines), form, prefix_chars, middle_chars and the rearranged text of every row of ``docs`` (doc_id, text).

    A null text counts as empty, and an empty text stays plain. Rows that repeat an id are cut
    alike, each for itself.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, batches = _peek(batches)
        if first is None:
            return
        schema = _places(first.schema.field("doc_id").type, ("text", pa.string()))
        out = _Rows(pa.schema(list(schema)[3:]))
        for head, rest in _each_document(batches, first.schema.names):
            text = b"".join(row[-1] for row in rest)
            yield from out.add((*head[3:-1], text.decode("utf-8", "replace")), len(text))
        yield from out.rest()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _in_order(output_pieces(docs, arrangement)).mapInArrow(join, f"{_FACTS.format(id=id_type)}, text string")


def restored_text(output: str, form: str, markers: tuple[bytes, bytes, bytes] = Arrangement.markers) -> str:
    """The original of one rearranged text."""
    if form == "plain":
        return output
    parts, rest = {}, output
    order = _ORDERS[form]
    for part, following in zip(order, [*order[1:], None]):
        rest = rest[len(markers[part]) :]
        end = len(rest) if following is None else rest.index(markers[following].decode())
        parts[part], rest = rest[:end], rest[end:]
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def round_trip(docs: DataFrame, arrangement: Arrangement = Arrangement()) -> DataFrame:
    """Digests of every document's output and of the text restored from it.

    Both texts are hashed as their pieces stream past, so no document is ever
    held whole: first in the order of the output, then, sorted again within
    the same partitions, in the order that the output's markers tell. Columns:
    doc_id, n (lines), form, prefix_chars, middle_chars (null if plain),
    output_sha256 and restored_sha256. Odd rows count as in ``output_texts``.
    """
    parts = {marker: part for part, marker in enumerate(arrangement.markers)}

    def hash_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, batches = _peek(batches)
        if first is None:
            return
        id_type = first.schema.field("doc_id").type
        out = _Rows(_places(id_type, ("output_sha256", pa.string()), ("piece", pa.binary())))
        for (document, row, _, *facts, _), rest in _each_document(batches, first.schema.names):
            digest, part, plain = hashlib.sha256(), PREFIX, facts[2] == "plain"
            for *_, place, _, _, _, _, _, piece in rest:
                digest.update(piece)
                if not plain and piece in parts:
                    part = parts[piece]
                else:
                    yield from out.add((document, row, (part << 40) + place, *[None] * 6, piece), len(piece))
            yield from out.add((document, row, -1, *facts, digest.hexdigest(), None), 0)
        yield from out.rest()

    def hash_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, batches = _peek(batches)
        if first is None:
            return
        schema = _places(first.schema.field("doc_id").type, ("output_sha256", pa.string()), ("restored_sha256", pa.string()))
        out = _Rows(pa.schema(list(schema)[3:]))
        for head, rest in _each_document(batches, first.schema.names):
            digest = hashlib.sha256()
            for row in rest:
                digest.update(row[-1])
            yield from out.add((*head[3:-1], digest.hexdigest()), 0)
        yield from out.rest()

    facts = _FACTS.format(id=docs.schema["doc_id"].dataType.simpleString())
    hashed = _in_order(output_pieces(docs, arrangement)).mapInArrow(hash_output, f"{_PLACE}, {facts}, output_sha256 string, piece binary")
    original = hashed.sortWithinPartitions("document", "row", "place")
    return original.mapInArrow(hash_restored, f"{facts}, output_sha256 string, restored_sha256 string")


def _peek(batches: Iterator[pa.RecordBatch]) -> tuple[pa.RecordBatch | None, Iterator[pa.RecordBatch]]:
    """The first batch, and all of them."""
    first = next(batches, None)
    return first, chain([first] if first is not None else [], batches)
