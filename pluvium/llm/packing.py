"""Packing of token sequences into training sequences under several limits at once.

Each sequence is a bin with three capacities: tokens, segments and
loss-bearing tokens. Bins are filled one after another with the dot-product
heuristic of vector bin packing: of the examples that still fit, take the one
whose needs point most in the direction of the space that is left.

Every Spark partition packs its own rows as they stream past, so nothing is
shuffled and a lost task repeats alone. Examples may be cut: when none fits,
the longest fills the gap and its rest waits for a later bin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvium.llm.chunks import small_parts

_WAITING_BINS = 128
_PIECE_FIELDS = "start long, doc_tokens long, sequence_id long, offset long, padded_length long, ids binary"


class Packer:
    """Fills bins from a pool of waiting examples; ``add`` and ``finish`` yield placed pieces.

    A piece is (example, start, length, sequence, offset, padded length). The
    first ``prompt`` tokens of an example bear no loss. Sequences are filled
    to ``max_tokens``; what is left at the end goes into sequences whose
    lengths are powers of two, which need no padding either.

    Examples with equal needs wait together, so choosing one looks at the
    different needs only: many short examples have few of these, and the pool
    has no room for many long ones.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss_tokens: int):
        if min(max_tokens, max_segments, max_loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits = np.array([max_tokens, max_segments, max_loss_tokens], dtype=np.float64)
        self.kinds: list[tuple[int, int]] = []  # tokens and loss-bearing tokens
        self.waiting: dict[tuple[int, int], list] = {}  # (example, start) of each kind
        self.needs = np.ones((3, 1024))  # tokens, segments and loss-bearing tokens of each kind
        self.places: dict[tuple[int, int], int] = {}
        self.waiting_tokens = 0
        self.sequences = 0

    def add(self, example, tokens: int, prompt: int) -> Iterator[tuple]:
        """Put one example into the pool; pack bins while the pool is large."""
        if tokens <= 0:
            return
        self._put(example, 0, tokens, max(0, tokens - max(prompt, 0)))
        self.waiting_tokens += tokens
        if self.waiting_tokens >= 2 * _WAITING_BINS * self.limits[0]:
            while self.waiting_tokens >= _WAITING_BINS * self.limits[0]:
                yield from self._fill(int(self.limits[0]))

    def finish(self) -> Iterator[tuple]:
        """Pack everything that still waits."""
        while self.kinds:
            whole = int(self.limits[0])
            yield from self._fill(whole if self.waiting_tokens >= whole else 1 << (self.waiting_tokens.bit_length() - 1))

    def _fill(self, length: int) -> Iterator[tuple]:
        left = np.array([length, self.limits[1], self.limits[2]])
        placed, offset = [], 0
        while self.kinds and left.min() >= 1:
            needs = self.needs[:, : len(self.kinds)]
            fits = (needs <= left[:, None]).all(axis=0)
            if fits.any():
                at = int(np.argmax(np.where(fits, (left / self.limits**2) @ needs, -1.0)))
                tokens, lossy = self.kinds[at]
                size = tokens
            else:
                tokens, lossy = self.kinds[int(np.argmax(needs[0]))]
                size = int(min(tokens, left[0], tokens - lossy + left[2]))
            example, start = self._take((tokens, lossy))
            placed.append((example, start, size, offset))
            if size < tokens:
                self._put(example, start + size, tokens - size, min(lossy, tokens - size))
            self.waiting_tokens -= size
            left -= size, 1, max(0, size - (tokens - lossy))
            offset += size
        padded = offset if offset & (offset - 1) == 0 else int(self.limits[0])
        for example, start, size, where in placed:
            yield example, start, size, self.sequences, where, padded
        self.sequences += 1

    def _put(self, example, start: int, tokens: int, lossy: int) -> None:
        kind = tokens, lossy
        if kind not in self.places:
            at = self.places[kind] = len(self.kinds)
            if at == self.needs.shape[1]:
                self.needs = np.concatenate([self.needs, np.ones_like(self.needs)], axis=1)
            self.needs[::2, at] = kind
            self.kinds.append(kind)
            self.waiting[kind] = []
        self.waiting[kind].append((example, start))

    def _take(self, kind: tuple[int, int]) -> tuple:
        """Remove one waiting example of a kind, and the kind with its last."""
        found = self.waiting[kind].pop()
        if not self.waiting[kind]:
            at, last = self.places.pop(kind), self.kinds.pop()
            del self.waiting[kind]
            if last != kind:
                self.kinds[at], self.places[last] = last, at
                self.needs[::2, at] = last
        return found


def pack(
    examples: DataFrame,
    key: str,
    ids: str = "ids",
    encode: Callable[[Iterable], Iterable[bytes]] | None = None,
    prompt: str | None = None,
    max_tokens: int = 4096,
    max_segments: int | None = None,
    max_loss_tokens: int = 4096,
) -> DataFrame:
    """Pieces of all examples, placed into sequences within all three limits.

    ``ids`` holds token ids as little-endian 32-bit integers, or what
    ``encode`` turns into them, such as texts. ``prompt`` holds the
    number of leading tokens that bear no loss (default none). Each token lies
    in exactly one piece. Columns: ``key``, start (tokens of the example
    before the piece), doc_tokens (of the whole example), sequence_id, offset
    (of the piece in its sequence), padded_length (of the sequence: its own
    length if that is a power of two, else ``max_tokens``) and ids (of the
    piece). Without ``max_segments``, tokens alone limit their number. Null or empty ids give no piece; repeated keys are packed apart.
    """
    prompt_tokens = F.lit(0) if prompt is None else F.coalesce(F.col(prompt), F.lit(0))
    rows = examples.select(F.col(key), F.col(ids).alias("_ids"), prompt_tokens.cast("long").alias("_prompt"))
    key_type = rows.schema[key].dataType.simpleString()
    names = [key, *(f.split()[0] for f in _PIECE_FIELDS.split(", "))]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(max_tokens, max_segments or max_tokens, max_loss_tokens)
        first_id = TaskContext.get().partitionId() << 32
        held, columns, arrow_key = 0, [[] for _ in names], None

        def batch() -> pa.RecordBatch:
            arrays = [pa.array(columns[0], arrow_key), *(pa.array(c, pa.int64()) for c in columns[1:-1])]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(columns[-1], pa.binary())], names)

        def pieces() -> Iterator[tuple]:
            nonlocal arrow_key
            for b in batches:
                arrow_key = b.schema.field(0).type
                for keys, values, prompts in small_parts([b], 4000):
                    for name, tokens, lead in zip(keys, encode(values) if encode else values, prompts):
                        if tokens:
                            yield from packer.add((name, tokens), len(tokens) // 4, lead)
            yield from packer.finish()

        for (name, tokens), start, size, sequence, offset, padded in pieces():
            piece = tokens[4 * start : 4 * (start + size)]
            row = (name, start, len(tokens) // 4, first_id + sequence, offset, padded, piece)
            for column, value in zip(columns, row):
                column.append(value)
            held += len(piece)
            if held > 4 << 20:
                yield batch()
                held, columns = 0, [[] for _ in names]
        if columns[0]:
            yield batch()

    return rows.mapInArrow(pack_partition, f"`{key}` {key_type}, {_PIECE_FIELDS}")
