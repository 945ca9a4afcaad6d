"""Cutting many texts into chunks at once, and finding which chunks are distinct.

Most words of a batch repeat, so per-word Python work is done once per
distinct chunk and carried over to the texts with array arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

GROUP_CHARS = 1 << 23


def small_parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[list[list]]:
    """The columns of Arrow batches as Python lists, a bounded number of rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield [column.to_pylist() for column in batch.slice(at, rows).columns]


def grouped(texts: Sequence[str], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``chars`` characters."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group


def distinct_chunks(
    texts: Sequence[bytes], begins: Callable[[np.ndarray], np.ndarray]
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Cut texts at their own starts and wherever ``begins`` marks a byte of their joined content.

    Returns the distinct chunks, for every chunk in order its place among
    them, and for every text where its chunks begin (with one more edge at the end).
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    edges = np.cumsum([0, *map(len, texts)])
    if not len(data):
        return [], np.empty(0, np.int64), np.zeros(len(edges), np.int64)
    marks = begins(data)
    marks[edges[edges < len(data)]] = True
    starts = np.flatnonzero(marks)
    offsets = np.append(starts, len(data)).astype(np.int64)
    chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    encoded = chunks.dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy(), np.searchsorted(starts, edges)
