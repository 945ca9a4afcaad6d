"""Binary token files: one zstandard frame per document, a seek table at the end.

Files follow the public seekable zstandard format, so any zstandard tool can
decompress them whole:

    frame of document 0 | frame of document 1 | ... | document index | seek table

Each frame holds a document's token ids as little-endian unsigned 32-bit
integers. The document index is a skippable frame: the document ids as 64-bit
integers, then one byte each that is 0 for a null id. The seek table holds
compressed size, decompressed size and checksum of every frame (the index
counts as one of 0 bytes), so a reader fetches and checks only the documents
it wants.

A task writes its file under a name of its own, and only files named in the
manifest are read. A repeated or lost task therefore leaves nothing half done.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvium.llm.chunks import small_parts
from pluvium.runtime import write_and_read

INDEX_MAGIC = 0x184D2A50  # skippable frame, free for own use
SEEK_TABLE_MAGIC = 0x184D2A5E  # skippable frame of the seekable format
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_MANIFEST = "path string, part long, documents long, tokens long"
_READ_BYTES = 8 << 20  # neighbouring frames are fetched together up to this size


def _file_system(path: str):
    """The store that a folder or URI lies in, and the path within it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path)


def checksum(data: bytes) -> int:
    """The low 32 bits of XXH64, as the seekable format asks."""
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_file(path: str, documents: Iterable[tuple[int | None, bytes]], level: int = 3) -> tuple[int, int]:
    """Write (document id, ids) pairs to one file; return the numbers of documents and tokens."""
    import zstandard

    compressor = zstandard.ZstdCompressor(level=level)
    keys, entries, tokens = [], [], 0
    store, inner = _file_system(path)
    with store.open_output_stream(inner, compression=None) as out:
        for key, ids in documents:
            frame = compressor.compress(ids)
            out.write(frame)
            keys.append(key)
            entries.append((len(frame), len(ids), checksum(ids)))
            tokens += len(ids) // 4
        index = np.array([k or 0 for k in keys], dtype="<i8").tobytes() + bytes(k is not None for k in keys)
        out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        entries.append((8 + len(index), 0, checksum(b"")))
        table = np.array(entries, dtype=_ENTRY).tobytes() + struct.pack("<IBI", len(entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table)) + table)
    return len(keys), tokens


def read_file(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(document id, tokens before it in the file, ids) of all or only the wanted documents."""
    import zstandard

    store, inner = _file_system(path)
    decompressor = zstandard.ZstdDecompressor()
    with store.open_input_file(inner) as f:
        count, flags, magic = struct.unpack("<IBI", f.read_at(9, f.size() - 9))
        if magic != FOOTER_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        entries = np.frombuffer(f.read_at(12 * count, f.size() - 9 - 12 * count), dtype=_ENTRY)
        ends = np.cumsum(entries["packed"].astype(np.int64))
        starts = np.concatenate([[0], np.cumsum(entries["size"].astype(np.int64) // 4)])
        n = count - 1
        index = f.read_at(9 * n, int(ends[-1]) - 9 * n)
        keys, known = np.frombuffer(index[: 8 * n], dtype="<i8").tolist(), index[8 * n :]
        keys = [key if there else None for key, there in zip(keys, known)]
        chosen = [i for i, key in enumerate(keys) if wanted is None or key in wanted]
        for i, frame in _frames(f, chosen, ends - entries["packed"], ends):
            ids = decompressor.decompress(frame, max_output_size=int(entries["size"][i]))
            if checksum(ids) != entries["checksum"][i]:
                raise ValueError(f"{path}: the ids of document {keys[i]} are damaged")
            yield keys[i], int(starts[i]), ids


def _frames(f: pa.NativeFile, chosen: list[int], begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, memoryview]]:
    """The chosen frames of an open file in order; frames that lie side by side share a read."""
    at = 0
    while at < len(chosen):
        begin, stop = int(begins[chosen[at]]), at + 1
        while stop < len(chosen) and chosen[stop] == chosen[stop - 1] + 1 and ends[chosen[stop]] - begin <= _READ_BYTES:
            stop += 1
        block = memoryview(f.read_at(int(ends[chosen[stop - 1]]) - begin, begin))
        for i in chosen[at:stop]:
            yield i, block[int(begins[i]) - begin : int(ends[i]) - begin]
        at = stop


def write_token_files(
    docs: DataFrame,
    encode: Callable[[Iterable[str | None]], Iterable[bytes]],
    folder: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the token ids of every row in ascending order of ``key``; return the manifest.

    ``encode`` turns texts into ids as little-endian 32-bit integers. Rows with a null key come first; rows that share a key lie together
    in a repeatable order. The manifest has one row per file: path, part
    (order of the files), documents, tokens and start (tokens in all files
    before it). An empty table gives no files.
    """
    store, inner = _file_system(folder)
    store.create_dir(f"{inner}/data", recursive=True)
    tie = F.xxhash64(text)
    ordered = docs.select(F.col(key).cast("long").alias(key), F.col(text)).repartitionByRange(key, tie).sortWithinPartitions(key, tie)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for keys, texts in small_parts(batches, 4000) for row in zip(keys, encode(texts)))
        first = next(rows, None)
        if first is None:
            return
        path = f"{folder}/data/{uuid.uuid4().hex}.tokens.zst"

        def documents():
            yield first
            yield from rows

        count, tokens = write_file(path, documents())
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"path": path, "part": part, "documents": count, "tokens": tokens}])

    written = write_and_read(ordered.mapInArrow(write, _MANIFEST), f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, wanted: list[int] | None = None, key: str = "doc_id") -> DataFrame:
    """Documents of the files in a manifest: ``key``, start (tokens of all documents before it) and ids.

    With ``wanted``, only the frames of those document ids are read and decompressed.
    """
    keys = None if wanted is None else set(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, start in zip(*(c.to_pylist() for c in b.columns)):
                rows, held = [], 0
                for name, before, ids in read_file(path, keys):
                    rows.append((name, start + before, ids))
                    held += len(ids)
                    if held > 4 << 20:
                        yield _documents(rows, key)
                        rows, held = [], 0
                if rows:
                    yield _documents(rows, key)

    files = max(1, manifest.count())
    return manifest.select("path", "start").repartition(files).mapInArrow(read, f"`{key}` long, start long, ids binary")


def _documents(rows: list[tuple], key: str) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]
    return pa.RecordBatch.from_arrays(columns, [key, "start", "ids"])
