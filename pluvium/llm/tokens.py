"""Exact token ids of whole texts through the tokenizers library, with a cache of words.

Byte-pair tokenizers never join characters across the start of white space,
so a text's ids are the ids of its white-space-led chunks, one after another.
Each Python worker looks at the distinct chunks of a batch, keeps the ids of
those it has seen and encodes only new ones. Ids are kept as little-endian unsigned 32-bit integers in binary
values, which Spark can measure and checksum without Python.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

from pluvium.llm.chunks import distinct_chunks, grouped

CACHED_CHUNKS = 300_000
_LONGEST_CACHED = 48
_GATHERED = 1 << 20  # chunks whose ids are put together at once
_SPACE, _BREAK, _COMMA, _STOP = b" \n,."
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
# White space that may join a break or space before it, and the one letter whose lower case ends in a mark.
_UNUSUAL = re.compile(r"[^\S \n]|İ")


def _chunk_begins(data: np.ndarray) -> np.ndarray:
    """Where no token can span: before white space, before a stop after a word, after a lone line break."""
    space = (data == _SPACE) | (data == _BREAK)
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = space[1:] & ~space[:-1]
    begins[1:] |= ((data[1:] == _STOP) | (data[1:] == _COMMA)) & _ALNUM[data[:-1]]
    begins[2:] |= (data[1:-1] == _BREAK) & ~space[:-2] & ~space[2:]
    return begins


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _ChunkIds(dict):
    """Ids by chunk; a chunk that is not there is encoded and, unless very long, kept."""

    def __init__(self, encode, most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self.encode(chunk.decode("utf-8"))
        if len(chunk) <= _LONGEST_CACHED:
            if len(self) >= self.most:
                self.clear()
            self[chunk] = ids
        return ids


class CachedTokenizer:
    """Encodes texts exactly as ``tokenizers`` does without special tokens added."""

    def __init__(self, definition: str, cached_chunks: int = CACHED_CHUNKS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_case = self._whole("A") != self._whole("a")
        self.keeps_space = self._whole(" a") != self._whole("a")
        self.alphabet = self._byte_alphabet()
        self.ids = _ChunkIds(self._chunk, cached_chunks)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _byte_alphabet(self) -> dict[int, str]:
        """The character that stands for each byte in the vocabulary of a byte-level model."""
        from tokenizers.pre_tokenizers import ByteLevel

        own = sorted(ByteLevel.alphabet())
        printable = [c for c in own if ord(c) < 256]
        moved = [b for b in range(256) if chr(b) not in printable]
        return {ord(c): c for c in printable} | dict(zip(moved, (c for c in own if ord(c) >= 256)))

    def _chunk(self, chunk: str) -> bytes:
        """Ids of one chunk; a plain word is a single pre-token and goes straight to the model."""
        space, word = (" ", chunk[1:]) if chunk[0] == " " else ("", chunk)
        if not word.isalpha() or not self.keeps_case and ("Σ" in word or not unicodedata.is_normalized("NFC", word)):
            return self._whole(chunk)
        if not self.keeps_case:
            word = word.lower()
        spelled = (space + word if self.keeps_space else word).encode("utf-8").decode("latin-1").translate(self.alphabet)
        ids = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none.

        Texts with special strings or unusual characters are encoded in one piece.
        """
        for group in grouped([t or "" for t in texts]):
            whole = [any(s in t for s in self.special) or _UNUSUAL.search(t) is not None for t in group]
            raw = [b"" if w else t.encode("utf-8") for t, w in zip(group, whole)]
            for text, alone, ids in zip(group, whole, self._from_chunks(raw)):
                yield self._whole(text) if alone else ids

    def _from_chunks(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of texts, put together from those of their distinct chunks."""
        distinct, places, edges = distinct_chunks(texts, _chunk_begins)
        parts = [self.ids[c] for c in distinct]
        flat = np.frombuffer(b"".join(parts), dtype="<u4")
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        begins = np.cumsum(lengths) - lengths
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(edges, edges[at] + _GATHERED, side="right")) - 1)
            own = places[edges[at] : edges[end]]
            ends = np.concatenate([[0], np.cumsum(lengths[own])])
            ids = flat[np.repeat(begins[own] - ends[:-1], lengths[own]) + np.arange(ends[-1])].tobytes()
            cuts = 4 * ends[edges[at : end + 1] - edges[at]]
            yield from (ids[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
            at = end


@lru_cache(maxsize=2)
def _loaded(definition: str) -> CachedTokenizer:
    """One tokenizer per Python worker and definition, kept between tasks."""
    return CachedTokenizer(definition)


class TokenEncoder:
    """Turns texts into token ids inside tasks: little-endian 32-bit integers, then ``end_id``.

    ``path`` is a tokenizers JSON file that the driver reads and broadcasts
    (a few megabytes), so executors need no copy of it. A null text counts as empty.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int | None = None):
        with open(path, encoding="utf-8") as f:
            self.definition = spark.sparkContext.broadcast(f.read())
        self.end = b"" if end_id is None else struct.pack("<I", end_id)

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        return (ids + self.end for ids in _loaded(self.definition.value).encode(texts))
