"""Token counts of whole texts for a SentencePiece model, by looking up word lengths.

A piece never continues past the start of white space, so a text has as many
tokens as its space-led words together. Word lengths come from two tiers:
a broadcast table of the words that are frequent in these texts, then a cache
in each Python worker; only words in neither are encoded. The frequent words
are measured first: every task counts its own words and reports just those
that make up a ten-thousandth of them, so the words themselves are never
shuffled and the table has at most ten thousand entries.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvium.llm.chunks import distinct_chunks, grouped, small_parts
from pluvium.runtime import fresh_dir, write_and_read

CACHED_WORDS = 600_000
FREQUENT_PART = 10_000  # a word is frequent if at least one in so many is that word
_COUNTED_WORDS = 200_000
_LONGEST_CACHED = 48
_MARK = "▁"  # how SentencePiece writes a space


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def splits_at_spaces(processor) -> bool:
    """Whether words can be counted apart: spaces are kept and no piece spans the start of one."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any(re.search(f"[^{_MARK}]{_MARK}", p) for p in pieces):
        return False
    return len(processor.encode("a  b ")) > len(processor.encode("a b")) and processor.encode("a")[:1] == processor.encode("a b")[:1]


def _spaced(text: str) -> bytes:
    """A text as the library reads it: with a space before it, and the library's own mark as a space."""
    return f" {text}".replace(_MARK, " ").encode("utf-8")


def _word_begins(data: np.ndarray) -> np.ndarray:
    """Where white space begins."""
    space = data == ord(" ")
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = space[1:] & ~space[:-1]
    return begins


def _task_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent words of one task's texts with their counts, and the number of all its words without a word.

    Rare words are forgotten, and counted anew, whenever too many are held.
    """
    counts, total = Counter(), 0
    for texts, in small_parts(batches):
        for group in grouped([t for t in texts if t]):
            words, places, _ = distinct_chunks([_spaced(t) for t in group], _word_begins)
            total += len(places)
            counts.update({w: n for w, n in zip(words, np.bincount(places).tolist()) if len(w) <= _LONGEST_CACHED})
            if len(counts) > _COUNTED_WORDS:
                counts = Counter(dict(counts.most_common(_COUNTED_WORDS // 2)))
    frequent = [(w, n) for w, n in counts.items() if n * FREQUENT_PART >= total]
    words, numbers = [None, *(w for w, _ in frequent)], [total, *(n for _, n in frequent)]
    yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(numbers, pa.int64())], ["word", "n"])


def frequent_words(docs: DataFrame, model: bytes, text: str = "text") -> dict[bytes, int]:
    """Token counts of the words that make up a ten-thousandth or more of all words of ``docs``."""
    processor = _processor(model)
    if not splits_at_spaces(processor):
        return {}
    counted = docs.select(text).mapInArrow(_task_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = write_and_read(counted, fresh_dir(docs.sparkSession, "frequent-words"))
    total = counted.where("word is null").agg(F.sum("n")).first()[0] or 0
    rows = counted.where(F.col("word").isNotNull() & (F.col("n") * FREQUENT_PART >= total)).collect()
    words = [bytes(r["word"]) for r in rows if r["word"] != b" "]
    return dict(zip(words, map(len, processor.encode([w[1:].decode("utf-8") for w in words]))))


class WordCounter:
    """Counts tokens exactly as the model's library does."""

    def __init__(self, model: bytes, frequent: dict[bytes, int], cached_words: int = CACHED_WORDS):
        self.processor = _processor(model)
        self.by_word = splits_at_spaces(self.processor)
        self.frequent = frequent
        self.cached_words = cached_words
        self.cache: dict[bytes, int] = {}
        self.space = len(self.processor.encode("a ")) - len(self.processor.encode("a"))

    def _lengths(self, words: list[bytes]) -> np.ndarray:
        """Token counts of distinct space-led words: looked up in either tier, or else encoded."""
        found = [self.frequent.get(w) or self.cache.get(w) for w in words]
        new = [w for w, n in zip(words, found) if n is None]
        # The library itself puts a space before each text.
        encoded = self.processor.encode([w[1:].decode("utf-8") for w in new], num_threads=1)
        counts = {w: self.space if w == b" " else len(ids) for w, ids in zip(new, encoded)}
        if len(self.cache) + len(counts) > self.cached_words:
            self.cache.clear()
        self.cache.update((w, n) for w, n in counts.items() if len(w) <= _LONGEST_CACHED)
        return np.array([counts[w] if n is None else n for w, n in zip(words, found)], dtype=np.int64)

    def count(self, texts: Sequence[str | None]) -> Iterator[int]:
        """The number of tokens of each text, in order; a null text has none."""
        for group in grouped([t or "" for t in texts]):
            if not self.by_word:
                yield from map(len, self.processor.encode(group, num_threads=1))
                continue
            raw = [_spaced(t) if t else b"" for t in group]
            words, places, edges = distinct_chunks(raw, _word_begins)
            before = np.concatenate([[0], np.cumsum(self._lengths(words)[places])])
            yield from np.diff(before[edges]).tolist()


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> WordCounter:
    """One counter per Python worker and model, kept between tasks."""
    return WordCounter(model, {})


def count_tokens(docs: DataFrame, model_path: str, limit: int, text: str = "text") -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) to every row.

    A null or empty text counts 0 of both. Rows, repeats and other columns
    stay as they are; columns of the three added names are replaced.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    context = docs.sparkSession.sparkContext
    shared, table = context.broadcast(model), context.broadcast(frequent_words(docs, model, text))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _loaded(shared.value)
        counter.frequent = table.value
        for texts in batches:
            yield pd.Series(list(counter.count(texts.tolist())), dtype="int64")

    counted = docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_tokens": n_tokens(F.col(text)),
    })
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
