"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language by rank. A text
gets the language whose profile is nearest to its own by out-of-place
distance: how far each of the text's n-grams lies from its rank in the
profile, with the profile's length for one that is not there.

Profiles are counted over all training rows; only the profiles themselves, a
few hundred n-grams per language, reach the driver and the workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvium.llm.chunks import small_parts

UNKNOWN = "und"
_LETTERS: list[np.ndarray] = []
_BITS = np.int64(21)  # enough for any code point
_SEGMENT = 1 << 20  # characters of a text handled at a time
_HELD = 1 << 19  # n-grams of single texts held before they are added up


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter; built once per worker."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter(map(str.isalpha, map(chr, range(0x110000))), dtype=bool, count=0x110000))
    return _LETTERS[0]


def _segments(text: str) -> Iterator[str]:
    """A long text in parts of bounded memory that never end within a word."""
    at = 0
    while at < len(text):
        end = at + _SEGMENT
        while end < len(text) and text[end].isalpha():
            end += 1
        yield text[at:end]
        at = end


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters of a whole text, and their counts.

    Words are lower-cased runs of letters with a space on either side. An
    n-gram is one number holding its code points.
    """
    parts = []
    for part in _segments(text or ""):
        points = np.frombuffer(part.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        points = np.concatenate([[32], np.where(_is_letter()[points], points, 32), [32]]).astype(np.int64)
        space = points == 32
        keep = ~space
        keep[1:] |= ~space[:-1]
        points, space = points[keep], space[keep]
        if len(points) < 2:
            continue
        points, space = np.concatenate([[32], points]), np.concatenate([[True], space])
        two = points[:-1] << _BITS | points[1:]
        three = two[:-1] << _BITS | points[2:]
        codes = np.concatenate([points[~space], two[~(space[:-1] & space[1:])], three[~space[1:-1]]])
        parts.append(np.unique(codes, return_counts=True))
    if len(parts) == 1:
        return parts[0]
    return _summed(parts)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts of n-grams from several sources."""
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    counts = np.bincount(where, weights=np.concatenate([n for _, n in parts]), minlength=len(codes))
    return codes, counts.astype(np.int64)


def _ranked(codes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent n-grams, most frequent first, equal counts by code."""
    return codes[np.argsort(-counts, kind="stable")[:length]]


@dataclass(frozen=True)
class Profiles:
    """Rank of every profile n-gram in every language."""

    languages: list[str]
    codes: np.ndarray  # sorted
    ranks: np.ndarray  # one row per n-gram, one column per language
    length: int

    @classmethod
    def of(cls, ranked: dict[str, list[int]], length: int) -> Profiles:
        languages = sorted(ranked)
        codes = np.unique(np.array([c for codes in ranked.values() for c in codes], dtype=np.int64))
        ranks = np.full((len(codes), len(languages)), length, dtype=np.int64)
        for column, language in enumerate(languages):
            ranks[np.searchsorted(codes, ranked[language]), column] = np.arange(len(ranked[language]))
        return cls(languages, codes, ranks, length)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and, from 0 to 1, how much nearer it is than the next."""
        own = _ranked(*ngrams(text), self.length)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        ranks = np.where((self.codes[at] == own)[:, None], self.ranks[at], self.length)
        places = np.arange(len(own))[:, None]
        distances = np.where(ranks < self.length, np.abs(ranks - places), self.length).sum(axis=0)
        best = int(np.argmin(distances))
        nearest = distances[best]
        next_best = np.delete(distances, best).min() if len(distances) > 1 else self.length * len(own)
        return self.languages[best], float((next_best - nearest) / max(next_best, 1))


def learn_profiles(examples: DataFrame, length: int = 400) -> Profiles:
    """Profiles of the languages in ``examples`` (text, lang) over all their rows; a null lang is left out.

    No example at all gives profiles without languages, which predict ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list] = {}
        held = 0
        for langs, texts in small_parts(batches):
            for lang, text in zip(langs, texts):
                found = ngrams(text)
                totals.setdefault(lang, []).append(found)
                held += len(found[0])
                if held >= _HELD:
                    totals, held = {name: [_summed(parts)] for name, parts in totals.items()}, 0
        for lang, parts in totals.items():
            codes, counts = _summed(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes), pa.array(counts)], ["lang", "code", "n"])

    counted = examples.where("lang is not null").select("lang", "text").mapInArrow(count, "lang string, code long, n long")
    totals = counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= length).orderBy("lang", "rank").collect()
    ranked: dict[str, list[int]] = {}
    for row in top:
        ranked.setdefault(row["lang"], []).append(row["code"])
    return Profiles.of(ranked, length)


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row, judged by its whole text.

    A text that is null or has no letters gets ``und`` and 0. Equal distances
    go to the first language by name. Columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(map(shared.value.predict, texts), columns=["lang_pred", "score"])

    named = docs.withColumn("_language", predict(F.col(text)))
    return named.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
