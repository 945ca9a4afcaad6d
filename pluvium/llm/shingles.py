"""Word shingles of whole texts as sorted sets of 64-bit hashes, computed a batch at a time.

Words are runs of characters other than ASCII white space, compared with A-Z
lower-cased. Texts are hashed as one byte buffer with vectorised arithmetic,
a segment at a time, so memory stays bounded for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from pluvium.llm.chunks import grouped

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _byte_codes() -> np.ndarray:
    """A fixed random 64-bit code per byte; white space is 0, A-Z share the codes of a-z."""
    codes = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, _SEGMENT + 4096), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(29))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start position of every word in a byte buffer."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + _SEGMENT)
        while end < len(data) and not _SPACE[data[end]]:  # never cut a word
            ahead = np.flatnonzero(_SPACE[data[end : end + _SEGMENT]])
            end = end + int(ahead[0]) if len(ahead) else min(len(data), end + _SEGMENT)
        part = data[at:end]
        word = ~_SPACE[part]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        first = np.flatnonzero(begins)
        if len(first):
            up, down = _power_table(len(part))
            sums = np.add.reduceat(_CODES[part] * up[: len(part)], first)
            hashes.append(mix64(sums * down[first]))
            starts.append(first + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``size``-word shingle hashes of each text, in order.

    A text with fewer words gives its whole word sequence as one shingle; a
    null text or one without words gives an empty set.
    """
    for part in grouped([t or "" for t in texts], _SEGMENT):  # short texts together, so that each pass has enough to do
        group = [t.encode("utf-8", "surrogatepass") for t in part]
        words, starts = _word_hashes(np.frombuffer(b"\n".join(group), dtype=np.uint8))
        edges = np.cumsum([0] + [len(g) + 1 for g in group])
        cuts = np.searchsorted(starts, edges)
        grams = words.copy()
        for k in range(1, size):
            grams[:-k] = mix64(grams[:-k] * np.uint64(_BASE) + words[k:])
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            elif b > a:
                whole = words[a : a + 1]
                for k in range(a + 1, b):
                    whole = mix64(whole * np.uint64(_BASE) + words[k : k + 1])
                yield whole
            else:
                yield np.empty(0, np.uint64)
