"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and U+0009 to U+000D, with A-Z lowered.
A document's set holds the distinct hashes of its five-word windows; a text of one
to four words has one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry at the end)."""
    lowered = _LOWER[data]
    inside = ~_SPACE[lowered]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    bounds = np.searchsorted(starts, offsets)
    at = np.arange(len(data), dtype=np.int64)
    at -= np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else np.concatenate(
        [at[: starts[0]], np.repeat(starts, np.diff(np.append(starts, len(data))))]
    )
    codes = _BYTE_CODES[lowered] * _powers(int(at.max()) + 1)[at]
    codes[~inside] = 0
    return mix(np.add.reduceat(codes, starts)), bounds


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, joined, and where each text's set begins."""
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    sets, sizes = [], np.zeros(len(counts) + 1, dtype=np.int64)
    if len(words) >= width:
        windows = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for k in range(width):
            windows = mix(windows * _BASE + words[k : k + len(windows)])
    for i, n in enumerate(counts.tolist()):
        if n >= width:
            found = np.unique(windows[bounds[i] : bounds[i + 1] - width + 1])
        elif n:
            whole = np.uint64(n)
            for w in words[bounds[i] : bounds[i + 1]]:
                whole = mix(np.array([whole], dtype=np.uint64) * _BASE + w)[0]
            found = np.array([whole], dtype=np.uint64)
        else:
            continue
        sets.append(found)
        sizes[i + 1] = len(found)
    return np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64), np.cumsum(sizes)


def common_count(left: np.ndarray, right: np.ndarray) -> int:
    """Size of the intersection of two sorted sets of hashes."""
    if len(left) > len(right):
        left, right = right, left
    at = np.searchsorted(right, left)
    at[at == len(right)] = 0
    return int(np.count_nonzero(right[at] == left)) if len(right) else 0
