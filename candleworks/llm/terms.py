"""Terms of whole texts, counted with array operations on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candleworks.llm.text_bytes import text_slices

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Bytes that stand in terms; every character outside ASCII counts as a letter.
LETTERS = (_BYTES >= 128) | ((_LOWER >= 97) & (_LOWER <= 122))
LETTERS_AND_DIGITS = LETTERS | ((_BYTES >= 48) & (_BYTES <= 57))


class TermCounts(NamedTuple):
    """Counts of a run of texts: one entry per text and distinct term, texts in order."""

    first: int  # the run's first text
    n_texts: int
    terms: pa.Array  # distinct terms of the run
    text: np.ndarray  # text number within the run
    term: np.ndarray  # index into `terms`
    count: np.ndarray


def count_terms(texts: pa.Array, in_term: np.ndarray, slice_bytes: int = 1 << 21) -> Iterator[TermCounts]:
    """Count maximal runs of `in_term` bytes in each text, A to Z lower-cased; nulls have none."""
    for first, data, offsets in text_slices(texts, slice_bytes):
        data, n_texts = _LOWER[data], len(offsets) - 1
        inside = in_term[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        # Terms lie side by side once all other bytes are dropped.
        ends = np.append(np.cumsum(inside)[starts] - 1, inside.sum()) if len(starts) else np.zeros(1)
        found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside])]).dictionary_encode()
        size = max(1, len(found.dictionary))
        text = np.searchsorted(offsets, starts, side="right") - 1
        keys, counts = np.unique(text * size + found.indices.to_numpy(), return_counts=True)
        yield TermCounts(first, n_texts, found.dictionary.cast(pa.binary()).cast(pa.string()), keys // size, keys % size, counts)
