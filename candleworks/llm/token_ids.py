"""Token ids of whole texts by the `tokenizers` library, with repeated words encoded once.

Byte-level and word-end BPE never merge across the place where a word ends and white
space or punctuation begins, so a text's ids are those of its pieces in a row. Texts
are cut at such places, and only pieces that a worker has not met go to the library.
"""

from __future__ import annotations

import functools
import json
import os
import re
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

KEPT_BYTES = 4_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
# ASCII punctuation without "|", which stands inside the names of special tokens.
_MARK = np.zeros(256, dtype=bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "|"]] = True
_SOLID = ~_SPACE
_SOLID[128:] = False
_LATIN = 0xC3  # lead byte of the accented Latin letters, none of which is white space


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text, at white space after a word, at punctuation after a letter."""
    accented = np.zeros(len(data), dtype=bool)
    accented[1:] = data[:-1] == _LATIN
    starts = np.zeros(len(data), dtype=bool)
    starts[1:] = _SPACE[data[1:]] & (_SOLID[data] | accented)[:-1]
    accented &= (data != 0x97) & (data != 0xB7)  # the signs for times and divided by
    starts[1:] |= _MARK[data[1:]] & (_LETTER[data] | accented)[:-1]
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(starts)


# One word of plain or accented Latin letters, with or without the space before it.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
_JOINED_WORDS = 64


def _byte_characters() -> str:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class WordModel:
    """A tokenizer's merges alone, for single words whose normal form and spelling are known beforehand.

    Normalising and splitting cost the library more than merging does, and leave one word
    one word. So words are spelled here, many in a row with a bar between them, and only
    merged by the library. `of` gives None for tokenizers whose spelling isn't byte-level.
    """

    def __init__(self, merges: Tokenizer, spaced: bool, lower: bool):
        self._merges, self._spaced, self._lower = merges, spaced, lower
        self._bar = merges.encode("|").ids[0]
        self._characters = _byte_characters()

    @classmethod
    def of(cls, definition: str, whole: Tokenizer) -> WordModel | None:
        parts = json.loads(definition)
        split = {"type": "Split", "pattern": {"String": "|"}, "behavior": "Isolated", "invert": False}
        parts |= {"normalizer": None, "pre_tokenizer": split, "post_processor": None, "added_tokens": []}
        merges = Tokenizer.from_str(json.dumps(parts))
        if parts["model"].get("type") != "BPE" or len(merges.encode("|").ids) != 1:
            return None
        samples = [" Größe", "Été", " where", "Xyzzy", " ÀÖØÞßöøÿ", " I"]
        expected = [whole.encode(s, add_special_tokens=False).ids for s in samples]
        for spaced, lower in ((True, False), (False, True), (False, False), (True, True)):
            model = cls(merges, spaced, lower)
            ids, sizes = model.encode([s.encode() for s in samples])
            if np.array_equal(ids, list(chain.from_iterable(expected))) and sizes.tolist() == list(map(len, expected)):
                return model
        return None

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        rows = []
        for first in range(0, len(words), _JOINED_WORDS):
            row = b"|".join(words[first : first + _JOINED_WORDS])
            if not self._spaced:
                row = row.replace(b" ", b"")
            if self._lower:
                row = row.decode().lower().encode()
            rows.append(row.decode("latin-1").translate(self._characters) + "|")
        found = self._merges.encode_batch_fast(rows, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable([e.ids for e in found]), dtype=np.uint32)
        bars = np.flatnonzero(ids == self._bar)
        return np.delete(ids, bars), np.diff(bars, prepend=-1) - 1


class TextEncoder:
    """Encodes texts with one tokenizer; remembers pieces up to `kept_bytes` of them."""

    def __init__(self, definition: str, kept_bytes: int = KEPT_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._words = WordModel.of(definition, self._tokenizer)
        self._kept_bytes = kept_bytes
        self._forget()

    def _forget(self) -> None:
        self._codes: dict[bytes, int] = {}
        self._bytes = 0
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1 << 16, dtype=np.int64)
        self._used = 0

    def _learn(self, pieces: list[bytes]) -> None:
        words = [p for p in pieces if _WORD.fullmatch(p)] if self._words else []
        if words:
            self._keep(words, *self._words.encode(words))
            pieces = [p for p in pieces if p not in self._codes]
        for first in range(0, len(pieces), 4096):
            part = pieces[first : first + 4096]
            found = [e.ids for e in self._tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False)]
            self._keep(part, np.fromiter(chain.from_iterable(found), dtype=np.uint32), np.array([len(ids) for ids in found]))

    def _keep(self, pieces: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        known = len(self._codes) + 1
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while known + len(pieces) > len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[self._used : self._used + len(ids)] = ids
        self._ends[known : known + len(pieces)] = self._used + np.cumsum(sizes)
        self._codes.update(zip(pieces, range(known, known + len(pieces))))
        self._used += len(ids)
        self._bytes += sum(map(len, pieces))

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as joined UTF-8 bytes and offsets, `end_id` after each text.

        Returns all ids in order and where each text's ids begin, with one more entry at the end.
        """
        if self._bytes > self._kept_bytes:
            self._forget()
        starts = piece_starts(data, offsets)
        ends = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        codes = np.fromiter(map(self._codes.get, distinct, repeat(0)), dtype=np.int64, count=len(distinct))
        new = np.flatnonzero(codes == 0)
        if len(new):
            self._learn(distinct[new].tolist())
            codes[new] = [self._codes[p] for p in distinct[new]]
        codes = codes[pieces.indices.to_numpy()]
        begins = self._ends[codes - 1]
        sizes = self._ends[codes] - begins
        after = np.concatenate([[0], np.cumsum(sizes)])
        bounds = after[np.searchsorted(starts, offsets)] + np.arange(len(offsets))
        ids = np.full(int(bounds[-1]), end_id, dtype=np.uint32)
        body = np.ones(len(ids), dtype=bool)
        body[bounds[1:] - 1] = False
        ids[np.flatnonzero(body)] = self._ids[np.arange(int(after[-1])) + np.repeat(begins - after[:-1], sizes)]
        return ids, bounds


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """This worker's encoder for a tokenizer definition (the JSON text of its file)."""
    return TextEncoder(definition)
