"""Word splitting and hashing of whole batches of texts at once.

Texts arrive as Arrow columns.  Their bytes are scanned with a few NumPy passes:
a fold table maps every byte to its folded value, or to 0 where it separates
words, and each word gets a 64-bit polynomial hash taken from running sums.  Two
different words share a hash with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_MIX_A = np.uint64(0xFF51AFD7ED558CCD)
_MIX_B = np.uint64(0xC4CEB9FE1A85EC53)


def _fold_table(is_word) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if is_word(b):
            table[b] = b + 32 if 65 <= b <= 90 else b
    return table


#: Letters A-Z lower-cased; digits, letters and every non-ASCII character form words.
ALNUM_WORDS = _fold_table(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
#: Letters A-Z lower-cased; everything but ASCII white space forms words.
SPACED_WORDS = _fold_table(lambda b: b not in (9, 10, 11, 12, 13, 32))
# A zero byte is part of a word here, but 0 marks separators, so it takes a value no folded byte has.
SPACED_WORDS[0] = 65


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * _MIX_A
    h = (h ^ (h >> np.uint64(33))) * _MIX_B
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of the hash base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES)
            inverse = pow(_BASE, -1, 1 << 64)
            self.up = np.cumprod(np.r_[1, np.full(size - 1, _BASE, np.uint64)].astype(np.uint64), dtype=np.uint64)
            self.down = np.cumprod(np.r_[1, np.full(size - 1, inverse, np.uint64)].astype(np.uint64), dtype=np.uint64)


_POWERS = _Powers()


class Words(NamedTuple):
    """Words of the consecutive texts ``first .. first + len(bounds) - 2`` of a batch.

    Text ``first + k`` owns the words ``bounds[k] .. bounds[k + 1] - 1``.  ``starts`` and ``ends``
    are byte positions in ``data``, in which that text begins at ``origins[k]``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, nulls as empty, and the n + 1 offsets between texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts of about ``SLICE_BYTES`` bytes; a longer text comes alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def hashed_words(texts: pa.Array | pa.ChunkedArray, fold: np.ndarray) -> Iterator[Words]:
    """The words of every text, slice by slice; a text without words has an empty range."""
    data, offsets = text_bytes(texts)
    for i, j in slices(offsets):
        begin = offsets[i : j + 1] - offsets[i]
        part = data[offsets[i] : offsets[j]]
        folded = fold[part]
        inside = folded != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = begin[1:-1]
        edges = edges[(edges > 0) & (edges < len(part))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        _POWERS.reach(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(folded * _POWERS.up[: len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _POWERS.down[starts])
        yield Words(i, np.searchsorted(starts, begin), hashes, starts, ends, begin[:-1], part)


def word_hashes(text: str, fold: np.ndarray) -> np.ndarray:
    """The hashes of one text's words."""
    return np.concatenate([w.hashes for w in hashed_words(pa.array([text]), fold)] or [np.zeros(0, np.uint64)])


class HashFlags:
    """A quick, one-sided membership test: ``False`` proves that a hash is not in the set."""

    def __init__(self, hashes: np.ndarray, bits: int = 20) -> None:
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, bool)
        self.table[np.asarray(hashes, np.uint64) >> self.shift] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return self.table[hashes >> self.shift]
