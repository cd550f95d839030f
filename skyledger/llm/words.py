"""Words of a batch of texts as NumPy arrays.

Python tasks receive texts as Arrow columns. These helpers find and hash all
words of such a column at once, on its bytes, without making a Python string
per word. A word is a longest run of ASCII letters, ASCII digits and non-ASCII
characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once: the arrays made from them take about 50 times as much.
CHUNK_BYTES = 512 << 10

#: Each byte's lower-case value, 0 for bytes between words.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32
FOLDED[:0x30] = FOLDED[0x3A:0x41] = FOLDED[0x5B:0x61] = FOLDED[0x7B:0x80] = 0

#: Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """Words in text order: hash and text of each, and the number of words per text."""

    hashes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @property
    def places(self) -> np.ndarray:
        """Position of each word within its own text."""
        return np.arange(len(self.rows)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after the other, and where each begins; null counts as empty."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    if not len(filled) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """The column in slices of about ``limit`` bytes; a longer text is a slice of its own."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + limit, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _base_powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the texts whose bytes and beginnings are given."""
    folded = FOLDED[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), counts)
    hashes = np.add.reduceat(folded * _base_powers(_BASE, len(data)), starts)
    hashes *= _base_powers(pow(_BASE, -1, 1 << 64), len(data))[starts]
    return Words(mix(hashes), np.repeat(np.arange(len(counts)), counts), counts)


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``width`` words; a shorter text is one run."""
    starts = np.flatnonzero(words.places <= np.maximum(words.counts - width, 0)[words.rows])
    rows, total = words.rows[starts], np.zeros(len(starts), np.uint64)
    for step in range(width):
        at = np.minimum(starts + step, len(words.rows) - 1)
        same = (words.rows[at] == rows) & (starts + step < len(words.rows))
        total = total * np.uint64(_BASE) + np.where(same, words.hashes[at], np.uint64(step))
    return mix(total), rows
