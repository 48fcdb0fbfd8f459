"""Vectorised word and shingle hashing over Arrow string columns.

A word is a maximal run of bytes other than ASCII white space, compared with
A-Z in lower case. Hashes are 64-bit polynomials modulo 2**64 over a fixed
random table of byte values; two different words or shingles collide with a
chance of about 2**-64, which the callers accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes of text that one vectorised step handles, unless one text is longer.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(2718).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = _byte_values()
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2**bits of each."""
    inverse = pow(_BASE, -1, 2**64)
    ones = np.ones(1, dtype=np.uint64)
    return tuple(np.concatenate([ones, np.cumprod(np.full(2**bits - 1, base, dtype=np.uint64))])
                 for base in (_BASE, inverse))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text, plus the end; a
    null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(data: np.ndarray, offsets: np.ndarray,
           most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``most`` bytes together, or of one text."""
    start = 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1
        end = max(end, start + 1)
        yield start, end
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the offset of each text's first word."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    # Words end at the end of a text, too.
    begins = inside[1:-1] & ~inside[:-2]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] |= inside[1:-1][edges]
    starts = np.flatnonzero(begins)
    ends = inside[1:-1] & ~inside[2:]
    lasts = offsets[1:][np.diff(offsets) > 0] - 1
    ends[lasts] |= inside[1:-1][lasts]
    ends = np.flatnonzero(ends) + 1
    power, inverse = _powers(max(19, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray,
                   width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` words of a text, repeated ones
    included, and the offset of each text's first shingle. A text with fewer
    words has its whole sequence as one shingle, a text without words none."""
    counts = np.diff(first)
    n = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(n)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    rolled = np.zeros(len(words), dtype=np.uint64)
    factor = 1
    for k in range(width):
        rolled += padded[k:k + len(words)] * np.uint64(factor)
        factor = factor * _WORD_BASE % 2**64
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], n)
    out = rolled[at]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        total = sum(int(w) * pow(_WORD_BASE, k, 2**64)
                    for k, w in enumerate(words[first[i]:first[i + 1]]))
        out[offsets[i]] = (total + int(counts[i])) % 2**64
    return mix(out), offsets


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = utf8(texts)
    for start, end in blocks(data, offsets):
        own = offsets[start:end + 1]
        hashes, at = shingle_hashes(*word_hashes(data[own[0]:own[-1]], own - own[0]), width)
        for i in range(end - start):
            one = np.sort(hashes[at[i]:at[i + 1]])
            yield one[np.concatenate([[True], one[1:] != one[:-1]])] if len(one) else one
