"""Words of whole Arrow text columns as 64-bit digests, without a Python object per word."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; the arrays below take about 40 times as much.  One longer text is handled alone.
SLICE_BYTES = 3 << 20
#: Longer words, in bytes, get a cryptographic digest.
LONG_WORD = 64

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power(n: int, up: bool) -> np.ndarray:
    """The first n powers of the base, or of its inverse, modulo 2^64."""
    if len(_powers[up]) < n:
        steps = np.full(max(n, SLICE_BYTES), _BASE if up else pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = 1
        _powers[up] = np.cumprod(steps, dtype=np.uint64)
    return _powers[up][:n]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A digest of values[start:end] for each pair: a polynomial modulo 2^64 from running sums."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(len(values), True), out=total[1:])
    return _mixed((total[end] - total[start]) * _power(len(values) + 1, False)[start])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold up to SLICE_BYTES of text, one row at least."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32 if pa.types.is_string(texts.type) else np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, min(end, len(texts))
        row = end


def hashed_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The digest of every word, and the number of words before each text and after the last.

    A word is a run of bytes other than the six ASCII white-space characters.
    A null text has none.
    """
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32 if pa.types.is_string(texts.type) else np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_WHITE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    for edges, at in ((first, offsets[:-1]), (last, offsets[1:] - 1)):
        at = at[(at >= 0) & (at < len(data))]
        edges[at] = inside[at]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    data = _LOWER[data] if fold_case else data
    words = _runs(data.astype(np.uint64) + np.uint64(1), start, end)
    # Long words with a regular pattern can share a polynomial digest.
    for i in np.flatnonzero(end - start > LONG_WORD):
        words[i] = int.from_bytes(hashlib.blake2b(data[start[i]:end[i]], digest_size=8).digest(), "little")
    return words, np.searchsorted(start, offsets)


def hashed_windows(words: np.ndarray, length: int) -> np.ndarray:
    """The digest of the ``length`` words that start at each word; 0 where the array ends before."""
    out = np.zeros(len(words), np.uint64)
    if len(words) >= length:
        start = np.arange(len(words) - length + 1)
        out[:len(start)] = _runs(words, start, start + length)
    return out


def words_left(first: np.ndarray) -> np.ndarray:
    """For each word, how many words its text still has from there on."""
    return np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
