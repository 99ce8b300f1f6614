"""Vectorised 64-bit hashes of words and word shingles, for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection on 64-bit values that scatters close ones."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_BYTE_CODES = constants(256, 11)
_LENGTH_CODE = constants(1, 12)[0]


def _powers(n: int) -> np.ndarray:
    out = np.full(n, 0x5851F42D4C957F2D, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column's texts, one after another, and the offset of each text (nulls are empty)."""
    column = pa.array(column.to_pylist(), pa.large_binary()) if pa.types.is_string_view(column.type) else column
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _hash_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word [start, end) of the block."""
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    codes = _BYTE_CODES[_LOWER[data[np.repeat(starts, lengths) + within]]]
    codes *= _powers(int(lengths.max()))[within]
    return mix64(np.add.reduceat(codes, first) + lengths.astype(np.uint64) * _LENGTH_CODE)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word of every text, and the number of words in each text.

    Words are runs of bytes other than space, tab, line feed, vertical tab, form
    feed and carriage return; A-Z count as a-z. Memory beyond the input stays
    near a few dozen times BLOCK_BYTES, or the longest word.
    """
    data, offsets = utf8_buffer(column)
    word = ~_IS_SPACE[data]
    first_of_text = np.zeros(len(data) + 1, dtype=bool)
    first_of_text[offsets[:-1]] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | first_of_text[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | first_of_text[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, side="right")))
        out[at:to] = _hash_block(data, starts[at:to], ends[at:to])
        at = to
    return out, counts


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; a shorter text is one run, an empty one none."""
    hashes, counts = word_hashes(column)
    codes = constants(words + 1, 13)
    at = 0
    for n in counts.tolist():
        own = hashes[at : at + n]
        at += n
        if n == 0:
            yield own
            continue
        k = min(words, n)
        runs = own[: n - k + 1] * codes[0]
        for j in range(1, k):
            runs += own[j : n - k + 1 + j] * codes[j]
        yield np.unique(mix64(runs + codes[words : words + 1] * np.uint64(k)))
