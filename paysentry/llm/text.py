"""Shared text helpers: word splitting rules, vectorised word hashes, Arrow access.

Words are hashed with a polynomial over their bytes, modulo 2**64, from running
sums; a whole Arrow batch is split and hashed in a few NumPy passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words end at ASCII white space; Java and RE2 read this pattern alike.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes hashed at a time, and texts taken at a time; bounds the arrays in memory.
BLOCK_BYTES = 1 << 22

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Lower-cases A-Z and turns every other ASCII character but digits into a space.
#: UTF-8 keeps the bytes of other characters at 128 and above, which stay.
FOLD_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def folded_words(text: str) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters, in UTF-8."""
    return text.encode().translate(FOLD_TABLE).split()


def _powers(base: np.uint64, n: int, cache: dict[int, np.ndarray]) -> np.ndarray:
    have = cache.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        cache[int(base)] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


_cache: dict[int, np.ndarray] = {}


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``codes[start:end]`` for each range; equal ranges hash alike."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes), _cache), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(codes) + 1, _cache)[starts])


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of an Arrow string column; nulls count as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``size`` bytes, one row at least."""
    _, offsets = string_buffers(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi
        lo = hi


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated words, and each text's range among them.

    ``lower`` lower-cases A-Z first. The second array has one entry more than the
    column: text ``i`` owns the words from entry ``i`` to entry ``i + 1``.
    """
    data, offsets = string_buffers(column)
    inside = _NOT_SPACE[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first], closes[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    codes, hashes, i = _LOWER_CODES if lower else _BYTE_CODES, np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + BLOCK_BYTES, "right")))
        hashes[i:j] = range_hashes(codes[data[lo : ends[j - 1]]], starts[i:j] - lo, ends[i:j] - lo)
        i = j
    return hashes, np.searchsorted(starts, offsets)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and start of every ``width``-word window, given each text's word range."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return owner, bounds[:-1][owner] + within
