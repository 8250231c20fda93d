"""Byte-level helpers for Arrow batches of texts: bounded blocks of
concatenated UTF-8, word boundaries, and polynomial prefix hashes that give
the hash of any stretch of bytes in constant time.

All arithmetic is modulo 2**64, where the odd base has an inverse, so a prefix
sum of ``value[byte] * base**position`` can be shifted back to position zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once in a task; a single longer text is one block.
BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` for i < n."""
    up, down = _powers(1 << max(int(n - 1).bit_length(), 12))
    return up[:n], down[:n]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch into blocks of whole texts: (first row, bytes, offsets).

    ``offsets`` has one more entry than the block has texts; null counts as
    an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    flat = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(flat):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(flat))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums whose differences are hashes of stretches; length n + 1."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(max(len(data), 1))[0][: len(data)], out=sums[1:])
    return sums


def stretch_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes [start, end) of each stretch, equal for equal bytes."""
    return (sums[end] - sums[start]) * powers(len(sums))[1][start]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word, a maximal run of bytes that
    ``is_word`` (256 flags) marks, never crossing from one text to the next."""
    flags = np.zeros(len(data) + 2, np.int8)
    flags[1:-1] = is_word[data]
    before, after = flags[:-1].copy(), flags[1:].copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts = flags[1:] > before
    ends = flags[:-1] > after
    starts[inner] |= flags[1:][inner] > 0
    ends[inner] |= flags[:-1][inner] > 0
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return start, end, np.searchsorted(offsets, start, "right") - 1


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def byte_flags(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags, set for the bytes in the inclusive ranges."""
    flags = np.zeros(256, np.int8)
    for low, high in ranges:
        flags[low : high + 1] = 1
    return flags


# Runs of anything but ASCII white space.
NON_SPACE = 1 - byte_flags((0x20, 0x20), (0x09, 0x0D))
# Digits, lower-case letters and every byte of a non-ASCII character.
ALPHANUMERIC = byte_flags((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
