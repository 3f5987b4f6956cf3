"""Vectorised 64-bit hashes of words and of fixed-width runs, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
# Random odd-looking value per byte, so that runs of small bytes don't hash to small numbers.
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit (a bijection)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def byte_values(data: bytes) -> np.ndarray:
    """One random 64-bit value per byte of ``data``."""
    return _BYTE_VALUES[np.frombuffer(data, np.uint8)]


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values; element ``i`` covers ``i .. i+width-1``.

    The polynomial hash of a run is put together from those of its halves, so the cost is
    ``log2(width)`` passes over the values.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    part, size, done, total = values.astype(np.uint64), 1, 0, None
    while True:
        if width & size:
            piece = part[done : done + n]
            total = piece if total is None else total * np.uint64(pow(_BASE, size, 1 << 64)) + piece
            done += size
        if done == width:
            return mix(total)
        part = part[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:]
        size *= 2


def word_hashes(words: np.ndarray | list[bytes]) -> np.ndarray:
    """Hash of each word, computed over the words' joined bytes in a few vectorised passes."""
    if not len(words):
        return np.empty(0, np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    values = byte_values(b"".join(words))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()) + 1, _BASE, np.uint64))
    return mix(np.add.reduceat(values * powers[place], starts) + lengths.astype(np.uint64))
