"""Words, word hashes and shingles of whole texts as numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Texts are handled as UTF-8 bytes, so a
character outside ASCII is always part of a word.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20_240_607)
_BYTE = _RNG.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_bounds(data: bytes, is_space: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    flags = np.concatenate(([True], is_space[np.frombuffer(data, np.uint8)], [True]))
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, is_space: np.ndarray = _IS_SPACE) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    starts, ends = word_bounds(data, is_space)
    if not len(starts):
        return np.empty(0, np.uint64)
    codes = _BYTE[np.frombuffer(data, np.uint8)] * _powers(_BASE, len(data))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)))
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(data))[starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit Karp-Rabin hash per run of ``size`` consecutive words; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, len(hashes)), dtype=np.uint64)))
    return mix((total[size:] - total[:n]) * _powers(_INVERSE, n))


def shingle_set(data: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles; a shorter text is one shingle."""
    hashes = word_hashes(data)
    if not len(hashes):
        return hashes
    return np.unique(windows(hashes, min(size, len(hashes))))
