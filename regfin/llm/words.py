"""Hashes of all words of many texts at once, on the bytes of an Arrow column."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_BYTES = _RANDOM.integers(1, 2 ** 64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2 ** 64)
_POWERS: dict[int, np.ndarray] = {}
KEPT_POWERS = 1 << 18

#: Bytes that end a word: white space only, or everything but letters, digits and non-ASCII characters.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
MARKS = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers (the finishing steps of common hash functions)."""
    x = x + np.uint64(salt * 0xD1342543DE82EF95 % 2 ** 64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int, base: int = _STEP) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n or more."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(1 << max(n - 1, 1).bit_length(), np.uint64(base))
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= KEPT_POWERS:  # longer tables are quickly made again, and workers live long
            _POWERS[base] = known
    return known


def word_hashes(data: np.ndarray, offsets: np.ndarray, ends: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts that lie in ``data`` between ``offsets``.

    Returns the hashes in order, where each word starts in ``data``, and for
    each text where its words start among them (one entry more than texts).
    ``ends`` tells which bytes separate words. A-Z count as a-z.
    """
    inside = ~ends[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if len(starts) == 0:
        return np.empty(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    values = _BYTES[data]
    values *= powers(len(data))[:len(data)]
    values[~inside] = 0
    sums = np.add.reduceat(values, starts)
    return mix(sums * powers(len(data), _BACK)[starts]), starts, np.searchsorted(starts, offsets)


def runs(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of consecutive hashes that begins at ``starts``."""
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    sums = np.add.reduceat(hashes * powers(len(hashes))[:len(hashes)], starts)
    return mix(sums * powers(len(hashes), _BACK)[starts], 1)
