"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np

WORDS = 5
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(n: int, base: int = BASE) -> np.ndarray:
    """1, base, base**2 ... base**n, modulo 2**64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = powers(256)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words, A-Z in lower case.

    Words are parted by spaces, tabs and line ends. A text with fewer words has its whole
    sequence as one shingle; without words the set is empty.
    """
    data = np.frombuffer((text or "").encode(errors="replace").translate(LOWER), np.uint8)
    inside = np.concatenate([[False], ~((data == 32) | ((data >= 9) & (data <= 13))), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = data[inside[1:-1]]
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    weights = _POWERS if lengths.max() <= 256 else powers(int(lengths.max()))
    words = mixed(np.add.reduceat(_BYTE[letters] * weights[place], firsts))
    size = min(WORDS, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mixed((out ^ words[k:k + n]) * np.uint64(BASE))
    return np.unique(out)
