"""Minimal perfect hashes: a set of n strings numbered 0 to n - 1, with the strings stored.

Strings are placed by hash into a bit table of their own number; those that meet go on to
the next, smaller table. A string's number is how many bits stand before its own. The
strings are kept in that order, so any other string is told apart by comparison.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from revlens.llm.shingles import mixed

LEVELS = 40


class PerfectHash:
    def __init__(self, keys: list[bytes]):
        """``keys`` must be distinct. Another seed is tried if two keys never part."""
        for seed in count():
            hashes = self._hashes(keys, seed)
            self.seed, self.tables, order = seed, [], []
            rest = np.arange(len(keys))
            for level in range(LEVELS):
                if not len(rest):
                    break
                places = self._places(hashes[rest], level, len(rest))
                alone = np.bincount(places, minlength=len(rest)) == 1
                settled = alone[places]
                order.append(rest[settled][np.argsort(places[settled])])
                self.tables.append((np.packbits(alone), len(rest)))
                rest = rest[~settled]
            if not len(rest):
                break
        placed = np.concatenate(order) if order else np.empty(0, np.int64)
        self.keys = pa.array([keys[i] for i in placed], pa.large_binary())

    def __len__(self) -> int:
        return len(self.keys)

    @staticmethod
    def _hashes(keys: list[bytes], seed: int) -> np.ndarray:
        return np.fromiter((xxh3_64_intdigest(k, seed) for k in keys), np.uint64, len(keys))

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def _opened(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each table's bits, and the number that each set bit stands for."""
        if "_numbers" not in self.__dict__:
            self._numbers, before = [], 0
            for packed, size in self.tables:
                bits = np.unpackbits(packed, count=size).astype(bool)
                self._numbers.append((bits, before + np.cumsum(bits, dtype=np.int32) - 1))
                before += int(bits.sum())
        return self._numbers

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_numbers"}

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The number of each key, -1 for those outside the set."""
        found = np.full(len(keys), -1, np.int64)
        hashes, rest = self._hashes(keys, self.seed), np.arange(len(keys))
        for level, (bits, numbers) in enumerate(self._opened()):
            places = self._places(hashes[rest], level, len(bits))
            hit = bits[places]
            found[rest[hit]] = numbers[places[hit]]
            rest = rest[~hit]
        at = np.flatnonzero(found >= 0)
        same = pc.equal(self.keys.take(pa.array(found[at])), pa.array([keys[i] for i in at], pa.large_binary()))
        found[at[~same.to_numpy(zero_copy_only=False).astype(bool)]] = -1
        return found
