"""Minimal perfect hashing of whole numbers, in numpy.

Keys are hashed into a table of bits, twice as many as there are keys. Keys that are alone at their bit stay, the
others go on to a further table. A key's place is the number of set bits before its own, so n keys take the
places 0 to n - 1 at about four bits each. Keys outside the set get some place, or none; compare the stored key.
"""

from __future__ import annotations

import numpy as np

ONE, SIX, REST = np.uint64(1), np.uint64(6), np.uint64(63)


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A different, evenly spread 64-bit hash of each key for every level."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(level + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        """`keys` must differ from each other."""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            words = len(keys) // 32 + 1
            at = mixed(keys, len(self.levels)) % np.uint64(64 * words)
            alone = np.bincount(at.astype(np.int64), minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            before = placed + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            self.levels.append((bits, before))
            placed += int(alone.sum())
            keys = keys[~alone[at.astype(np.int64)]]
        self.size = placed

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for some of the keys outside the set."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            at = mixed(keys[left], level) % np.uint64(64 * len(bits))
            word, bit = (at >> SIX).astype(np.int64), at & REST
            found = (bits[word] >> bit) & ONE == ONE
            lower = bits[word[found]] & ((ONE << bit[found]) - ONE)
            out[left[found]] = before[word[found]] + np.bitwise_count(lower)
            left = left[~found]
        return out
