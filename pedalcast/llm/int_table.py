"""A hash table from integers to integers that looks up whole arrays."""

from __future__ import annotations

import numpy as np

ABSENT = np.int32(0x7FFFFFFF)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)


class IntTable:
    """Values of 64-bit keys; any key but 2**64 - 1. Colliding keys lie in the next free places."""

    def __init__(self, known: dict[int, int]):
        keys, values = np.fromiter(known.keys(), np.uint64, len(known)), np.fromiter(known.values(), np.int32, len(known))
        bits = max(4, len(known).bit_length() + 2)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, _FREE), np.full(1 << bits, ABSENT)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == _FREE
            _, first = np.unique(slots, return_index=True)
            placed = np.zeros(len(keys), bool)
            placed[first] = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _MIX >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or ``ABSENT``."""
        slots = self._slots(keys)
        there = self.keys[slots]
        found = np.where(there == keys, self.values[slots], ABSENT)
        at = np.flatnonzero((there != keys) & (there != _FREE))
        slots, wanted, flat = slots.ravel()[at], keys.ravel()[at], found.ravel()
        while len(at):
            slots = (slots + 1) & self.mask
            there = self.keys[slots]
            hit, open_ = there == wanted, (there != wanted) & (there != _FREE)
            flat[at[hit]] = self.values[slots[hit]]
            at, slots, wanted = at[open_], slots[open_], wanted[open_]
        return flat.reshape(keys.shape)
