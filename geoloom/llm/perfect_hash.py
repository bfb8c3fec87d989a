"""A minimal perfect hash that maps ``n`` known keys to distinct slots from 0 to ``n - 1``.

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the number of set bits before its
own. This takes under four bits per key (Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable
minimal perfect hashing for massive key sets", 2017).
"""

import numpy as np

from geoloom.llm.arrays import sizes_to_offsets, mix64

ABSENT = -1

_BITS_PER_KEY = 2


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit ``keys``, stored in slot order to verify lookups."""

    def __init__(self, keys: np.ndarray):
        if (np.diff(np.sort(keys)) == 0).any():
            raise ValueError("the keys of a perfect hash must be distinct")
        levels, remaining_keys = [], keys
        while len(remaining_keys):
            size = 64 * (_BITS_PER_KEY * len(remaining_keys) // 64 + 1)
            positions = _places(remaining_keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            remaining_keys = remaining_keys[~levels[-1][positions]]
        self._level_bounds = sizes_to_offsets([len(level) for level in levels])
        bits = np.concatenate([np.zeros(0, bool), *levels])
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._ranks = sizes_to_offsets(np.bitwise_count(self._words))
        self.keys = np.empty_like(keys)
        self.keys[self._unverified_slots(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or ``ABSENT`` for keys outside the original key set."""
        slots = self._unverified_slots(keys)
        found = np.flatnonzero(slots != ABSENT)
        slots[found[self.keys[slots[found]] != keys[found]]] = ABSENT
        return slots

    def _unverified_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), ABSENT)
        pending = np.arange(len(keys))
        for level, size in enumerate(np.diff(self._level_bounds)):
            positions = self._level_bounds[level] + _places(keys[pending], level, size)
            words = self._words[positions >> 6]
            masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = words & masks > 0
            ranks = self._ranks[positions >> 6] + np.bitwise_count(
                words & (masks - np.uint64(1))
            )
            slots[pending[is_set]], pending = ranks[is_set], pending[~is_set]
        return slots


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(mix64(keys.astype(np.uint64)) + np.uint64(level))
    return (hashes % np.uint64(size)).astype(np.int64)
