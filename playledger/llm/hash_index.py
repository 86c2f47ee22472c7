"""A compact hash table with vectorized key lookup."""

import numpy as np

from playledger.llm.arrays import GOLDEN_GAMMA

NOT_FOUND = -1


class HashIndex:
    """An open-addressing hash table that maps up to ``capacity`` 64-bit keys to their insertion indices.

    Callers store values in their own arrays at those indices. Each key uses at most 24 bytes.
    """

    def __init__(self, capacity: int):
        bits = max(2, (2 * capacity - 1).bit_length())
        self.capacity = capacity
        self.size = 0
        self._shift = np.uint64(64 - bits)
        self._slots = np.full(1 << bits, NOT_FOUND, np.int32)
        self._keys = np.zeros(capacity + 1, np.uint64)

    @classmethod
    def of(cls, keys: np.ndarray) -> "HashIndex":
        """Build an index from distinct keys. Lookups are fastest for the earliest keys."""
        index = cls(len(keys))
        index.add(keys)
        return index

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that are not in the index yet."""
        entries = np.arange(self.size, self.size + len(keys))
        self._keys[entries] = keys
        self.size += len(keys)
        entries = entries[::-1]
        slots = self._home(keys)[::-1]
        while len(entries):
            is_empty = self._slots[slots] == NOT_FOUND
            self._slots[slots[is_empty]] = entries[is_empty]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = self._next(slots[collided])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the insertion index of each key, or :data:`NOT_FOUND` if it is missing."""
        slots = self._home(keys)
        indices = self._slots.take(slots).astype(np.int64)
        pending = np.flatnonzero(
            (self._keys.take(indices) != keys) & (indices != NOT_FOUND)
        )
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            indices[pending] = entries = self._slots.take(slots)
            collided = (self._keys.take(entries) != keys[pending]) & (
                entries != NOT_FOUND
            )
            pending = pending[collided]
            slots = slots[collided]
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> self._shift).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)
