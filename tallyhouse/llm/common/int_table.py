"""A compact, read-only hash table with vectorized lookups."""

import numpy as np

from tallyhouse.llm.common.arrays import GOLDEN_GAMMA

MISSING = -1


class IntHashTable:
    """Maps distinct unsigned 64-bit keys to non-negative 32-bit values using linear probing.

    Uses 12 bytes per slot, with a load factor of at most 0.5.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._bits = max(1, 2 * len(keys) - 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._values = np.full(1 << self._bits, MISSING, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._values[slots] == MISSING
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        slots = self._home(keys)
        values = self._values[slots]
        pending = np.flatnonzero((values != MISSING) & (self._keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            values[pending] = slot_values = self._values[slots]
            is_collision = (slot_values != MISSING) & (
                self._keys[slots] != keys[pending]
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> (64 - self._bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
