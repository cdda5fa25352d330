"""Hash index for bulk lookups of 64-bit keys in an array.

Each step is vectorised over all keys, which causes far fewer memory stalls than a pandas index.
"""

from dataclasses import dataclass

import numpy as np

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class KeyIndex:
    """Hash table from keys to their array positions. Colliding keys go into an overflow index.

    Duplicate keys share one canonical position, and ``places`` holds it for every input key.
    """

    def __init__(self, keys: np.ndarray, multiplier: int = _HASH_MULTIPLIER):
        self.keys, self._factor = keys, multiplier
        self._n_bits = max(len(keys).bit_length() + 1, 14)
        # Each slot stores 2 * position, with the low bit set if other keys collided with it.
        self._table = np.zeros(1 << self._n_bits, np.min_scalar_type(2 * len(keys)))
        slots = self._slots(keys)
        self._table[slots] = np.arange(0, 2 * len(keys), 2, self._table.dtype)
        self.places = (self._table.take(slots) >> 1).astype(np.intp)
        overflow_idx = np.flatnonzero(keys.take(self.places) != keys)
        self._lost = np.append(overflow_idx, len(keys))
        self._further = None
        if len(overflow_idx):
            self._table[slots[overflow_idx]] |= 1
            self._further = KeyIndex(
                keys[overflow_idx], multiplier * _HASH_MULTIPLIER % 2**64
            )
            self.places[overflow_idx] = overflow_idx[self._further.places]

    def __reduce__(self) -> tuple:
        """Pickle only the keys, to keep broadcasts small."""
        return KeyIndex, (self.keys,)

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the position of each query key, or ``len(self.keys)`` if it is missing."""
        if not len(self.keys):
            return np.zeros(len(query_keys), np.intp)
        entries = self._table.take(self._slots(query_keys))
        positions = (entries >> 1).astype(np.intp)
        is_missing = self.keys.take(positions) != query_keys
        np.maximum(positions, is_missing * len(self.keys), out=positions)
        if self._further:
            overflow_idx = np.flatnonzero(is_missing & (entries & 1).astype(bool))
            positions[overflow_idx] = self._lost.take(
                self._further.find(query_keys[overflow_idx])
            )
        return positions

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by key, storing each total at the key's canonical position.

        All other entries are 0, including an extra trailing entry for missing keys.
        """
        totals = np.zeros(len(self.keys) + 1, np.result_type(values, np.int64))
        np.add.at(totals, self.places, values.astype(totals.dtype, copy=False))
        return totals

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * self._factor >> 64 - self._n_bits).view(np.int64)


@dataclass(frozen=True)
class KeyTable:
    """Lookup table of one or more columns summed by key."""

    index: KeyIndex
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, *columns: np.ndarray) -> "KeyTable":
        index = KeyIndex(keys)
        sums = [index.sums(values) for values in columns]
        return cls(index, np.column_stack(sums) if len(sums) > 1 else sums[0])

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and each key's sums, which are 0 for missing keys."""
        positions = self.index.find(keys)
        return positions < len(self.index.keys), self.values.take(positions, axis=0)
