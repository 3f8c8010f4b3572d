"""A compact hash table mapping short strings to small integers, with vectorized lookups and inserts."""

import numpy as np
import pyarrow as pa

from keyloom.llm.batches import concat_text_bytes
from keyloom.llm.words import mix64

KEY_BYTES = 24
ABSENT = 255


def encode_keys(texts: pa.Array) -> np.ndarray:
    """Encode strings of up to 24 bytes as three uint64 words each.

    Keys are padded with 0xFF, which never occurs in UTF-8, so distinct strings cannot collide.
    """
    data, offsets = concat_text_bytes(texts)
    padded = np.full((len(texts), KEY_BYTES), 0xFF, np.uint8)
    padded[np.arange(KEY_BYTES) < np.diff(offsets)[:, None]] = data
    return padded.view(np.uint64)


class LengthTable:
    """A linear-probing hash table mapping up to ``capacity`` keys to lengths below 255.

    Each slot takes 25 bytes, and the load factor never exceeds 0.5.
    """

    def __init__(self, capacity: int):
        num_slots = 2 << max(capacity - 1, 0).bit_length()
        self.capacity, self.size = capacity, 0
        self._keys = np.zeros((num_slots, KEY_BYTES // 8), np.uint64)
        self._lengths = np.full(num_slots, ABSENT, np.uint8)

    @property
    def nbytes(self) -> int:
        """Allocated memory in bytes, regardless of the number of entries."""
        return self._keys.nbytes + self._lengths.nbytes

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys and their lengths in the format accepted by ``put``."""
        is_occupied = self._lengths != ABSENT
        return self._keys[is_occupied], self._lengths[is_occupied]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the stored length for each key, or ``ABSENT`` for missing keys."""
        lengths = np.full(len(keys), ABSENT, np.uint8)
        pending = np.arange(len(keys))
        slots = self._homes(keys)
        while len(pending):
            stored_lengths = self._lengths[slots]
            is_match = (self._keys[slots] == keys[pending]).all(axis=1)
            lengths[pending[is_match]] = stored_lengths[is_match]
            is_collision = (stored_lengths != ABSENT) & ~is_match
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return lengths

    def put(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        """Insert keys, first evicting all existing entries if the capacity would be exceeded.

        The keys must be distinct and not already in the table.
        """
        pending = np.flatnonzero(lengths < ABSENT)[: self.capacity]
        if self.size + len(pending) > self.capacity:
            self._lengths[:], self.size = ABSENT, 0
        self.size += len(pending)
        slots = self._homes(keys[pending])
        while len(pending):
            candidates = np.flatnonzero(self._lengths[slots] == ABSENT)
            target_slots, first_indices = np.unique(
                slots[candidates], return_index=True
            )
            inserted = candidates[first_indices]
            self._keys[target_slots], self._lengths[target_slots] = (
                keys[pending[inserted]],
                lengths[pending[inserted]],
            )
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) % len(self._lengths)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = mix64(hashes ^ word)
        return (hashes % np.uint64(len(self._lengths))).astype(np.int64)
