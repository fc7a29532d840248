"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import Ragged, sizes_to_offsets, hash_strings, mix64

_KEYS_PER_BUCKET = 2
_SEEDS_PER_TRY = 64


class PerfectHash:
    """Map strings to their indices in a fixed key list, with one probe and no empty slots."""

    def __init__(self, keys: list[bytes]):
        self._keys = pa.array(keys, pa.binary())
        hashes = hash_strings(self._keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("the keys must be distinct, and at least one")
        self._seeds = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.uint64)
        self._positions = np.full(len(keys), -1)
        bucket_ids = self._buckets(hashes)
        bucket_sizes = np.bincount(bucket_ids, minlength=len(self._seeds))
        # Large buckets are placed first, while most slots are free.
        for key_indices in sorted(
            Ragged(np.argsort(bucket_ids), sizes_to_offsets(bucket_sizes)),
            key=len,
            reverse=True,
        ):
            if len(key_indices):
                seed = self._seeds[bucket_ids[key_indices[0]]] = self._free_seed(
                    hashes[key_indices]
                )
                self._positions[self._slots(hashes[key_indices], seed)] = key_indices

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the key list, or -1 if it is not found."""
        hashes = hash_strings(strings)
        positions = self._positions[
            self._slots(hashes, self._seeds[self._buckets(hashes)])
        ]
        is_match = pc.equal(self._keys.take(positions), strings.cast(pa.binary()))
        return np.where(is_match.to_numpy(zero_copy_only=False), positions, -1)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.intp)

    def _slots(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(hashes + seeds) % len(self._positions)).astype(np.intp)

    def _free_seed(self, hashes: np.ndarray) -> np.uint64:
        """Return the first seed that maps the hashes to distinct free slots."""
        seeds = np.arange(_SEEDS_PER_TRY, dtype=np.uint64)
        while True:
            slots = np.sort(self._slots(hashes[:, None], seeds), axis=0)
            is_collision_free = (self._positions[slots] < 0).all(axis=0) & (
                slots[1:] != slots[:-1]
            ).all(axis=0)
            if is_collision_free.any():
                return seeds[is_collision_free.argmax()]
            seeds = seeds[-1] + np.arange(1, 2 * len(seeds), dtype=np.uint64)
