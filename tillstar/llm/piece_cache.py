"""Cache token IDs by word so that workers avoid re-tokenizing frequent words."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import Ragged, hash_strings

_ENTRIES = 1_500_000
_BYTES_PER_ENTRY = 20
_SLOTS_PER_ENTRY = 4


class PieceCache:
    """Direct-mapped cache from text pieces to packed token IDs.

    The cache uses about 100 MB of arrays and resets when full. Each piece hashes to one slot,
    which points to the latest entry written for that slot. Lookups compare the stored bytes, so a
    hash collision only causes a cache miss.
    """

    def __init__(self):
        self._slots: np.ndarray | None = None

    def packed_ids(
        self, unique_pieces: pa.Array, encode: Callable[[list[bytes]], Iterable[bytes]]
    ) -> pa.Array:
        """Return the packed token IDs of each piece, calling ``encode`` for cache misses."""
        if self._slots is None:
            self._slots = np.full(_ENTRIES * _SLOTS_PER_ENTRY, -1, np.int32)
            self._pieces, self._ids = _BinaryBuffer(), _BinaryBuffer()
        unique_pieces = unique_pieces.cast(pa.large_binary())
        slots = (hash_strings(unique_pieces) % len(self._slots)).view(np.intp)
        entries = self._slots[slots]
        is_hit = entries >= 0
        is_match = pc.equal(
            self._pieces.take(entries[is_hit]), unique_pieces.filter(is_hit)
        )
        is_hit[is_hit] = is_match.to_numpy(zero_copy_only=False)

        misses = unique_pieces.filter(~is_hit)
        encoded = pa.array(
            encode(misses.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()
        )
        packed = interleave(is_hit, self._ids.take(entries[is_hit]), encoded)
        self._slots[slots[~is_hit]] = self._pieces.count + np.arange(len(misses))
        if not (self._pieces.add(misses) and self._ids.add(encoded)):
            self._slots = None
        return packed


class _BinaryBuffer:
    """Fixed-capacity, append-only buffer of binary values."""

    def __init__(self):
        self.count = 0
        self._data = np.empty(_ENTRIES * _BYTES_PER_ENTRY, np.uint8)
        self._bounds = np.zeros(_ENTRIES + 1, np.int64)

    def add(self, values: pa.Array) -> bool:
        """Append the values if they all fit, and return whether they were appended."""
        batch = Ragged.from_binary(values)
        offset = self._bounds[self.count]
        if self.count + len(batch) > _ENTRIES or offset + len(batch.values) > len(
            self._data
        ):
            return False
        self._data[offset : offset + len(batch.values)] = batch.values
        self._bounds[self.count : self.count + len(batch) + 1] = offset + batch.bounds
        self.count += len(batch)
        return True

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers).take(
            indices
        )


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that hold, in order, the values for the mask's true and false positions."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def join_pieces(
    packed: pa.Array, indices: pa.Array, offsets: np.ndarray, dtype: type
) -> Ragged:
    """Concatenate the packed pieces at ``indices[offsets[i]:offsets[i + 1]]`` into row ``i``."""
    pieces = Ragged.from_binary(packed.take(indices), dtype)
    return Ragged(pieces.values, pieces.bounds[offsets])
