"""Length-limited canonical Huffman codes with block-wise encoding and decoding."""

from functools import cached_property

import numpy as np

from tillstar.llm.arrays import sizes_to_offsets, sliding_uint64_view, run_start_mask

IDS_PER_CHECKPOINT = 240

# Minimum number of usable bits in an 8-byte read at an arbitrary bit offset.
_WINDOW_BITS = 57
_MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` (package-merge, 1990). Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= _MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must suffice for {len(used_ids)} ids, up to {_MAX_CODE_BITS}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    weights = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self._longest = int(lengths.max(initial=1))
        # Number of codes packed into one integer. Always a divisor of ``IDS_PER_CHECKPOINT``.
        self._group = min(_WINDOW_BITS // self._longest, 6)
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")].astype(
            np.uint32
        )
        padding_bits = self._longest - lengths[self._ids].astype(np.int64)
        self._table_entries = 1 << padding_bits
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self._ids] = (
            sizes_to_offsets(self._table_entries)[:-1] >> padding_bits
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the MSB-first payload and the bit offset of every ``IDS_PER_CHECKPOINT``-th id."""
        values, widths = np.zeros((2, -(-len(ids) // self._group)), np.uint64)
        for slot in range(self._group):
            slot_ids = ids[slot :: self._group].astype(np.intp)
            lengths = self.lengths[slot_ids]
            if not lengths.all():
                raise ValueError("an id has no code")
            values[: len(slot_ids)] = (
                values[: len(slot_ids)] << lengths | self.codes[slot_ids]
            )
            widths[: len(slot_ids)] += lengths
        offsets = sizes_to_offsets(widths)
        word_indices = offsets[:-1] >> 6
        shifts = (offsets[:-1] & 63).astype(np.uint64)
        values <<= 64 - widths
        stream = np.zeros(offsets[-1] // 64 + 2, np.uint64)
        run_starts = np.flatnonzero(run_start_mask(word_indices))
        stream[word_indices[run_starts]] = np.bitwise_or.reduceat(
            values >> shifts, run_starts
        )
        overflows = np.flatnonzero(shifts + widths > 64)
        stream[word_indices[overflows] + 1] |= (
            values[overflows] << 64 - shifts[overflows]
        )
        payload = stream.astype(">u8").tobytes()[: (offsets[-1] + 7) // 8]
        return payload, offsets[: -1 : IDS_PER_CHECKPOINT // self._group]

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        """Decode the ids at positions ``[start, end)`` of a block.

        Only segments overlapping the range are decoded, in lockstep, each from its own checkpoint.
        """
        start_segment = start // IDS_PER_CHECKPOINT
        end_segment = -(-end // IDS_PER_CHECKPOINT)
        offsets = checkpoints[start_segment:end_segment].astype(np.uint64)
        padding = bytes(IDS_PER_CHECKPOINT * self._longest // 8)
        windows = sliding_uint64_view(np.frombuffer(payload + padding, np.uint8), ">")
        table_ids, table_lengths = self._tables
        ids = np.empty((IDS_PER_CHECKPOINT, len(offsets)), np.uint32)
        for step in range(IDS_PER_CHECKPOINT):
            if step % self._group == 0:
                bits = windows[(offsets >> 3).view(np.intp)] << (offsets & 7)
            entries = (bits >> 64 - self._longest).view(np.intp)
            ids[step], lengths = table_ids[entries], table_lengths[entries].astype(
                np.uint64
            )
            bits <<= lengths
            offsets += lengths
        return ids.T.ravel()[start % IDS_PER_CHECKPOINT :][: end - start]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping each max-length bit pattern to its leading code's id and length."""
        ids = np.zeros(1 << self._longest, np.uint32)
        ids[: self._table_entries.sum()] = np.repeat(self._ids, self._table_entries)
        return ids, self.lengths.astype(np.uint8)[ids]
