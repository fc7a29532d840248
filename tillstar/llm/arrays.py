"""Vectorized word splitting and hashing for batches of text stored as flat arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_values``, or ``len(sorted_values)`` if not found."""
    indices = np.searchsorted(sorted_values, values)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != values] = len(sorted_values)
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return an array whose item ``i`` is the uint64 at byte ``i``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, deterministic across processes."""
    blocks = sliding_uint64_view(data, "<")
    lengths = ends - starts
    first_block = blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.astype(np.uint64) * _GOLDEN_RATIO)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        next_block = (
            blocks[starts[pending] + offset]
            & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_block)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """View each string or binary value as a row of ``dtype``. Values must not be null."""
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.bounds)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def heads(self, sizes: np.ndarray) -> "Ragged":
        """Return the first ``sizes[i]`` values of each row ``i``."""
        return Ragged(
            self.values[concat_ranges(self.bounds[:-1], sizes)], sizes_to_offsets(sizes)
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def as_sets(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        distinct_mask = run_start_mask(sorted_rows.values)
        distinct_mask[self.bounds[:-1][self.sizes > 0]] = True
        return sorted_rows.where(distinct_mask)

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(self.values.view(np.uint8))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


class TextBatch:
    """A batch of texts as newline-terminated UTF-8 bytes. Nulls are treated as empty strings."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.string()).fill_null("")

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def bytes(self) -> Ragged:
        return Ragged.from_binary(pc.binary_join_element_wise(self.strings, "", "\n"))

    @cached_property
    def words(self) -> "Spans":
        """Word spans, delimited by ASCII whitespace."""
        data = self.bytes.values
        return self.runs((data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))))

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the runs of bytes selected by ``mask``, which must exclude line terminators."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(
            self.bytes.values, starts, ends, np.searchsorted(starts, self.bytes.bounds)
        )

    def classify(self, classify_char: Callable[[str], int]) -> np.ndarray:
        """Label each byte with the class of its character. Class ids must be below 256."""
        data = self.bytes.values
        lookup_table = bytes(classify_char(chr(code)) for code in range(128)) * 2
        classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        characters = non_ascii_bytes.tobytes().decode(errors="surrogateescape")
        code_points = np.frombuffer(
            characters.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        unique_chars = [chr(code) for code in unique_code_points.tolist()]
        widths = np.array(
            [len(char.encode(errors="surrogateescape")) for char in unique_chars], int
        )
        char_classes = np.array(
            [classify_char(char) for char in unique_chars], np.uint8
        )
        classes[non_ascii_indices] = np.repeat(char_classes[inverse], widths[inverse])
        return classes


@dataclass(frozen=True)
class Spans:
    """Byte spans in a ``TextBatch``; text ``i`` has the spans ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def hashes(self) -> Ragged:
        return Ragged(hash_spans(self.data, self.starts, self.ends), self.bounds)

    def to_binary(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected spans as an Arrow binary array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        gaps_and_spans = Ragged(self.data, offsets).to_binary()
        return gaps_and_spans.take(np.arange(1, len(gaps_and_spans), 2)[selection])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string with the same function as ``Spans.hashes``."""
    byte_rows = Ragged.from_binary(strings)
    return hash_spans(byte_rows.values, byte_rows.bounds[:-1], byte_rows.bounds[1:])


def lowered_words(texts: TextBatch) -> Ragged:
    """Hash the words of each text after ASCII lowercasing."""
    return TextBatch(pc.ascii_lower(texts.strings)).words.hashes


def hash_ngrams(word_hashes: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` consecutive words in each row, in order."""
    num_words = len(word_hashes.values)
    padded = np.concatenate([word_hashes.values, np.zeros(width, np.uint64)])
    ngram_hashes = word_hashes.values.copy()
    is_complete = np.ones(num_words, bool)
    for offset in range(1, width):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += padded[offset : offset + num_words]
        is_complete[word_hashes.bounds[1:][word_hashes.sizes >= offset] - offset] = (
            False
        )
    return word_hashes.with_values(mix64(ngram_hashes)).where(is_complete)


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place, labeling each connected component with its lowest index.

    Initialize ``labels`` with ``arange``; it can be passed again to add more pairs.
    """
    while len(unmerged := np.flatnonzero(labels[left] != labels[right])):
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels[:] = parent_labels
