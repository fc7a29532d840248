"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip (Li, Lu and Lu, 2008). Lists are split into long and short ones. The short
lists are merged with heap-based MergeSkip, and the candidates are binary-searched in the long ones.
Lists are stored as runs of consecutive set ids, which keeps them compact for near-duplicates.
"""

from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from tillstar.llm.arrays import find_in_sorted, concat_ranges, run_start_mask

# Cost of a binary search relative to a heap operation, taken from the paper.
_PROBE_COST = 0.0085
_PROBE_BATCH_SIZE = 1 << 20


class InvertedIndex:
    """Maps tokens to the sets containing them. Sets are arrays of distinct tokens, indexed from 0."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(token_set) for token_set in sets], np.int64)
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        is_list_start = run_start_mask(tokens[order])
        self._tokens = tokens[order[is_list_start]]
        self._lengths = np.diff(np.flatnonzero(is_list_start), append=len(tokens))
        # All posting lists share one sorted array: set s in list i is encoded as i * stride + s.
        self._stride = len(sets) + 1
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)[order]
        postings = (np.cumsum(is_list_start) - 1) * self._stride + set_ids
        is_run_start = run_start_mask(postings - np.arange(len(postings)))
        self._borders = np.column_stack(
            [postings[is_run_start], postings[np.roll(is_run_start, -1)] + 1]
        ).ravel()
        list_starts = np.arange(len(self._tokens) + 1) * self._stride
        self._bounds = np.searchsorted(self._borders, list_starts).tolist()
        self._runs = (self._borders % self._stride).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of sets with at least ``min_overlap`` query tokens."""
        list_ids = find_in_sorted(self._tokens, query)
        list_ids = list_ids[list_ids < len(self._tokens)]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        max_length = self._lengths[list_ids].max(initial=1)
        n_long = min(
            int(min_overlap / (_PROBE_COST * log2(max_length) + 1)), min_overlap - 1
        )

        bounds, runs = self._bounds, self._runs
        short_lists = [
            runs[bounds[i] : bounds[i + 1]] for i in list_ids[n_long:].tolist()
        ]
        merged = list(merge_skip(short_lists, min_overlap - n_long))
        starts, ends, counts = np.array(merged, np.int64).reshape(-1, 3).T
        candidates = concat_ranges(starts, ends - starts)
        counts = np.repeat(counts, ends - starts)

        long_list_ids = list_ids[:n_long]
        while len(candidates) and len(long_list_ids):
            probe_ids, long_list_ids = np.split(
                long_list_ids, [_PROBE_BATCH_SIZE // len(candidates) + 1]
            )
            positions = np.searchsorted(
                self._borders, probe_ids[:, None] * self._stride + candidates, "right"
            )
            counts = counts + (positions & 1).sum(axis=0)
            can_qualify = counts + len(long_list_ids) >= min_overlap
            candidates = candidates[can_qualify]
            counts = counts[can_qualify]
        return candidates, counts


def merge_skip(
    posting_lists: list[list[int]], min_count: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, count)`` for each range of ids present in at least ``min_count`` lists.

    Each posting list contains its run boundaries in ascending order: start, end, start, end.
    """
    heap = [
        (boundaries[0], list_id, 0) for list_id, boundaries in enumerate(posting_lists)
    ]
    heapify(heap)
    n_active = 0
    while n_active + len(heap) >= min_count and heap:
        if not n_active:
            # No id can qualify until ``min_count`` lists have started, so skip earlier lists ahead.
            lagging_ids = [heappop(heap)[1] for _ in range(min_count - 1)]
            target = heap[0][0]
            for list_id in lagging_ids:
                cursor = bisect_right(posting_lists[list_id], target) // 2 * 2
                if cursor < len(posting_lists[list_id]):
                    heappush(
                        heap,
                        (max(posting_lists[list_id][cursor], target), list_id, cursor),
                    )
        current_id = heap[0][0]
        while heap and heap[0][0] == current_id:
            _, list_id, cursor = heappop(heap)
            n_active += -1 if cursor % 2 else 1
            if cursor + 1 < len(posting_lists[list_id]):
                heappush(
                    heap, (posting_lists[list_id][cursor + 1], list_id, cursor + 1)
                )
        if n_active >= min_count:
            yield current_id, heap[0][0], n_active
