"""Running Karp-Rabin greedy string tiling (Wise, 1993), which detects reordered matches."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Return non-overlapping matches of at least ``min_match`` tokens, chosen longest first.

    Ties are broken by earliest position in the pattern, then in the text. The search length is
    halved after each pass. ``None`` tokens in the text never match.
    """
    masked_pattern = list(pattern)
    masked_text = list(text)
    tiles = []
    search_length = len(pattern)
    while search_length >= min_match and sum(
        tile.length for tile in tiles
    ) + min_match <= len(pattern):
        match_heap = list(
            _find_maximal_matches(masked_pattern, masked_text, search_length)
        )
        heapify(match_heap)
        while match_heap:
            _, match = heappop(match_heap)
            parts = list(_unmarked_parts(match, masked_pattern, masked_text))
            if parts == [match]:
                pattern_start, text_start, length = match
                masked_pattern[pattern_start : pattern_start + length] = [None] * length
                masked_text[text_start : text_start + length] = [None] * length
                tiles.append(match)
                continue
            for part in parts:
                if part.length >= search_length:
                    heappush(match_heap, (-part.length, part))
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _rolling_hashes(tokens: list[int | None], width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window with no marked (``None``) token."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    window_hash = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_token = tokens[end - width] if run_length > width else 0
        window_hash = (
            window_hash * _BASE + token - outgoing_token * outgoing_weight
        ) % _MODULUS
        if run_length >= width:
            yield end - width + 1, window_hash


def _find_maximal_matches(
    pattern: list, text: list, min_length: int
) -> Iterator[tuple[int, Tile]]:
    """Yield ``(-length, tile)`` for each maximal match of at least ``min_length`` tokens."""
    # Group windows by their preceding token so matches that extend left can be skipped in bulk.
    window_index = defaultdict(lambda: defaultdict(list))
    for start, window_hash in _rolling_hashes(pattern, min_length):
        window_index[window_hash][pattern[start - 1] if start else None].append(start)
    for text_start, window_hash in _rolling_hashes(text, min_length):
        for prev_token, starts in window_index.get(window_hash, {}).items():
            if (
                prev_token is None
                or not text_start
                or prev_token != text[text_start - 1]
            ):
                for pattern_start in starts:
                    length = _common_prefix_length(
                        pattern, pattern_start, text, text_start
                    )
                    if length >= min_length:
                        yield -length, Tile(pattern_start, text_start, length)


def _common_prefix_length(
    pattern: list, pattern_start: int, text: list, text_start: int
) -> int:
    max_length = min(len(pattern) - pattern_start, len(text) - text_start)
    for length in range(max_length):
        token = pattern[pattern_start + length]
        if token is None or token != text[text_start + length]:
            return length
    return max_length


def _unmarked_parts(match: Tile, pattern: list, text: list) -> Iterator[Tile]:
    pattern_start, text_start, length = match
    pairs = zip(
        pattern[pattern_start : pattern_start + length],
        text[text_start : text_start + length],
    )
    offset = 0
    for is_marked, run in groupby(None in pair for pair in pairs):
        run_length = len(list(run))
        if not is_marked:
            yield Tile(pattern_start + offset, text_start + offset, run_length)
        offset += run_length
