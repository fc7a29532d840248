"""Split texts into pre-tokens, the units within which byte-level BPE merges are applied.

Token IDs depend on which characters count as letters and digits. The ``regex`` module tracks the
latest Unicode version, whereas tiktoken and Arrow use Unicode 16. To reproduce tiktoken's IDs,
characters recognized only by ``regex`` are treated as unassigned.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillstar.llm.arrays import Spans, TextBatch, run_start_mask

# Splits text into pre-tokens: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"
_SIGN, _LETTER, _DIGIT, _WHITE_SPACE, _TEXT_END = range(5)
_CLASS_GROUPS = regex.compile(r"(\p{L})|(\p{N})|(\s)")
# A noncharacter, which no version of Unicode will assign.
_UNASSIGNED = "\U0010ffff"


class PreTokenizer:
    """Finds the matches of a split pattern, which must have no capturing group."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must have no capturing group")
        self._too_new = regex.compile(_arrow_unsupported_characters())

    def split(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """Return a flat binary array of all pre-tokens and each text's offsets into that array."""
        if self._pattern.pattern == SPLIT_PATTERN:
            spans = _pre_tokenize_standard(texts, texts.classify(self._class_of))
            return spans.to_binary(), spans.bounds
        raw_texts = texts.strings.cast(pa.binary()).to_pylist()
        unsupported_flags = pc.match_substring_regex(
            texts.strings, self._too_new.pattern
        ).to_pylist()
        pieces, offsets = [], [0]
        for text, has_unsupported in zip(raw_texts, unsupported_flags):
            find_matches = (
                self._find_masked if has_unsupported else self._pattern.findall
            )
            pieces += find_matches(text.decode(errors="replace"))
            offsets.append(len(pieces))
        return pa.array(pieces, pa.binary()), np.array(offsets)

    def _find_masked(self, text: str) -> list[str]:
        masked = self._too_new.sub(_UNASSIGNED, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _class_of(self, character: str) -> int:
        match = _CLASS_GROUPS.match(character)
        return (
            match.lastindex if match and not self._too_new.match(character) else _SIGN
        )


def _pre_tokenize_standard(texts: TextBatch, byte_classes: np.ndarray) -> Spans:
    """Find ``SPLIT_PATTERN`` matches from byte classes without allocating a string per match.

    Matches are runs of the same character class, with two exceptions. The last whitespace
    character before non-whitespace is split from its run and, if it is a space, attached to the
    next pre-token. An apostrophe that starts a pre-token also consumes any contraction suffix.
    """
    byte_classes[texts.bytes.bounds[1:] - 1] = _TEXT_END
    data = texts.bytes.values
    is_start = run_start_mask(byte_classes)

    last_whitespace = np.flatnonzero(
        (byte_classes[:-1] == _WHITE_SPACE) & (byte_classes[1:] < _WHITE_SPACE)
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    # Whitespace takes up to three UTF-8 bytes, so step back over continuation bytes (10xxxxxx).
    for _ in range(2):
        last_whitespace -= (data[last_whitespace] & 0xC0 == 0x80) & (
            last_whitespace > 0
        )
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, byte in enumerate(contraction):
            match_starts = match_starts[data[match_starts + offset] == byte]
        is_start[match_starts + 1], is_start[match_starts + len(contraction)] = (
            False,
            True,
        )

    starts = np.flatnonzero(is_start)
    token_indices = np.flatnonzero(byte_classes[starts] != _TEXT_END)
    starts, ends = starts[token_indices], starts[token_indices + 1]
    return Spans(data, starts, ends, np.searchsorted(starts, texts.bytes.bounds))


@cache
def _arrow_unsupported_characters() -> str:
    """Build a character class of the letters and digits recognized by ``regex`` but not Arrow."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_characters = code_points.tobytes().decode("utf-32-le", errors="ignore")
    alphanumerics = pa.array(regex.findall(r"[\p{L}\p{N}]", all_characters))
    unsupported = alphanumerics.filter(
        pc.invert(pc.utf8_is_alnum(alphanumerics))
    ).to_pylist()
    unsupported_code_points = np.array(
        [ord(character) for character in (*unsupported, _UNASSIGNED)]
    )
    ranges = np.split(
        unsupported_code_points,
        np.flatnonzero(np.diff(unsupported_code_points) > 1) + 1,
    )
    return (
        "["
        + "".join(
            f"{chr(code_range[0])}-{chr(code_range[-1])}" for code_range in ranges
        )
        + "]"
    )
