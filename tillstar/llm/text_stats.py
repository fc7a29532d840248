"""Document-level text statistics shared by the quality rules and the quality classifier."""

import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import TextBatch, mix64, run_start_mask, hash_ngrams

# Characters that are common in markup and filler but rare in prose.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


class CharacterClass(IntEnum):
    LOWER = 0
    UPPER = 1
    CASELESS = 2
    DIGIT = 3
    BLANK = 4
    LINE_END = 5
    PUNCTUATION = 6
    EXCLAMATION = 7
    SYMBOL = 8
    OTHER = 9


_CLASS_BY_CHARACTER = {
    "\n": CharacterClass.LINE_END,
    "!": CharacterClass.EXCLAMATION,
    **dict.fromkeys(" \t\v\f\r", CharacterClass.BLANK),
    **dict.fromkeys(SYMBOLS, CharacterClass.SYMBOL),
}
_CLASS_BY_CATEGORY = {
    "Ll": CharacterClass.LOWER,
    "Lu": CharacterClass.UPPER,
    "L": CharacterClass.CASELESS,
    "M": CharacterClass.CASELESS,
    "N": CharacterClass.DIGIT,
    "P": CharacterClass.PUNCTUATION,
}


@cache
def character_class(character: str) -> CharacterClass:
    category = unicodedata.category(character)
    default_class = _CLASS_BY_CATEGORY.get(
        category, _CLASS_BY_CATEGORY.get(category[0], CharacterClass.OTHER)
    )
    return _CLASS_BY_CHARACTER.get(character, default_class)


def count_character_classes(texts: TextBatch) -> np.ndarray:
    """Count the code points in each text by ``CharacterClass``."""
    classes = texts.classify(character_class)
    ignored_class = len(CharacterClass)
    continuation_bytes = np.flatnonzero(texts.bytes.values & 0xC0 == 0x80)
    classes[continuation_bytes] = classes[texts.bytes.bounds[1:] - 1] = ignored_class
    counts = [
        np.bincount(row, minlength=ignored_class + 1)
        for row in texts.bytes.with_values(classes)
    ]
    return np.array(counts)[:, :ignored_class]


def count_word_characters(class_counts: np.ndarray) -> np.ndarray:
    """Count non-whitespace code points per text from the output of ``count_character_classes``."""
    whitespace_counts = class_counts[:, [CharacterClass.BLANK, CharacterClass.LINE_END]]
    return class_counts.sum(axis=1) - whitespace_counts.sum(axis=1)


def count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    counts = np.zeros(len(texts), np.int64)
    for index, text in enumerate(texts.strings.cast(pa.binary()).to_pylist()):
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts[index] = len(lines) - len(set(lines))
    return counts


def count_repeated_words(texts: TextBatch) -> np.ndarray:
    """Count the words covered by n-grams (n = ``REPEAT_WINDOW``) that repeat within each text."""
    words = texts.words.hashes
    ngrams = hash_ngrams(words, REPEAT_WINDOW)
    text_indices = ngrams.owners()
    keys = ngrams.values ^ mix64(np.arange(len(texts), dtype=np.uint64))[text_indices]
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(~run_start_mask(keys[order]))
    repeat_indices = np.concatenate(
        [order[duplicate_positions], order[duplicate_positions - 1]]
    )
    repeat_starts = (
        repeat_indices + (words.bounds - ngrams.bounds)[text_indices[repeat_indices]]
    )
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return words.count(is_covered)


def normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to sum to 1 along the last axis. All-zero rows stay zero."""
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)
