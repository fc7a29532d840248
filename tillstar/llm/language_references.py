"""Per-language reference profiles of character class and common word frequencies in a corpus."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnull, percentile, when, xxhash64

from tillstar.llm.arrays import Ragged, TextBatch, find_in_sorted, hash_strings
from tillstar.llm.keys import split_by_bloom_filter
from tillstar.llm.tasks import Batches, Columns, split_batches, map_batches
from tillstar.llm.text_stats import (
    CharacterClass,
    count_character_classes,
    normalize_counts,
)
from tillstar.sources.workspace import materialize, temporary_tables

NUM_COMMON_WORDS = 24
# A word is common if its relative frequency in its language is at least 1 / this value.
COMMON_WORD_INVERSE_FREQUENCY = 400
# Profiles are broadcast. Exceeding this limit raises an error rather than dropping languages.
MAX_LANGUAGES = 2000

_PROPORTION_BINS = 1000


class WordList:
    """A vocabulary that counts occurrences of its words in arrays of word hashes."""

    def __init__(self, words: list[str]):
        self.words = words
        hashes = hash_strings(pa.array(words, pa.string()))
        self._sorted_hashes = np.sort(hashes)
        self._bins = np.append(np.argsort(hashes), len(words))

    def histograms(self, hashes: Ragged) -> np.ndarray:
        """Return per-row counts of each vocabulary word, plus a final out-of-vocabulary count."""
        n_bins = len(self._bins)
        bins = self._bins[find_in_sorted(self._sorted_hashes, hashes.values)]
        counts = np.bincount(
            hashes.owners() * n_bins + bins, minlength=len(hashes) * n_bins
        )
        return counts.reshape(-1, n_bins)


@dataclass(frozen=True)
class LanguageProfile:
    """Proportions of each ``CharacterClass``, each common word, and all other words combined."""

    class_shares: np.ndarray
    common: WordList
    word_shares: np.ndarray


def fit_language_profiles(
    docs: DataFrame, min_words: int = 2000
) -> dict[str, LanguageProfile]:
    """Fit a profile for each non-null ``lang`` with at least ``min_words`` words in ``docs``.

    Uses all documents after deduplicating texts. Character class proportions are medians across
    documents, which makes them robust to junk text. Word counts are exact and take two passes: the
    first finds candidate common words, and the second counts them.
    """
    with temporary_tables(docs.sparkSession):
        texts = _deduplicate_texts(
            docs.select(col("lang").cast("string"), "text").dropna()
        )
        candidates = _find_candidate_words(texts, min_words)
        stats = _aggregate_language_stats(texts, candidates).collect()
    class_medians = {lang: np.zeros(len(CharacterClass)) for lang in candidates}
    word_counts = {
        lang: np.zeros(len(vocab.words) + 1, np.int64)
        for lang, vocab in candidates.items()
    }
    for row in stats:
        if row.is_word:
            word_counts[row.lang][row.bin] = row.total
        else:
            class_medians[row.lang][row.bin] = row.median
    return {
        lang: _build_profile(class_medians[lang], candidates[lang], word_counts[lang])
        for lang in candidates
    }


def _build_profile(
    class_medians: np.ndarray, candidates: WordList, counts: np.ndarray
) -> LanguageProfile:
    top_indices = np.argsort(-counts[:-1], kind="stable")[:NUM_COMMON_WORDS]
    common_indices = top_indices[
        counts[top_indices] * COMMON_WORD_INVERSE_FREQUENCY >= counts.sum()
    ]
    histogram = np.append(
        counts[common_indices], counts.sum() - counts[common_indices].sum()
    )
    common_words = WordList([candidates.words[index] for index in common_indices])
    return LanguageProfile(
        normalize_counts(class_medians), common_words, normalize_counts(histogram)
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate rows like ``distinct``, but shuffle only texts that may have duplicates."""
    key = xxhash64("text")
    duplicate_keys = (
        texts.groupBy(key.alias("key")).count().where(col("count") > 1).select("key")
    )
    candidates, unique_texts = split_by_bloom_filter(
        texts, key, materialize(duplicate_keys)
    )
    return unique_texts.union(materialize(candidates.distinct()))


def _group_by_language(batches: Batches) -> Iterator[tuple[str, TextBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], "text"
            ):
                yield lang.as_py(), TextBatch(chunk["text"])


def _find_candidate_words(texts: DataFrame, min_words: int) -> dict[str, WordList]:
    """Return up to ``2 * COMMON_WORD_INVERSE_FREQUENCY`` candidate common words per language.

    No common word is missed. Each chunk emits only the words that reach half the common word
    frequency threshold within it. A word's omitted occurrences therefore total less than half the
    threshold across the corpus, so a common word's emitted counts still reach the other half.
    """

    def count_frequent_words(batches: Batches) -> Iterator[Columns]:
        for lang, chunk in _group_by_language(batches):
            hashes = chunk.words.hashes.values
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            is_frequent = counts * 2 * COMMON_WORD_INVERSE_FREQUENCY >= len(hashes)
            word_positions = np.zeros(is_frequent.sum() + 1, int)
            word_positions[find_in_sorted(unique_hashes[is_frequent], hashes)] = (
                np.arange(len(hashes))
            )
            words = [*chunk.words.to_binary(word_positions[:-1]).to_pylist(), None]
            yield [lang] * len(words), words, [*counts[is_frequent], len(hashes)]

    partial_counts = map_batches(
        texts, count_frequent_words, "lang string, word binary, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    totals = word_counts.where(isnull("word") & (col("count") >= max(min_words, 1)))
    if totals.count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; pass references of your own"
        )
    is_candidate = col("count") * 2 * COMMON_WORD_INVERSE_FREQUENCY >= col("total")
    candidates = (
        word_counts.join(totals.select("lang", col("count").alias("total")), "lang")
        .groupBy("lang")
        .agg(collect_list(when(is_candidate, col("word").cast("string"))))
    )
    return {
        lang: WordList(sorted(words)) for lang, words in sorted(candidates.collect())
    }


def _aggregate_language_stats(
    texts: DataFrame, candidates: dict[str, WordList]
) -> DataFrame:
    """Compute each word bin's ``total`` and each character class's ``median`` share by language."""
    broadcast_candidates = texts.sparkSession.sparkContext.broadcast(candidates)

    def build_histograms(batches: Batches) -> Iterator[Columns]:
        word_counts = defaultdict(int)
        class_histograms = defaultdict(
            lambda: np.zeros((len(CharacterClass), _PROPORTION_BINS + 1), np.int64)
        )
        for lang, chunk in _group_by_language(batches):
            if lang in broadcast_candidates.value:
                hashes = chunk.words.hashes
                word_counts[lang] += (
                    broadcast_candidates.value[lang]
                    .histograms(hashes)
                    .sum(axis=0)[:, None]
                )
                steps = np.rint(
                    normalize_counts(count_character_classes(chunk)[hashes.sizes > 0])
                    * _PROPORTION_BINS
                )
                np.add.at(
                    class_histograms[lang],
                    (np.arange(len(CharacterClass)), steps.astype(int)),
                    1,
                )
        for is_word, histograms in (True, word_counts), (False, class_histograms):
            for lang, histogram in histograms.items():
                bins, steps = np.nonzero(histogram)
                yield [lang] * len(bins), [is_word] * len(bins), bins, steps, histogram[
                    bins, steps
                ]

    return (
        map_batches(
            texts,
            build_histograms,
            "lang string, is_word boolean, bin long, step long, count long",
        )
        .groupBy("lang", "is_word", "bin")
        .agg(
            F.sum("count").alias("total"),
            percentile("step", 0.5, col("count")).alias("median"),
        )
    )
