"""Quality rules: reject documents whose character or word distributions are atypical.

Distributions are compared with a reference profile for the document's language.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.llm import text_stats
from tillstar.llm.arrays import TextBatch
from tillstar.llm.inputs import read_documents
from tillstar.llm.keys import with_struct_fields
from tillstar.llm.language_references import LanguageProfile, fit_language_profiles
from tillstar.llm.tasks import Columns, map_texts

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reference_lang string, "
    "class_distance double, word_distance double"
)


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum allowed distance between a histogram and its reference.

    Histograms with fewer than ``min_count`` items are skipped. Otherwise the squared distance may
    exceed ``distance`` squared by ``slack / count``, to allow for sampling noise or a single
    unusual string.
    """

    distance: float
    min_count: int
    slack: float

    def used(self, distances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the ratio of each distance to its allowed maximum. Values above 1 fail."""
        max_distances = np.sqrt(self.distance**2 + self.slack / np.maximum(counts, 1))
        return np.where(counts >= self.min_count, distances / max_distances, 0)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    max_repeated_percent: int = 20
    classes: DistanceThreshold = DistanceThreshold(
        distance=0.2, min_count=100, slack=25
    )
    words: DistanceThreshold = DistanceThreshold(distance=0.45, min_count=30, slack=6)
    max_word_absence: float = 0.7

    def word_limit(self, profile: LanguageProfile) -> DistanceThreshold:
        """Return the ``words`` threshold adjusted for a language profile.

        It is capped at ``max_word_absence`` times the distance of a text with no common words.
        The rarer a language's common words are, the closer such a text is to the profile, so no
        fixed threshold would reject it in every language.
        """
        no_common_words = np.append(np.zeros(len(profile.common.words)), 1)
        absence_distance = float(
            jensen_shannon_distance(no_common_words, profile.word_shares)
        )
        distance = min(self.words.distance, self.max_word_absence * absence_distance)
        return replace(self.words, distance=distance)


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return each normalised histogram's distance from ``reference``: 0 if equal, 1 if disjoint."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    mean_entropy = (entropy(histograms) + entropy(reference)) / 2
    return np.sqrt(np.clip(entropy((histograms + reference) / 2) - mean_entropy, 0, 1))


def evaluate_quality_rules(
    docs: DataFrame,
    references: dict[str, LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add each document's counts, its two distances, and the ``base_failed`` and ``kept`` flags.

    A document fails the base rules if it is too short or too repetitive. It is also rejected if
    its character class or common word distribution is too far from the profile for its ``lang``.
    ``references`` are fitted on ``docs`` if not provided. Evaluation itself needs no shuffle.

    A null or unknown ``lang`` uses the best-matching profile. If there are no profiles or the text
    has no words, the distances are null and only the base rules apply. Null text is treated as
    empty and fails. Texts are never truncated, duplicate rows get the same result, and empty input
    returns an empty result. Existing columns with the same names are overwritten.
    """
    return with_struct_fields(docs, _build_verdict_column(docs, references, rules))


def filter_by_quality_rules(
    docs: DataFrame,
    references: dict[str, LanguageProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality_rules``, unchanged."""
    return docs.where(_build_verdict_column(docs, references, rules).kept)


def divergence_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and its language profile."""
    docs = read_documents(spark, tables_dir).select("doc_id", "lang", "text")
    return evaluate_quality_rules(docs).drop("lang", "text")


def _build_verdict_column(
    docs: DataFrame, references: dict[str, LanguageProfile] | None, rules: QualityRules
) -> Column:
    references = fit_language_profiles(docs) if references is None else references
    references_bc = docs.sparkSession.sparkContext.broadcast(references)

    def evaluate_batch(texts: TextBatch, langs: pa.Array) -> Columns:
        class_counts = text_stats.count_character_classes(texts)
        n_words = texts.words.hashes.sizes
        n_repeated = text_stats.count_repeated_words(texts)
        is_repetitive = 100 * n_repeated > rules.max_repeated_percent * n_words
        base_failed = (n_words < rules.min_words) | is_repetitive
        is_outlier, *comparison = _compare_to_profiles(
            texts, class_counts, langs.to_pylist(), references_bc.value, rules
        )
        return (
            n_words,
            text_stats.count_word_characters(class_counts),
            class_counts[:, text_stats.CharacterClass.SYMBOL],
            text_stats.count_duplicate_lines(texts),
            n_repeated,
            base_failed,
            ~base_failed & ~is_outlier,
            *comparison,
        )

    return map_texts(evaluate_batch, _VERDICT_SCHEMA, col("lang").cast("string"))


def _compare_to_profiles(
    texts: TextBatch,
    class_counts: np.ndarray,
    langs: list,
    references: dict[str, LanguageProfile],
    rules: QualityRules,
) -> Columns:
    """Return each text's outlier flag, reference language, class distance and word distance."""
    words = texts.words.hashes
    doc_langs = np.array(langs, object)
    is_unknown_lang = np.array([lang not in references for lang in langs])
    best_ratios = np.full(len(texts), np.inf)
    best_langs = np.full(len(texts), None)
    distances = np.zeros((2, len(texts)))
    for lang, profile in references.items():
        should_compare = ((doc_langs == lang) | is_unknown_lang) & (words.sizes > 0)
        if not should_compare.any():
            continue
        word_counts = profile.common.histograms(
            words.heads(words.sizes * should_compare)
        )
        word_distances = jensen_shannon_distance(
            text_stats.normalize_counts(word_counts), profile.word_shares
        )
        class_distances = jensen_shannon_distance(
            text_stats.normalize_counts(class_counts), profile.class_shares
        )
        ratios = np.maximum(
            rules.classes.used(class_distances, class_counts.sum(axis=1)),
            rules.word_limit(profile).used(word_distances, words.sizes),
        )
        is_better = should_compare & (ratios < best_ratios)
        best_ratios[is_better], best_langs[is_better] = ratios[is_better], lang
        distances[:, is_better] = class_distances[is_better], word_distances[is_better]
    is_skipped = np.isinf(best_ratios)
    return (
        (best_ratios > 1) & ~is_skipped,
        best_langs,
        *(pa.array(d, mask=is_skipped) for d in distances),
    )
