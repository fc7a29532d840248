import random
from collections import Counter
from math import log2

import numpy as np
import pytest

from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    RARE_WORDS,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tillstar.llm.inputs import read_table
from tillstar.llm.language_references import fit_language_profiles
from tillstar.llm.quality_rules import (
    divergence_verdicts,
    jensen_shannon_distance,
    evaluate_quality_rules,
    filter_by_quality_rules,
)

ENGLISH_TEXTS = [prose(seed) for seed in range(60)]
REVERSED_TEXTS = [text[::-1] for text in ENGLISH_TEXTS]


def base_counts(text: str | None) -> tuple:
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in raw),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    duplicate_spam = ["BUY ### NOW $$$ " * 50] * 200
    langs = ["en"] * 260 + ["ne"] * 60 + ["rare", None]
    texts = ENGLISH_TEXTS + duplicate_spam + REVERSED_TEXTS + ["a", "b"]
    return fit_language_profiles(create_documents_df(spark, texts, langs=langs))


def test_jensen_shannon_distance_matches_definition():
    distances = jensen_shannon_distance(
        np.array([[1, 0], [0, 1], [0.5, 0.5]]), np.array([1, 0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * log2(3)) ** 0.5])


def test_language_profiles_use_exact_counts_of_deduplicated_texts(references):
    counts = Counter(" ".join([*ENGLISH_TEXTS, "BUY ### NOW $$$ " * 50]).split())
    english_profile = references["en"]
    assert set(references) == {"en", "ne"}
    assert set(english_profile.common.words) == {
        *COMMON_WORDS,
        "BUY",
        "###",
        "NOW",
        "$$$",
    }
    expected = [counts[word] / counts.total() for word in english_profile.common.words]
    assert english_profile.word_shares == pytest.approx([*expected, 1 - sum(expected)])
    assert np.count_nonzero(english_profile.class_shares) == 2


def test_base_counts_match_python_reference(spark):
    threshold_text = " ".join([*RARE_WORDS[:5], *RARE_WORDS[10:50], *RARE_WORDS[:5]])
    texts = [
        *EDGE_CASE_TEXTS,
        threshold_text,
        threshold_text[9:] + " x",
        "a\n \na\n \na \n<é>|",
        "la " * 6,
    ]
    texts += [prose(1, 300_000), "\n".join([prose(2, 7)] * 3), *ENGLISH_TEXTS[:2] * 2]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "kept", "n_words"
    )
    results = collect_sorted_by_id(evaluate_quality_rules(docs_df, references={}))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert [tuple(row[column] for column in columns) for row in results] == list(
        map(base_counts, texts)
    )
    assert all(
        row.kept != row.base_failed and row.word_distance is None for row in results
    )
    assert preserves_conflicting_columns(results)


def test_drops_texts_diverging_from_language_profile_unless_too_short(
    spark, references
):
    cases = [
        (prose(100), "en", True),
        (prose(100).upper(), "en", False),
        (prose(100).replace(" ", " ## "), "en", False),
        (" ".join(RARE_WORDS[::20]), "en", False),
        (prose(101, 12).upper(), "en", True),
        (prose(102, 900)[::-1], "en", False),
        (prose(102, 900)[::-1], None, True),
        (prose(102, 900)[::-1], "unheard", True),
    ]
    texts, langs, expected_kept = map(list, zip(*cases))
    docs_df = create_documents_df(spark, texts, langs=langs)
    results = collect_sorted_by_id(evaluate_quality_rules(docs_df, references))
    assert [row.kept for row in results] == expected_kept
    assert [row.reference_lang for row in results[-3:]] == ["en", "ne", "ne"]
    expected = [
        row for row in collect_sorted_by_id(docs_df) if expected_kept[row.doc_id]
    ]
    assert (
        collect_sorted_by_id(filter_by_quality_rules(docs_df, references)) == expected
    )


def test_drops_texts_without_common_words_when_profile_share_is_20_percent(spark):
    def generate_text(seed: int, num_words: int, common_share: float = 0.2) -> str:
        rng = random.Random(seed)
        vocabularies = (
            COMMON_WORDS if rng.random() < common_share else RARE_WORDS
            for _ in range(num_words)
        )
        return " ".join(map(rng.choice, vocabularies))

    profiles = fit_language_profiles(
        create_documents_df(spark, [generate_text(seed, 200) for seed in range(60)])
    )
    typical_texts = [
        generate_text(seed, num_words)
        for seed in range(100, 120)
        for num_words in (30, 80, 200, 3000)
    ]
    # Synthetic outliers: keyword lists, and reversed prose to simulate another language.
    outliers = [
        generate_text(200, 200, 0),
        generate_text(201, 3000, 0),
        generate_text(202, 200)[::-1],
        generate_text(203, 3000)[::-1],
    ]
    results = collect_sorted_by_id(
        evaluate_quality_rules(
            create_documents_df(spark, typical_texts + outliers), profiles
        )
    )
    assert [row.kept for row in results] == [True] * len(typical_texts) + [False] * len(
        outliers
    )
    assert not any(row.base_failed for row in results)


def test_empty_or_blank_input_yields_no_language_profiles(spark):
    assert evaluate_quality_rules(create_documents_df(spark, [])).collect() == []
    assert (
        fit_language_profiles(create_documents_df(spark, [None, "", " "], [None, 1, 1]))
        == {}
    )


def test_verdicts_agree_with_quality_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    labelled_df = divergence_verdicts(spark, input_dir).join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in labelled_df.collect() if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
