"""Tests for the URL filter. All URLs are synthetic."""

from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql.functions import pmod, xxhash64

from tests.llm.corpus import (
    RARE_WORDS,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tillstar.llm.url_filter import ALLOW, BLOCK, classify_urls, score_strings

LIBRARY_URLS = [
    f"https://{word}.library.test/articles/{word[::-1]}" for word in RARE_WORDS[::50]
]
CASINO_URLS = [
    f"http://win-{word[:4]}-casino.test/{n}?bonus"
    for n, word in enumerate(RARE_WORDS[::50])
]


def create_pages_df(spark, urls: list):
    return create_documents_df(spark, urls).selectExpr(
        "doc_id AS page_id", "text AS url"
    )


def char_trigrams(text: str) -> list[str]:
    padded = f"\x02\x02{text}\x03"
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def fit_witten_bell(texts: list[str]):
    next_char_counts = defaultdict(Counter)
    for trigram in (trigram for text in texts for trigram in char_trigrams(text)):
        for context in "", trigram[1], trigram[:2]:
            next_char_counts[context][trigram[2]] += 1

    def estimate_probability(trigram: str) -> float:
        estimate = 1 / 256
        for counts in filter(
            None,
            (next_char_counts[context] for context in ("", trigram[1], trigram[:2])),
        ):
            estimate = (counts[trigram[2]] + len(counts) * estimate) / (
                counts.total() + len(counts)
            )
        return estimate

    return estimate_probability


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        (
            "x://org/fr/://example.com/de/",
            "org",
            "/fr/://example.com/de/",
            "org/fr/",
            ALLOW,
        ),
        ("http://É.net?a/b", "É.net", "", None, None),
        ("example.net/en/", "", "", None, None),
        (None, "", "", None, None),
        (None, "", "", None, None),
        (
            "http://x.test/" + "é\n" * 100_000,
            "x.test",
            "/" + "é\n" * 100_000,
            None,
            None,
        ),
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [case[0] for case in cases]), "host", "verdict"
    )
    results = collect_sorted_by_id(classify_urls(pages_df), "page_id")
    assert [
        (r.url, r.host, r.path, r.rule, r.rule and r.verdict) for r in results
    ] == cases
    assert all(row.verdict in (ALLOW, BLOCK) and 0 < row.p_allow < 1 for row in results)
    assert preserves_conflicting_columns(results)


def test_log_ratios_match_python_reference(spark, as_if_large):
    rows = [(url, ALLOW) for url in LIBRARY_URLS[:30] * 2] + [
        (url, BLOCK) for url in CASINO_URLS[:30]
    ]
    rows += [("", None), ("😀 new", None)]
    labelled_df = spark.createDataFrame(rows, "key string, verdict string")
    train_rows = labelled_df.where(pmod(xxhash64("key"), 5) != 0).distinct().collect()
    allow_model, block_model = (
        fit_witten_bell([k for k, v in train_rows if v == verdict])
        for verdict in (ALLOW, BLOCK)
    )
    results = score_strings(labelled_df, context=2).collect()
    assert len(results) == 62
    for row in results:
        log_ratios = [
            log(allow_model(trigram) / block_model(trigram))
            for trigram in char_trigrams(row.key)
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-7
        )


def test_urls_differing_only_in_digits_count_separately_in_training_and_calibration(
    spark,
):
    labelled_urls = [
        (f"{url}/{n}", ALLOW) for url in LIBRARY_URLS[:40] for n in range(9)
    ]
    labelled_urls += [(f"{url}/0", BLOCK) for url in LIBRARY_URLS[:40]]
    examples_df = spark.createDataFrame(labelled_urls * 2, "url string, verdict string")
    pages_df = create_pages_df(spark, [f"{url}/0" for url in LIBRARY_URLS[:40]])
    results = classify_urls(
        pages_df, rules=(), examples=examples_df, context=2
    ).collect()
    train_urls = [
        row.url for row in pages_df.where(pmod(xxhash64("url"), 5) != 0).collect()
    ]
    allow_model = fit_witten_bell(train_urls * 9)
    block_model = fit_witten_bell(train_urls)
    for row in results:
        log_ratios = [
            log(allow_model(trigram) / block_model(trigram))
            for trigram in char_trigrams(row.url)
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-7
        )
    holdout_probs = [row.p_allow for row in results if row.url not in train_urls]
    assert sum(holdout_probs) / len(holdout_probs) == pytest.approx(0.9, abs=0.02)


def test_classifier_generalizes_to_unseen_urls(spark):
    labelled_urls = [(url, ALLOW) for url in LIBRARY_URLS[:150]] + [
        (url, BLOCK) for url in CASINO_URLS[:150]
    ]
    examples_df = spark.createDataFrame(labelled_urls, "url string, verdict string")
    unseen_df = create_pages_df(spark, LIBRARY_URLS[150:] + CASINO_URLS[150:])
    results = collect_sorted_by_id(
        classify_urls(unseen_df, rules=(), examples=examples_df), "page_id"
    )
    assert [row.verdict for row in results] == [ALLOW] * 50 + [BLOCK] * 50
    assert all(abs(row.p_allow - 0.5) > 0.3 for row in results)


def test_defaults_to_allow_without_training_examples(spark):
    result_df = classify_urls(create_pages_df(spark, CASINO_URLS[:3])).select(
        "verdict", "p_allow"
    )
    assert set(result_df.collect()) == {(ALLOW, 0.5)}
    assert classify_urls(create_pages_df(spark, [])).collect() == []
