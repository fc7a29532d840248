import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RARE_WORDS,
    collect_sorted_by_id,
    create_documents_df,
    apply_random_edits,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tillstar.llm.decontamination import flag_contaminated, filter_uncontaminated
from tillstar.llm.string_tiling import greedy_tiles


def brute_force_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern = [*pattern, "marked"]
    text = [*text, "taken"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                length = 0
                while pattern[pattern_start + length] == text[text_start + length]:
                    length += 1
                if length > longest_match[2]:
                    longest_match = pattern_start, text_start, length
        pattern_start, text_start, length = longest_match
        if length < min_match:
            return tiles
        pattern[pattern_start : pattern_start + length] = ["marked"] * length
        text[text_start : text_start + length] = ["taken"] * length
        tiles.append(longest_match)


def create_benchmark_df(spark, items: list):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2)),
    st.integers(1, 4),
)
def test_karp_rabin_tiling_matches_brute_force(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


@pytest.mark.parametrize("thresholds", [{}, {"min_coverage": 0.5, "min_passage": 1000}])
def test_flag_contaminated_matches_brute_force(spark, as_if_large, thresholds):
    rng = random.Random(0)
    items = [
        f"{prose(99, 9)} {prose(seed, rng.randrange(3, 30))}" for seed in range(12)
    ]
    items += [prose(50, 4), "la la la la la la la la la la la la", None, ""]
    texts = ["la " * 5, "la " * 6, *EDGE_CASE_TEXTS]
    for seed in range(100, 220):
        words = apply_random_edits(
            rng.choice(items[:14]), seed, rng.randrange(6)
        ).split()
        split_points = sorted(rng.choices(range(len(words) + 1), k=3))
        passages = [
            " ".join(words[start:end])
            for start, end in zip([0, *split_points], [*split_points, None])
        ]
        texts.append(", ".join(rng.sample([*passages, prose(seed, 15)], 4)).upper())

    def find_leaked_items(
        text: str | None, min_coverage: float = 0.2, min_passage: int = 8
    ) -> dict:
        words = re.findall(r"\w+", (text or "").casefold())
        coverage_by_item = {}
        for item_id, item_words in enumerate(item.split() for item in items if item):
            lengths = [tile[2] for tile in brute_force_tiles(item_words, words, 5)]
            if (
                sum(lengths) / len(item_words) >= min_coverage
                or max(lengths, default=0) >= min_passage
            ):
                coverage_by_item[item_id] = sum(lengths) / len(item_words)
        return coverage_by_item

    docs = create_documents_df(spark, texts)
    flagged = collect_sorted_by_id(
        flag_contaminated(docs, create_benchmark_df(spark, items), **thresholds)
    )
    leaks_per_doc = [find_leaked_items(text, **thresholds) for text in texts]
    expected = [
        (bool(leaks), list(leaks), max(leaks.values(), default=0))
        for leaks in leaks_per_doc
    ]
    assert [
        (row.contaminated, row.item_ids, row.coverage) for row in flagged
    ] == expected
    assert 30 < sum(row.coverage >= 0.5 for row in flagged) < 110


def test_passage_boundary_line_and_coverage_rules_apply_to_templated_items(spark):
    short_prefix = RARE_WORDS[:7]
    long_prefix = RARE_WORDS[10:18]
    starts = range(3000, 4000, 100)
    items = [short_prefix + RARE_WORDS[100 * n : 100 * n + 68] for n in range(1, 11)]
    items += [long_prefix + RARE_WORDS[100 * n : 100 * n + 67] for n in range(11, 21)]
    first_item, suffix = items[0], RARE_WORDS[20:25]
    items += [
        [*RARE_WORDS[n : n + 6], "\n", *RARE_WORDS[n + 6 : n + 70], "\n", *suffix]
        for n in starts
    ]
    cases = [
        (first_item[20:27], []),
        (first_item[20:28], [0]),
        (short_prefix, []),
        (first_item[:8], [0]),
        (long_prefix[:7], []),
        (long_prefix, list(range(10, 20))),
        (first_item[40:47] + first_item[:7], []),
        (first_item[40:45] + first_item[20:25] + first_item[:5], [0]),
        (RARE_WORDS[3000:3005], []),
        (RARE_WORDS[3001:3007], []),
        (RARE_WORDS[3000:3006], [20]),
        (suffix, list(range(20, 30))),
    ]
    docs = create_documents_df(spark, [" ".join(words) for words, _ in cases])
    flagged = collect_sorted_by_id(
        flag_contaminated(docs, create_benchmark_df(spark, list(map(" ".join, items))))
    )
    assert [row.item_ids for row in flagged] == [item_ids for _, item_ids in cases]


def test_handles_duplicate_and_null_ids_long_texts_and_conflicting_columns(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [
        (1, "Six, seven; eight nine TEN!"),
        (1, "one two three four"),
        (1, "one two three four"),
        (2, f"{prose(1, 300_000)} {item}"),
        (3, None),
        (None, item),
        (None, "clean"),
    ]
    ids, texts = map(list, zip(*rows))
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids), "contaminated"
    )
    result_df = filter_uncontaminated(
        docs, with_conflicting_columns(create_benchmark_df(spark, [item, item]))
    )
    result_rows = collect_sorted_by_id(result_df)
    assert result_df.columns == docs.columns and preserves_conflicting_columns(
        result_rows
    )
    assert [(row.doc_id, row.text) for row in result_rows] == [
        rows[i] for i in (1, 2, 4, 6)
    ]


def test_empty_tables_flag_nothing(spark):
    assert (
        flag_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark, [prose(0)])
        ).collect()
        == []
    )
    assert (
        filter_uncontaminated(
            create_documents_df(spark, [prose(0)]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
