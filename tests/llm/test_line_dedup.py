import random

import pytest

from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    RARE_WORDS,
    collect_sorted_by_id,
    create_documents_df,
    apply_random_edits,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tillstar.llm.line_dedup import filter_unique_lines, remove_repeated_lines
from tillstar.llm.set_join import PartitionConfig


def brute_force_line_dedup(texts: list, percent: int) -> list[tuple]:
    seen_token_sets, results = [], []
    for text in texts:
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            tokens = set(line.encode().lower().split())
            if tokens and any(
                100 * len(tokens & seen) >= percent * len(tokens | seen)
                for seen in seen_token_sets
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        results.append((text and "\n".join(retained_lines), removed_indices))
    return results


@pytest.mark.parametrize(
    "percent, sizes",
    [
        (80, PartitionConfig()),
        (60, PartitionConfig(rarity_cells=64, longest_list=12, tile_sets=7)),
    ],
)
def test_line_dedup_matches_brute_force(spark, as_if_large, percent, sizes):
    rng = random.Random(percent)
    originals = [
        prose(seed, rng.choice([1, 2, 5, 9, 10, 30, 400])) for seed in range(60)
    ]
    lines = [
        apply_random_edits(rng.choice(originals), seed, rng.randrange(6))
        for seed in range(600)
    ]
    lines += [
        apply_random_edits(prose(-1, 40), seed, rng.randrange(12))
        for seed in range(300)
    ]
    lines += [
        " ".join(rng.sample(COMMON_WORDS, rng.randrange(9))).upper() for _ in range(100)
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 8]) for start in range(0, 1000, 8)
    ] + EDGE_CASE_TEXTS * 2
    cleaned = collect_sorted_by_id(
        remove_repeated_lines(create_documents_df(spark, texts), percent, sizes)
    )
    assert [(row.text, row.removed_lines) for row in cleaned] == brute_force_line_dedup(
        texts, percent
    )


def test_only_first_near_duplicate_probes_other_tiles(spark, travellers):
    near_duplicates = [f"{prose(7, 40)} {word}s" for word in RARE_WORDS[:2000]]
    assert [
        row.text
        for row in filter_unique_lines(
            create_documents_df(spark, near_duplicates)
        ).collect()
    ] == near_duplicates[:1]
    assert travellers == [1]


def test_handles_ties_duplicate_and_null_ids_long_texts_and_conflicting_columns(spark):
    long_line = prose(1, 100_000)
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "D C B A e\n\na b c x"),
        (3, "a b c d\n "),
        (4, None),
        (
            5,
            f"{long_line}\n{apply_random_edits(long_line, 0, 50)}" + "\nagain" * 20_000,
        ),
        (None, "a b c d\nlast"),
    ]
    ids, texts = map(list, zip(*rows))
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids), "removed_lines"
    )
    result_df = filter_unique_lines(docs)
    result_rows = collect_sorted_by_id(result_df)
    assert result_df.columns == docs.columns and preserves_conflicting_columns(
        result_rows
    )
    assert [(row.doc_id, row.text) for row in result_rows] == [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "\na b c x"),
        (4, None),
        (5, f"{long_line}\nagain"),
        (None, "last"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
