import random

import duckdb
import numpy as np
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
from tillstar.llm.divide_skip import InvertedIndex
from tillstar.llm.jaccard_join import (
    deduplicate_by_component,
    link_documents,
    near_duplicate_components,
)
from tillstar.llm.set_join import PartitionConfig
from tillstar.plain_sql import load_plain_sql

SMALL_PARTITION_CONFIG = PartitionConfig(rarity_cells=256, longest_list=25, tile_sets=9)


def brute_force_components(texts: list, width: int, percent: int) -> list[tuple]:
    """Return (shingle count, component id, link count) for each text by comparing all pairs."""
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 100 * len(left & right) >= percent * len(left | right):
                link_counts[i] += 1
                link_counts[j] += 1
                min_label, max_label = sorted([components[i], components[j]])
                components = [
                    min_label if label == max_label else label for label in components
                ]
    return list(zip(map(len, shingle_sets), components, link_counts))


@pytest.fixture(scope="module")
def texts() -> list:
    """Generate small clusters, a large sparse cluster, a chain, shared passages and edge cases."""
    rng = random.Random(0)
    originals = [
        prose(seed, rng.choice([1, 2, 4, 6, 12, 40, 300])) for seed in range(50)
    ]
    corpus = [
        apply_random_edits(rng.choice(originals), seed, rng.randrange(4))
        for seed in range(200)
    ]
    corpus += [
        apply_random_edits(prose(100, 200), seed, rng.randrange(8))
        for seed in range(160)
    ]
    chain_words = prose(101, 400).split()
    corpus += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    corpus += [
        f"{prose(102, 80)} {prose(seed, seed % 30)}".upper() for seed in range(200, 250)
    ]
    corpus += EDGE_CASE_TEXTS * 2
    rng.shuffle(corpus)
    return corpus


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=25),
    st.sets(st.integers(0, 14)),
    st.integers(1, 10),
    st.sampled_from([0, 0.0085, 0.5, 100]),
)
def test_divide_skip_matches_brute_force(token_sets, query, min_overlap, probe_cost):
    index = InvertedIndex(
        [np.array(sorted(tokens), np.uint64) for tokens in token_sets]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillstar.llm.divide_skip._PROBE_COST", probe_cost)
        matched_ids, counts = index.search(
            np.array(sorted(query), np.uint64), min_overlap
        )
    overlaps = [
        (set_id, len(tokens & query)) for set_id, tokens in enumerate(token_sets)
    ]
    assert list(zip(matched_ids, counts)) == [
        pair for pair in overlaps if pair[1] >= min_overlap
    ]


@pytest.mark.parametrize(
    "width, percent, sizes",
    [
        (3, 90, PartitionConfig()),
        (3, 90, SMALL_PARTITION_CONFIG),
        (5, 80, SMALL_PARTITION_CONFIG),
    ],
)
def test_link_documents_matches_brute_force(
    spark, as_if_large, texts, width, percent, sizes
):
    linked_rows = collect_sorted_by_id(
        link_documents(create_documents_df(spark, texts), width, percent, sizes=sizes)
    )
    actual = [(row.n_shingles, row.component_id, row.n_links) for row in linked_rows]
    assert actual == brute_force_components(texts, width, percent)


def test_sample_document_components_match_plain_sql(spark, data_dir):
    connection = duckdb.connect()
    sf_dir = data_dir / "sf0.01"
    connection.read_parquet(str(sf_dir / "documents.parquet")).create_view("documents")
    expected = sorted(
        connection.sql(load_plain_sql("near_duplicate_components")).fetchall()
    )
    assert (
        collect_sorted_by_id(near_duplicate_components(spark, str(sf_dir))) == expected
    )


def test_components_are_unchanged_when_link_counting_is_disabled(spark, texts):
    linked_df = link_documents(
        create_documents_df(spark, texts),
        count_links=False,
        sizes=SMALL_PARTITION_CONFIG,
    )
    expected = [component for _, component, _ in brute_force_components(texts, 5, 80)]
    assert [row.component_id for row in collect_sorted_by_id(linked_df)] == expected


def test_counts_near_duplicate_links_without_cross_tile_probes(spark, travellers):
    near_duplicates = [f"{prose(7, 200)} {word}" for word in RARE_WORDS[:1500]]
    linked_df = link_documents(
        create_documents_df(spark, near_duplicates), 3, 90
    ).select("component_id", "n_links")
    assert linked_df.distinct().collect() == [(0, 1499)]
    assert travellers == [0]


def test_handles_ties_duplicate_and_null_ids_long_texts_and_conflicting_columns(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, "a b c d e f g h"),
        (1, "a b c d e f g h"),
        (2, "A b c d e f g h i"),
        (2, "another text under the same id"),
        (3, None),
        (4, None),
        (5, apply_random_edits(long_text, 0, 99)),
        (6, long_text),
        (None, "a b c d e f g h"),
        (None, "no id"),
    ]
    ids, texts = map(list, zip(*rows))
    docs = with_conflicting_columns(create_documents_df(spark, texts, ids), "is_first")
    result_df = deduplicate_by_component(docs)
    result_rows = collect_sorted_by_id(result_df)
    assert result_df.columns == docs.columns and preserves_conflicting_columns(
        result_rows
    )
    assert [(row.doc_id, row.text) for row in result_rows] == [
        rows[i] for i in (0, 3, 4, 5, 6, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_documents(create_documents_df(spark, [])).collect() == []
