import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tillstar.llm.arrays import TextBatch, union_components, hash_ngrams
from tillstar.llm.keys import build_bloom_filter, might_contain, split_by_bloom_filter
from tillstar.llm.tasks import split_batches, distributed_bincount

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab\0é😀\x1c \t\n\v", max_size=200), min_size=1, max_size=6
    )
)
def test_splits_words_and_hashes_without_collisions(texts):
    spans = TextBatch(pa.array(["before", *texts])[1:]).words
    expected = [WORD_PATTERN.findall(text or "") for text in texts]
    words = [word for text_words in expected for word in text_words]
    assert spans.to_binary().cast(pa.string()).to_pylist() == words
    assert spans.hashes.sizes.tolist() == list(map(len, expected))
    hashes = spans.hashes.values.tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert hash_ngrams(spans.hashes, 3).sizes.tolist() == [
        max(len(w) - 2, 0) for w in expected
    ]


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    words += ["a" * length for length in range(1, 101)]
    assert len(set(TextBatch(pa.array(words)).words.hashes.values)) == 200


def test_split_batches_preserves_rows_and_limits_chunk_size():
    batch = pa.record_batch({"text": ["x" * 40, None, "y" * 500, "", *["z" * 30] * 10]})
    chunks = list(split_batches([batch, batch[:0]], "text", 100))
    assert (
        pa.Table.from_batches(chunks)["text"].to_pylist() == batch["text"].to_pylist()
    )
    assert max(map(len, chunks)) <= 4


def test_union_components_merges_long_shuffled_chain():
    chain = np.random.default_rng(0).permutation(np.arange(1, 500))
    labels = np.arange(501)
    union_components(labels, chain[1:], chain[:-1])
    assert labels.tolist() == [0, *[1] * 499, 500]


def test_distributed_bincount_aggregates_across_partitions(spark):
    def compute_bins(batches):
        return (batch["id"].to_numpy() ** 2 % 9000 for batch in batches)

    expected = np.bincount(np.arange(300_000) ** 2 % 9000, minlength=9000)
    assert np.array_equal(
        distributed_bincount(spark.range(0, 300_000, 1, 3), compute_bins, 9000),
        expected,
    )


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 5000, 50)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(5000), col("id"), keys_df
    )
    assert keys_df.exceptAll(candidates_df).isEmpty()
    assert (
        candidates_df.count() + unmatched_df.count() == 5000
        and candidates_df.count() < 110
    )

    hashes = (
        spark.range(5000).select(xxhash64("id")).toArrow()[0].to_numpy().view(np.uint64)
    )
    is_candidate = might_contain(
        build_bloom_filter(keys_df.select(xxhash64("id"))), hashes
    )
    assert is_candidate[::50].all() and is_candidate.sum() < 110
