"""Document keys, lookup joins and Bloom filters that minimize shuffling of document text."""

from collections.abc import Callable
from functools import reduce
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    shiftright,
    xxhash64,
)

# Bloom filter size limits in 64-bit words (8 MB max). Each key sets three bits in a single word.
_FEWEST_WORDS, _MOST_WORDS = 1 << 12, 1 << 20
_KEYS_PER_WORD, _KEYS_PER_FULL_WORD = 8, 24
_BLOOM_HASH_SHIFTS = (40, 46, 52)


def document_key() -> Column:
    """Build a join key that handles null or duplicate ids. Sorts by ``doc_id``, nulls last."""
    is_null_id = isnull("doc_id").alias("no_id")
    text_hash = xxhash64("text").alias("text_hash")
    return F.struct(is_null_id, "doc_id", text_hash)


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    struct_col = unique_column_name()
    df = df.withColumn(struct_col, struct)
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and call ``transform`` with the result and the matched row.

    The matched row is a struct, null if there is no match, so ``lookup`` columns cannot collide
    with those of ``df``.
    """
    key_col = unique_column_name()
    match_col = unique_column_name()
    packed = lookup.select(F.struct("*").alias(match_col))
    joined = df.withColumn(key_col, key).join(
        packed, col(key_col) == col(match_col).key, "left"
    )
    return transform(joined, col(match_col)).drop(key_col, match_col)


def join_sparse_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Run ``join_lookup`` against a materialized ``lookup`` that matches few rows.

    Rows ruled out by a Bloom filter skip the shuffle.
    """
    candidates, unmatched = split_by_bloom_filter(df, key, lookup.select("key"))
    return join_lookup(candidates, key, lookup, transform).union(
        transform(unmatched, lit(None).cast(lookup.schema))
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key might be in ``keys`` and rows whose key definitely is not.

    ``keys`` must have a single column. A bounded-size Bloom filter is broadcast, so ``df`` is not
    shuffled. If there are too many keys for the filter, every row is treated as a candidate.
    """
    n_keys = keys.count()
    if n_keys > _KEYS_PER_FULL_WORD * _MOST_WORDS:
        return df, df.where(lit(False))
    n_words = _bloom_filter_size(n_keys)
    hash_col = unique_column_name()
    word_col = unique_column_name()
    bits_col = unique_column_name()
    bloom_words = _build_bloom_words(
        keys.select(xxhash64(*keys.columns).alias("hash")), n_words
    )
    join_condition = col(hash_col).bitwiseAND(n_words - 1) == col(word_col)
    probed = df.withColumn(hash_col, xxhash64(key))
    probed = probed.join(
        broadcast(bloom_words.toDF(word_col, bits_col)), join_condition, "left"
    )
    is_candidate = (
        col(bits_col)
        .bitwiseAND(_bloom_bit_mask(col(hash_col)))
        .eqNullSafe(_bloom_bit_mask(col(hash_col)))
    )
    temp_cols = hash_col, word_col, bits_col
    return probed.where(is_candidate).drop(*temp_cols), probed.where(
        ~is_candidate
    ).drop(*temp_cols)


def build_bloom_filter(hashes: DataFrame) -> np.ndarray:
    """Build a bounded-size Bloom filter for ``might_contain`` from materialized 64-bit hashes."""
    # Lookups far outnumber the stored hashes, so oversize the filter to reduce false positives.
    n_words = _bloom_filter_size(16 * hashes.count())
    nonzero_words = _build_bloom_words(hashes.toDF("hash"), n_words).toArrow()
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for possible membership in a filter from ``build_bloom_filter``."""
    words = bloom_filter[(hashes & len(bloom_filter) - 1).astype(np.intp)]
    bits = (words >> (hashes >> shift & 63) for shift in _BLOOM_HASH_SHIFTS)
    return (reduce(np.bitwise_and, bits) & 1).astype(bool)


def _bloom_filter_size(n_keys: int) -> int:
    return min(
        max(1 << (n_keys // _KEYS_PER_WORD).bit_length(), _FEWEST_WORDS), _MOST_WORDS
    )


def _build_bloom_words(hashes: DataFrame, n_words: int) -> DataFrame:
    word_index = col("hash").bitwiseAND(n_words - 1).alias("word")
    return hashes.groupBy(word_index).agg(
        bit_or(_bloom_bit_mask(col("hash"))).alias("bits")
    )


def _bloom_bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_HASH_SHIFTS
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
