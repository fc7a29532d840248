"""Skew-resistant per-key operations that avoid shuffling all rows of a key to one task."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import equal_null, max_by, min_by, struct

from tillstar.sources.workspace import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggs: Column
) -> DataFrame:
    """Return the full row with the lowest ``order_col`` per key, plus the per-key ``aggs``."""
    return _deduplicate_by_key(df, keys, min_by, order_col, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but keep the highest ``order_col``. Null values are preserved."""
    return _deduplicate_by_key(df, keys, max_by, order_col, aggs)


def anti_join_keys(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``existing_keys``, using all its columns as the join key.

    The merge hint prevents a broadcast. Event ids compress so well that Spark's file-size estimate
    would treat millions of them as a small table.
    """
    return df.join(existing_keys.hint("merge"), existing_keys.columns, "left_anti")


def with_group_aggregates(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Add group-level aggregates to every row. Null keys form their own group.

    A window would shuffle a whole group to one task, so this uses partial aggregation and joins
    the results back.
    """
    df = materialize(df)
    return skew_join(df, df.groupBy(key).agg(*aggs), key)


def skew_join(
    left: DataFrame, right: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join that lets Spark split hot keys even beside a same-key aggregation.

    Spark does not split a skewed partition if an aggregation shares the join's shuffle. A null-safe
    comparison always gets its own shuffle.
    """
    renamed = right.withColumnRenamed(join_key, "_other_key")
    return left.join(renamed, equal_null(join_key, "_other_key"), how).drop(
        "_other_key"
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    select_fn: Callable,
    order_col: str,
    aggs: Sequence[Column],
) -> DataFrame:
    """Keep one row per key, using map-side aggregation so that hot keys do not skew the shuffle."""
    non_key_fields = struct(*(column for column in df.columns if column not in keys))
    deduped = df.groupBy(*keys).agg(
        select_fn(non_key_fields, order_col).alias("_row"), *aggs
    )
    return deduped.select(
        *("_row.*" if column == "_row" else column for column in deduped.columns)
    )
