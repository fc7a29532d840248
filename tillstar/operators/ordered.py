"""Skew-tolerant running sums, lag/lead lookups and ranks over groups too large for one task.

A window function processes a whole group in one task. Here ``range_sort`` first splits the sorted
rows into range partitions, called slices, so a large group spans many. Windows then run within each
slice, and the group's carry-over from earlier slices is joined back. Only one group can cross each
slice boundary, so at most one row per shuffle partition is carried over, broadcast or collected.

Every function that takes ``group_cols`` expects them to be a prefix of the sort order.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    get,
    ifnull,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillstar.operators.groups import skew_join
from tillstar.sources.workspace import materialize

SLICE = "_slice"
POSITION = "_position"


def range_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition and sort by a unique sort key, materializing to fix the slice boundaries.

    ``df`` is read twice, first to sample the boundaries; materialize it if it is expensive.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    position_cols = {
        SLICE: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def number_rows(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to the unfiltered result of ``range_sort`` without reshuffling it."""
    slices = sorted(sorted_df.groupBy(SLICE).agg(F.min(POSITION), count("*")).collect())
    first_numbers = accumulate((size for _, _, size in slices), initial=1)
    offsets = {
        index: number - start
        for (index, start, _), number in zip(slices, first_numbers)
    }
    return sorted_df.withColumn(output_col, col(POSITION) + _lookup_by_slice(offsets))


def sum_before(
    sorted_df: DataFrame, group_cols: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the running sum of ``value`` over the group's preceding rows, 0 for its first row."""
    local_sum = zeroifnull(
        F.sum(value).over(_preceding_rows_window([SLICE, *group_cols], POSITION))
    )
    if _is_single_slice(sorted_df):
        return sorted_df.withColumn(output_col, local_sum)
    totals_df = sorted_df.groupBy(SLICE, *group_cols).agg(
        zeroifnull(F.sum(value)).alias("_total")
    )
    if not group_cols:
        slice_totals = dict(sorted(totals_df.collect()))
        prefix_sums = dict(
            zip(slice_totals, accumulate(slice_totals.values(), initial=0))
        )
        return sorted_df.withColumn(
            output_col, local_sum + _lookup_by_slice(prefix_sums)
        )
    carry = F.sum("_total").over(_preceding_rows_window(group_cols, SLICE))
    joined_df = _with_carry(
        sorted_df.withColumn(output_col, local_sum), group_cols, totals_df, carry
    )
    return joined_df.withColumn(
        output_col, col(output_col) + zeroifnull("_carry")
    ).drop("_carry")


def last_before(
    sorted_df: DataFrame, group_cols: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the last non-null ``value`` among the group's preceding rows."""
    return _with_nearest_non_null(sorted_df, group_cols, output_col, value, direction=1)


def first_after(
    sorted_df: DataFrame, group_cols: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the first non-null ``value`` among the group's following rows."""
    return _with_nearest_non_null(
        sorted_df, group_cols, output_col, value, direction=-1
    )


def with_group_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    by: str,
    row_id: str,
    ascending: bool = False,
) -> DataFrame:
    """Add each row's SQL ``RANK`` within its group, ordered on ``by`` (descending by default).

    ``row_id`` spreads a large tie over several slices; it does not affect the rank.
    """
    sorted_df = range_sort(df, *group_cols, asc(by) if ascending else desc(by), row_id)
    sorted_df = sum_before(sorted_df, group_cols, "_earlier", lit(1))
    sorted_df = sum_before(sorted_df, [*group_cols, by], "_tied", lit(1))
    return sorted_df.select(
        *df.columns, (col("_earlier") - col("_tied") + 1).alias(output_col)
    )


def exact_median(
    df: DataFrame, key_col: str, value_col: str, sizes_df: DataFrame
) -> DataFrame:
    """Compute the exact ``median`` of the non-null values per key, as a double.

    ``sizes_df`` is a materialized table of the requested keys, with non-null counts in ``size``.
    """
    counts_df = df.where(isnotnull(value_col)).groupBy(key_col, value_col).count()
    cumulative_df = sum_before(
        range_sort(counts_df, key_col, value_col), [key_col], "below", col("count")
    )
    # The midpoint falls inside one value's cumulative count range, or on the boundary of two.
    midpoint = col("size") / 2
    spans_midpoint = midpoint.between(col("below"), col("below") + col("count"))
    return (
        skew_join(cumulative_df, sizes_df, key_col)
        .where(spans_midpoint)
        .groupBy(key_col)
        .agg(((F.min(value_col) + F.max(value_col)).cast("double") / 2).alias("median"))
    )


def _with_nearest_non_null(
    sorted_df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    value: Column,
    direction: int,
) -> DataFrame:
    position = col(POSITION) * direction
    local_value = last(value, ignorenulls=True).over(
        _preceding_rows_window([SLICE, *group_cols], position)
    )
    if _is_single_slice(sorted_df):
        return sorted_df.withColumn(output_col, local_value)
    boundary_value = max_by(value, when(value.isNotNull(), position))
    boundaries_df = sorted_df.groupBy(SLICE, *group_cols).agg(
        boundary_value.alias("_edge")
    )
    carry = last("_edge", ignorenulls=True).over(
        _preceding_rows_window(group_cols, col(SLICE) * direction)
    )
    joined_df = _with_carry(
        sorted_df.withColumn(output_col, local_value), group_cols, boundaries_df, carry
    )
    return joined_df.withColumn(output_col, ifnull(output_col, "_carry")).drop("_carry")


def _with_carry(
    df: DataFrame, group_cols: Sequence[str], slice_aggs_df: DataFrame, carry: Column
) -> DataFrame:
    """Add ``_carry``, which is null unless the row's group began in another slice."""
    # Wrapping the keys in a struct makes the join null-safe.
    join_key = struct(SLICE, *group_cols).alias("_part")
    carry_df = slice_aggs_df.select(join_key, carry.alias("_carry")).where(
        isnotnull("_carry")
    )
    return (
        df.select("*", join_key)
        .join(broadcast(carry_df), "_part", "left")
        .drop("_part")
    )


def _is_single_slice(sorted_df: DataFrame) -> bool:
    """Return whether the data spans at most one file, so no carry-over is needed."""
    return len(sorted_df.inputFiles()) <= 1


def _preceding_rows_window(
    partition_cols: Sequence[str], sort_col: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _lookup_by_slice(values_by_slice: dict) -> Column:
    """Return an expression that looks up the value for the row's slice."""
    values = [
        values_by_slice.get(index, 0)
        for index in range(max(values_by_slice, default=0) + 1)
    ]
    return get(lit(values), SLICE)
