"""Aggregates and labels shared by reports. Sums ignore nulls and default to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    ifnull,
    lit,
    substring,
    when,
    zeroifnull,
)

MONEY_TYPE = "decimal(22,2)"

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def fact_count() -> Column:
    """Count rows as ``facts``."""
    return count("*").alias("facts")


def total_units(quantity_col: str = "sale_quantity") -> Column:
    """Sum the quantity column as ``units``."""
    return zeroifnull(F.sum(quantity_col)).alias("units")


def total_revenue(amount_col: str = "sale_total_price") -> Column:
    """Sum the amount column as ``revenue``."""
    return to_money(F.sum(amount_col)).alias("revenue")


def sum_columns(*columns: str) -> list[Column]:
    """Sum pre-aggregated columns, keeping their names."""
    return [F.sum(column).alias(column) for column in columns]


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return zeroifnull(amount).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless ``denominator`` is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def mean(column: str) -> Column:
    """Compute the mean of a decimal column as a double; ``avg`` would keep only six decimals."""
    return safe_divide(F.sum(column), count(column))


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return ifnull(substring(col(date_col).cast("string"), 1, 7), lit("unknown"))


def distinct_sketch(column: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values in an integer column."""
    return hll_sketch_agg(column, _SKETCH_BITS)
