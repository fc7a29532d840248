"""Exact statistics of many columns from a single shuffle of their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    isnull,
    lit,
    nvl2,
    posexplode,
    when,
)

from tillstar.operators.groups import union_all


def compute_column_statistics(
    tables: dict[str, DataFrame], *statistics: Column
) -> DataFrame:
    """Compute one row of statistics per ``table_name`` and ``column_name``, even for empty tables.

    The ``statistics`` aggregate over one row per distinct ``value``, cast to string, with its
    frequency in ``copies``. Null is always included, with a frequency of 0 if the column has none.
    """
    table_names = []
    column_names = []
    unpivoted_dfs = []
    for name, df in tables.items():
        string_values = array(*(col(column).cast("string") for column in df.columns))
        unpivoted_df = df.select(posexplode(string_values).alias("column_no", "value"))
        unpivoted_dfs.append(
            unpivoted_df.withColumn("column_no", col("column_no") + len(column_names))
        )
        table_names += [name] * len(df.columns)
        column_names += df.columns

    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(count("*").alias("copies"))
    )
    zero_counts_df = counts_df.sparkSession.range(
        len(column_names), numPartitions=1
    ).select(col("id").cast("int").alias("column_no"), lit(0).alias("copies"))
    return (
        union_all([counts_df, zero_counts_df])
        .groupBy("column_no")
        .agg(
            get(lit(table_names), "column_no").alias("table_name"),
            get(lit(column_names), "column_no").alias("column_name"),
            *statistics,
        )
        .drop("column_no")
    )


def null_count_statistic() -> Column:
    """Return an aggregate that counts a column's nulls."""
    return F.sum(when(isnull("value"), col("copies")))


def max_frequency_statistic() -> Column:
    """Return an aggregate for the frequency of the most common non-null value, or 0 if none."""
    return F.max(nvl2("value", "copies", lit(0)))
