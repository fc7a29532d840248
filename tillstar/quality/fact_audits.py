"""Fact table audits for missing, duplicate and late-arriving rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from tillstar.functions.measures import fact_count, to_money, sum_columns, total_revenue
from tillstar.operators.ordered import range_sort, last_before
from tillstar.operators.star_joins import sales_with
from tillstar.schema import FACT_SALES
from tillstar.sources.tables import Tables

LATE_AFTER_DAYS = 7

_SALE_COLUMNS = """
    customer_id seller_id store_id product_id sale_date_id sale_quantity sale_total_price
""".split()


def source_row_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List gaps in each source file's loaded row numbers, which indicate lost or rejected rows.

    Assumes row numbers start at 1. Rows missing after a file's last fact cannot be detected.
    """
    row_id = col("source_row_id")
    facts = Tables(spark, tables_dir).read(FACT_SALES.name)
    loaded = facts.select("source_file", row_id).dropna().where(row_id > 0).distinct()
    lagged = last_before(
        range_sort(loaded, "source_file", row_id), ["source_file"], "previous", row_id
    )
    expected_id = zeroifnull("previous") + 1
    return lagged.where(row_id > expected_id).select(
        "source_file",
        expected_id.alias("first_missing"),
        (row_id - 1).alias("last_missing"),
        (row_id - expected_id).alias("missing_rows"),
    )


def duplicate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find potential duplicate sales, e.g. from a file redelivered under a new name.

    Their event ids differ, so the load cannot deduplicate them. Facts match when their dimension
    keys, date, quantity and total are all non-null and equal. ``excess_revenue`` is the revenue of
    all copies but one.
    """
    row_count = count("*")
    return (
        Tables(spark, tables_dir)
        .read(FACT_SALES.name)
        .dropna(subset=_SALE_COLUMNS)
        .groupBy(_SALE_COLUMNS)
        .agg(
            row_count.alias("copies"),
            F.min("fact_id").alias("first_fact_id"),
            F.max("fact_id").alias("last_fact_id"),
            to_money(col("sale_total_price") * (row_count - 1)).alias("excess_revenue"),
        )
        .where(col("copies") > 1)
    )


def load_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the latency in days from sale to load, by load month.

    Percentiles are exact. They are computed from a latency histogram to avoid sorting the facts.
    """
    load_date = to_date("created_at")
    histogram = (
        sales_with(Tables(spark, tables_dir), "sale_date", how="inner")
        .where(isnotnull("created_at"))
        .groupBy(
            trunc(load_date, "month").alias("load_month"),
            datediff(load_date, "sale_date").alias("days"),
        )
        .agg(fact_count(), total_revenue())
    )
    month_window = Window.partitionBy("load_month")
    counts = histogram.withColumns(
        {
            "so_far": F.sum("facts").over(month_window.orderBy("days")),
            "in_month": F.sum("facts").over(month_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(counts.so_far * 100 >= counts.in_month * percent, counts.days)
        )

    is_late = counts.days > LATE_AFTER_DAYS
    return counts.groupBy("load_month").agg(
        *sum_columns("facts"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(99).alias("p99_days"),
        F.max("days").alias("max_days"),
        zeroifnull(F.sum(when(is_late, counts.facts))).alias("late_facts"),
        to_money(F.sum(when(is_late, counts.revenue))).alias("late_revenue"),
    )
