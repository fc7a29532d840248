"""Approximate reports that shuffle a fixed-size sketch per group instead of the fact rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
)

from tillstar.functions.measures import distinct_sketch, fact_count, sum_columns
from tillstar.operators.star_joins import sales_with
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import save_table

CUSTOMER_SKETCHES = "customer_sketches"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an estimated quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def approx_distinct_customers(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per store country and month, per country, and overall.

    One HyperLogLog sketch per country and month is saved to ``customer_sketches``. Coarser grains
    are computed by merging those sketches, without rescanning the facts.
    """
    month_start = trunc("sale_date", "month").alias("month_start")
    sketches = (
        sales_with(Tables(spark, tables_dir), "sale_date", "store_country", how="inner")
        .where(isnotnull("customer_id"))
        .groupBy(col("store_country").alias("country"), month_start)
        .agg(fact_count(), distinct_sketch("customer_id").alias("sketch"))
    )
    return roll_up_sketches(save_table(sketches, CUSTOMER_SKETCHES, output))


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored ``customer_sketches`` into distinct count estimates at all three grains."""
    rollup_level = grouping("country") + grouping("month_start")
    return (
        sketches.rollup("country", "month_start")
        .agg(
            lit(["country_month", "country", "all"])[rollup_level].alias("grain"),
            *sum_columns("facts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
        .select("grain", "country", "month_start", "facts", "approx_customers")
    )


def approx_sale_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of the sale total per category."""
    total = col("sale_total_price")
    estimates = percentile_approx(total, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        sales_with(Tables(spark, tables_dir), "product_category")
        .where(total.isNotNull())
        .groupBy(col("product_category").alias("category"))
        .agg(
            fact_count(),
            F.min(total).alias("min_total"),
            F.max(total).alias("max_total"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
