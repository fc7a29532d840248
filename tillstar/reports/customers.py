"""Customer value, cohort retention and product return reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    floor,
    isnotnull,
    months_between,
    struct,
    trunc,
    when,
)

from tillstar.functions.measures import fact_count, total_revenue
from tillstar.operators.ordered import (
    exact_median,
    range_sort,
    last_before,
    with_group_rank,
)
from tillstar.operators.star_joins import sales_with, join_dimensions
from tillstar.schema import FACT_SALES
from tillstar.session import run_concurrently
from tillstar.sources.tables import Tables
from tillstar.sources.workspace import materialize, materialize_with_metrics


def customer_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return activity, total and median spend, and spend quintile for each customer with sales."""
    tables = Tables(spark, tables_dir)
    activity = (
        sales_with(tables, "sale_date")
        .groupBy("customer_id")
        .agg(
            fact_count(),
            total_revenue(),
            count("sale_total_price").alias("priced"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            count_distinct("sale_date").alias("active_days"),
        )
    )
    customers, metrics = materialize_with_metrics(
        join_dimensions(activity, tables, "customer_email", how="inner"),
        customers=count("*"),
    )
    group_sizes = customers.select("customer_id", col("priced").alias("size"))
    medians, ranked = run_concurrently(
        spark,
        lambda: exact_median(
            tables.read(FACT_SALES.name), "customer_id", "sale_total_price", group_sizes
        ),
        lambda: with_group_rank(
            customers, [], "rank", "revenue", "customer_id", ascending=True
        ),
    )
    quintile = 1 + floor(5 * (col("rank") - 1) / max(metrics["customers"], 1))
    return ranked.join(medians, "customer_id", "left").select(
        "customer_id",
        "customer_email",
        "facts",
        "revenue",
        col("median").alias("median_sale"),
        "first_sale",
        "last_sale",
        "active_days",
        quintile.cast("int").alias("quintile"),
    )


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month.

    Facts are pre-aggregated by month, so each window has one row per month even for skewed keys.
    """
    monthly_sales = (
        sales_with(Tables(spark, tables_dir), "sale_date", how="inner")
        .where(isnotnull("customer_id"))
        .groupBy("customer_id", trunc("sale_date", "month").alias("sale_month"))
        .agg(total_revenue())
        .withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", months_between("sale_month", "cohort_month").cast("int")
        )
    )
    cohorts = monthly_sales.groupBy("cohort_month", "months_since").agg(
        count("*").alias("active_customers"), total_revenue("revenue")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of the product as of the return date.

    A return is a fact with a negative quantity. Returns with no matching purchase, or with a
    missing customer, product or date, have null purchase columns and should be reviewed. Ties
    between same-day purchases are broken by taking the last one loaded.
    """
    join_keys = ["customer_id", "product_id"]
    quantity = col("sale_quantity")
    line_items = (
        sales_with(Tables(spark, tables_dir), "sale_date")
        .where(quantity != 0)
        .select(
            "fact_id",
            *join_keys,
            "sale_date",
            quantity,
            (quantity < 0).alias("is_return"),
        )
    )
    returns = materialize(line_items.where("is_return"))
    has_keys = (
        isnotnull("customer_id") & isnotnull("product_id") & isnotnull("sale_date")
    )
    candidates = line_items.where(has_keys).join(returns, join_keys, "left_semi")
    sorted_df = range_sort(candidates, *join_keys, "sale_date", "is_return", "fact_id")
    purchase = when(quantity > 0, struct("fact_id", "sale_date", quantity))
    matched = last_before(sorted_df, join_keys, "purchase", purchase).where("is_return")
    return matched.unionByName(
        returns.where(~has_keys), allowMissingColumns=True
    ).select(
        "fact_id",
        *join_keys,
        col("sale_date").alias("return_date"),
        (-quantity.cast("bigint")).alias("returned_units"),
        col("purchase.fact_id").alias("purchase_fact_id"),
        col("purchase.sale_quantity").alias("purchased_units"),
        datediff("sale_date", "purchase.sale_date").alias("days_kept"),
    )
