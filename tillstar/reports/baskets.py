"""Market basket analysis reports."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, size, sort_array, struct

from tillstar.operators.pairs import find_frequent_pairs
from tillstar.operators.star_joins import sales_with
from tillstar.schema import FACT_SALES
from tillstar.session import run_concurrently
from tillstar.sources.tables import Tables
from tillstar.sources.workspace import materialize, materialize_with_metrics

MIN_SHARED_BASKETS = 3
# A frequent category set must meet both a minimum percentage and a minimum number of customers.
MIN_SUPPORT_PERCENT = 2
MIN_CUSTOMERS = 10

_VISIT_KEY = ("customer_id", "store_id", "sale_date_id")


def product_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three baskets, with confidence and lift.

    A basket is the set of products one customer bought in one store on one day.
    """
    facts = Tables(spark, tables_dir).read(FACT_SALES.name)
    line_items = materialize(
        facts.select(*_VISIT_KEY, "product_id").dropna().distinct()
    )
    basket_items = line_items.select(struct(*_VISIT_KEY), "product_id").toDF(
        "basket", "item"
    )
    support_counts, total_baskets = run_concurrently(
        spark,
        lambda: materialize(
            basket_items.groupBy("item").agg(count("*").alias("baskets"))
        ),
        line_items.select(*_VISIT_KEY).distinct().count,
    )
    confidence = col("together") / col("baskets_a")
    return (
        find_frequent_pairs(basket_items, support_counts, MIN_SHARED_BASKETS)
        .toDF("product_a", "product_b", "together")
        .join(support_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(support_counts.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "together", "baskets_a", "baskets_b")
        .withColumn("confidence", confidence)
        .withColumn("lift", confidence * total_baskets / col("baskets_b"))
    )


def frequent_category_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find frequent category itemsets with FP-Growth, with a minimum support of 2% of customers."""
    sales = sales_with(Tables(spark, tables_dir), "product_category", how="inner")
    purchases = materialize(
        sales.select("customer_id", "product_category").dropna().distinct()
    )
    customer_count, support_counts = run_concurrently(
        spark,
        purchases.select("customer_id").distinct().count,
        lambda: materialize(purchases.groupBy("product_category").count()),
    )
    min_count = max(
        math.ceil(customer_count * MIN_SUPPORT_PERCENT / 100), MIN_CUSTOMERS
    )

    # Prune infrequent categories first to keep transactions small, even for a catch-all account.
    transactions, metrics = materialize_with_metrics(
        purchases.join(
            support_counts.where(col("count") >= min_count),
            "product_category",
            "left_semi",
        )
        .groupBy("customer_id")
        .agg(collect_list("product_category").alias("items"))
        .select("items"),
        lists=count("*"),
    )
    # FPGrowth takes a fraction and rounds the count up; subtracting 0.5 makes the threshold exact.
    min_support = min((min_count - 0.5) / max(metrics["lists"], 1), 1.0)
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=spark.sparkContext.defaultParallelism
    )
    return fp_growth.fit(transactions).freqItemsets.select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("customers"),
        (col("freq") / max(customer_count, 1)).alias("support"),
    )
