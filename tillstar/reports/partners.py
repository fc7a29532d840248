"""Store, seller and supplier performance reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tillstar.functions.measures import (
    fact_count,
    mean,
    safe_divide,
    sum_columns,
    total_revenue,
    total_units,
)
from tillstar.operators.groups import with_group_aggregates
from tillstar.operators.ordered import with_group_rank
from tillstar.operators.star_joins import sales_with, join_metrics, join_dimensions
from tillstar.schema import DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER, FACT_SALES
from tillstar.sources.tables import Tables


def store_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each store's sales, average sale, and revenue share and rank within its country."""
    tables = Tables(spark, tables_dir)
    sales = (
        tables.read(FACT_SALES.name)
        .groupBy("store_id")
        .agg(
            fact_count(),
            count_distinct("customer_id").alias("customers"),
            total_units(),
            total_revenue(),
            count("sale_total_price").alias("priced"),
        )
    )
    store_dim = tables.read(DIM_STORE.name).select("store_id", "store_name", "country")
    stores = with_group_aggregates(
        join_metrics(store_dim, sales, "store_id"),
        "country",
        F.sum("revenue").alias("of_country"),
    ).withColumns(
        {
            "average_sale": safe_divide(col("revenue"), col("priced")),
            "country_share": safe_divide(col("revenue"), col("of_country")),
        }
    )
    report = stores.drop("priced", "of_country")
    return with_group_rank(
        report, ["country"], "country_rank", by="revenue", row_id="store_id"
    )


def seller_quarterly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank sellers by quarterly revenue and include their rank in the previous quarter."""
    tables = Tables(spark, tables_dir)
    quarterly_sales = (
        sales_with(tables, "sale_date", how="inner")
        .groupBy("seller_id", trunc("sale_date", "quarter").alias("quarter_start"))
        .agg(fact_count(), total_revenue())
    )
    sellers = join_dimensions(
        quarterly_sales, tables, "seller_email", how="inner"
    ).select("seller_id", "quarter_start", "seller_email", "facts", "revenue")
    ranked = with_group_rank(
        sellers, ["quarter_start"], "revenue_rank", by="revenue", row_id="seller_id"
    )
    window = Window.partitionBy("seller_id").orderBy("quarter_start")
    is_consecutive = lag("quarter_start").over(window) == add_months(
        "quarter_start", -3
    )
    return ranked.withColumn(
        "previous_rank", when(is_consecutive, lag("revenue_rank").over(window))
    )


def supplier_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return product count, average list price, sales and top product by revenue per supplier."""
    tables = Tables(spark, tables_dir)
    product_stats = (
        tables.read(DIM_PRODUCT.name)
        .groupBy("supplier_id")
        .agg(count("*").alias("products"), mean("price").alias("average_price"))
    )
    sort_key = when(isnotnull("product_id"), struct(-col("revenue"), "product_id"))
    sales = (
        tables.read(FACT_SALES.name)
        .groupBy("supplier_id", "product_id")
        .agg(fact_count(), total_units(), total_revenue())
        .groupBy("supplier_id")
        .agg(
            *sum_columns("facts", "units"),
            total_revenue("revenue"),
            F.min(sort_key)["product_id"].alias("top_product_id"),
        )
    )
    zero_filled = {
        name: zeroifnull(name) for name in ("products", "facts", "units", "revenue")
    }
    return (
        tables.read(DIM_SUPPLIER.name)
        .select("supplier_id", "supplier_name", "country")
        .join(product_stats, "supplier_id", "left")
        .join(sales, "supplier_id", "left")
        .withColumns(zero_filled)
    )
