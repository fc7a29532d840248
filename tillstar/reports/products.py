"""Reports on product performance, ratings and sales of expired products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    datediff,
    desc,
    greatest,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
    year,
)

from tillstar.functions.measures import (
    fact_count,
    mean,
    safe_divide,
    total_revenue,
    total_units,
)
from tillstar.operators.ordered import range_sort, number_rows, sum_before
from tillstar.operators.star_joins import sales_with, join_metrics, join_dimensions
from tillstar.schema import DIM_PRODUCT, FACT_SALES
from tillstar.sources.tables import Tables

TOP_PRODUCTS = 10
# ABC class cutoffs: exclusive upper bounds on the revenue share of all higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def product_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each product's sales, revenue rank and ABC class."""
    tables = Tables(spark, tables_dir)
    sales = (
        tables.read(FACT_SALES.name)
        .groupBy("product_id")
        .agg(fact_count(), total_units(), total_revenue())
    )
    product_dim = tables.read(DIM_PRODUCT.name).select(
        "product_id", "product_name", "category"
    )
    products = join_metrics(product_dim, sales, "product_id")

    revenue = col("revenue")
    sorted_df = range_sort(products, revenue.desc(), "product_id")
    total_positive_revenue = sorted_df.where(revenue > 0).agg(F.sum(revenue)).scalar()
    ranked = sum_before(
        number_rows(sorted_df, "revenue_position"), [], "earlier", revenue
    )
    abc_class = (
        when(revenue <= 0, "C")
        .when(col("earlier") * 100 < total_positive_revenue * CLASS_A_PERCENT, "A")
        .when(col("earlier") * 100 < total_positive_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        *products.columns, "revenue_position", abc_class.alias("abc_class")
    )


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten products by units sold for each category and year.

    Spark applies the limit in each task before the shuffle, so large categories do not cause skew.
    """
    tables = Tables(spark, tables_dir)
    yearly_sales = (
        sales_with(tables, "sale_date", how="inner")
        .groupBy(year("sale_date").alias("sale_year"), "product_id")
        .agg(total_units(), total_revenue())
    )
    rank_window = Window.partitionBy("sale_year", "category").orderBy(
        desc("units"), desc("revenue"), "product_id"
    )
    return (
        join_dimensions(
            yearly_sales, tables, "product_name", "product_category", how="inner"
        )
        .withColumnRenamed("product_category", "category")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= TOP_PRODUCTS)
        .select(
            "sale_year",
            "category",
            "place",
            "product_id",
            "product_name",
            "units",
            "revenue",
        )
    )


def rating_sales_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute average ratings and the correlation between rating and units sold per category."""
    tables = Tables(spark, tables_dir)
    rating = col("rating")
    units = col("units")
    weight = greatest("reviews", lit(0))
    rated_products = tables.read(DIM_PRODUCT.name).where(rating.isNotNull())
    sales = tables.read(FACT_SALES.name).groupBy("product_id").agg(total_units())
    has_variance = (F.min(rating) < F.max(rating)) & (F.min(units) < F.max(units))
    # Spark's built-in corr fails in ANSI mode when a group has zero variance.
    pearson = try_divide(
        covar_pop(rating, units), stddev_pop(rating) * stddev_pop(units)
    )
    return (
        join_metrics(rated_products, sales, "product_id")
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            mean("rating").alias("average_rating"),
            safe_divide(F.sum(rating * weight), F.sum(weight)).alias("weighted_rating"),
            when(has_variance, pearson).alias("correlation"),
        )
    )


def expired_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate sales made after the product's expiry date by store and product."""
    return (
        sales_with(
            Tables(spark, tables_dir), "sale_date", "product_expiry_date", how="inner"
        )
        .where(col("sale_date") > col("product_expiry_date"))
        .groupBy("store_id", "product_id")
        .agg(
            fact_count(),
            total_units(),
            total_revenue(),
            F.min("sale_date").alias("first_sale"),
            F.max(datediff("sale_date", "product_expiry_date")).alias("max_days_over"),
        )
    )
