"""Impute missing sale totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    ifnull,
    lit,
    log2,
    percentile_approx,
    trunc,
    try_divide,
    when,
)

from tillstar.functions.measures import to_money
from tillstar.models.common import (
    commit_with_metrics,
    get_test_rows,
    assign_split,
    get_training_rows,
)
from tillstar.operators.star_joins import sales_with
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import Snapshot, Transaction, get_output_warehouse
from tillstar.sources.workspace import materialize

MODEL = "sale_totals"
# The model is stored as two factor tables, listed here by join key.
FACTOR_TABLES = {
    "sale_month": "price_drift_factors",
    "quantity_band": "quantity_discount_factors",
}

_MIN_EXAMPLES = 3
# Quantities below this each get their own band; the rest are bucketed by powers of two.
_FIRST_WIDE_BAND = 8
_MEDIAN_ACCURACY = 1000


def estimate_sale_totals(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate every sale's total from its list total, learning price drift and bulk discounts.

    The estimate is the list total times a month factor and a quantity factor. Factors are medians,
    so they are robust to coupons and mistyped totals. One in five complete facts is held out for
    testing; the median absolute error is saved with the factors, along with a list-total baseline.
    """
    price = col("product_price")
    quantity = col("sale_quantity")
    sales = materialize(
        sales_with(Tables(spark, tables_dir), "sale_date", "product_price", how="inner")
        .where((quantity > 0) & (price > 0))
        .withColumn("list_total", to_money(price * quantity))
        .select(
            "fact_id", "list_total", "sale_total_price", "sale_date", "sale_quantity"
        )
    ).withColumn("split", assign_split("fact_id", "sale_total_price"))

    transaction = get_output_warehouse(spark, output).begin()
    _fit_factors(transaction, get_training_rows(sales))
    scored = with_estimated_total(sales, transaction)
    actual_total = col("sale_total_price").cast("double")
    metrics = get_test_rows(scored).agg(
        count("*").alias("test_rows"),
        _median(F.abs(actual_total - col("estimated_total"))).alias("median_error"),
        _median(F.abs(actual_total - col("list_total"))).alias("baseline_median_error"),
    )
    commit_with_metrics(transaction, MODEL, metrics.first().asDict())
    return scored.select(
        "fact_id", "split", "list_total", "sale_total_price", "estimated_total"
    )


def with_estimated_total(sales: DataFrame, model: Snapshot) -> DataFrame:
    """Score rows of ``list_total``, ``sale_date`` and ``sale_quantity`` with the saved factors."""
    scored = _init_estimates(sales)
    for join_key, table in FACTOR_TABLES.items():
        scored = _apply_factors(scored, model.read(table), join_key)
    return scored.drop(*FACTOR_TABLES)


def _fit_factors(transaction: Transaction, sales: DataFrame) -> None:
    """Fit and write each factor table in turn, using the residuals of the previous ones."""
    scored = _init_estimates(sales)
    residual = try_divide("sale_total_price", "estimated_total")
    for join_key, table in FACTOR_TABLES.items():
        factors = scored.groupBy(join_key).agg(
            when(count(residual) >= _MIN_EXAMPLES, _median(residual)).alias("factor")
        )
        scored = _apply_factors(
            scored, transaction.replace(table, factors.dropna()), join_key
        )


def _init_estimates(sales: DataFrame) -> DataFrame:
    """Initialise ``estimated_total`` to the list total and add the factor tables' join keys."""
    quantity = col("sale_quantity")
    power_of_two = F.pow(2.0, floor(log2(quantity))).cast("int")
    return sales.withColumns(
        {
            "estimated_total": col("list_total").cast("double"),
            "sale_month": trunc("sale_date", "month"),
            "quantity_band": when(quantity < _FIRST_WIDE_BAND, quantity).otherwise(
                power_of_two
            ),
        }
    )


def _apply_factors(sales: DataFrame, factors: DataFrame, join_key: str) -> DataFrame:
    estimate = col("estimated_total") * ifnull("factor", lit(1.0))
    joined = sales.join(factors, join_key, "left")
    return joined.withColumn("estimated_total", estimate).drop("factor")


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5, _MEDIAN_ACCURACY)
