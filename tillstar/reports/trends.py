"""Sales time series and cube reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    sequence,
    shiftright,
    trunc,
    unix_date,
    year,
)

from tillstar.functions.measures import (
    fact_count,
    to_money,
    safe_divide,
    sum_columns,
    total_revenue,
    total_units,
)
from tillstar.operators.groups import union_all
from tillstar.operators.star_joins import sales_with, join_dimensions
from tillstar.sources.tables import Tables
from tillstar.sources.workspace import materialize_with_metrics

_CUBE_DIMENSIONS = ("sale_year", "store_country", "category")

# Window frame start for each rolling sum, in days relative to the current row.
_ROLLING_SUMS = {
    "revenue_7d": -6,
    "revenue_28d": -27,
    "revenue_to_date": Window.unboundedPreceding,
}


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate sales for every combination of year, store country, category and pet type.

    ``rolled_up`` is a bitmask of the rolled-up columns, with values 8, 4, 2 and 1 respectively.

    A plain cube with a distinct count would shuffle every purchase sixteen times. Instead, each
    customer is flagged once per group up front, so the cube only sums finest-grain aggregates.
    """
    tables = Tables(spark, tables_dir)
    customer_sales = (
        sales_with(tables, "sale_date", "store_country", "product_category")
        .withColumns(
            {"sale_year": year("sale_date"), "category": col("product_category")}
        )
        .groupBy(*_CUBE_DIMENSIONS, "customer_id")
        .agg(fact_count(), total_units(), total_revenue())
    )
    flags = _build_first_visit_flags()
    dimensions = [*_CUBE_DIMENSIONS, "pet_type"]
    totals = sum_columns("facts", "units", "revenue", *flags)
    grouping_id = F.grouping_id().cast("int")
    # Each customer has one pet type, so the lowest bit does not affect which flag is summed.
    customer_count = array(*map(F.sum, flags))[shiftright(grouping_id, 1)]
    return (
        join_dimensions(customer_sales, tables, "customer_pet_type")
        .withColumns({"pet_type": col("customer_pet_type"), **flags})
        .groupBy(dimensions)
        .agg(*totals)
        .cube(dimensions)
        .agg(
            grouping_id.alias("rolled_up"),
            customer_count.alias("customers"),
            *sum_columns("facts", "units"),
            total_revenue("revenue"),
        )
        .select("rolled_up", *dimensions, "facts", "customers", "units", "revenue")
    )


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each category's gap-filled monthly revenue with the previous month and year."""
    tables = Tables(spark, tables_dir)
    month_start = trunc("sale_date", "month").alias("month_start")
    monthly_sales = (
        join_dimensions(
            sales_with(tables, "sale_date", how="inner"), tables, "product_category"
        )
        .groupBy(col("product_category").alias("category"), month_start)
        .agg(fact_count(), total_revenue())
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    ytd_window = Window.partitionBy("category", year("month_start")).orderBy(
        "month_start"
    )
    previous_revenue = lag("revenue").over(category_window)
    return _fill_missing_months(monthly_sales).withColumns(
        {
            "previous_month_revenue": previous_revenue,
            "previous_year_revenue": lag("revenue", 12).over(category_window),
            "year_to_date": to_money(F.sum("revenue").over(ytd_window)),
            "month_growth": safe_divide(
                col("revenue") - previous_revenue, previous_revenue
            ),
        }
    )


def store_rolling_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each store's daily revenue with its 7-day, 28-day and running totals.

    Facts are pre-aggregated by day, so each window has one row per day even for high-volume stores.
    """
    window = Window.partitionBy("store_id").orderBy("day")
    rolling_sums = {
        name: to_money(
            F.sum("revenue").over(window.rangeBetween(start, Window.currentRow))
        )
        for name, start in _ROLLING_SUMS.items()
    }
    return (
        sales_with(Tables(spark, tables_dir), "sale_date", how="inner")
        .where(isnotnull("store_id"))
        .groupBy("store_id", "sale_date")
        .agg(total_revenue())
        .withColumn("day", unix_date("sale_date"))
        .withColumns(rolling_sums)
        .drop("day")
    )


def _build_first_visit_flags() -> dict[str, Column]:
    """Build one flag per subset of ``_CUBE_DIMENSIONS``, ordered by grouping id: 1 for a customer's
    first row in each group, otherwise 0.

    Every subset is a prefix of a rotation of the dimensions, so three sorts cover all eight. Each
    customer's window has at most one row per cube cell, regardless of purchase volume.
    """
    flags = {}
    for rotation in range(len(_CUBE_DIMENSIONS)):
        sort_keys = _CUBE_DIMENSIONS[rotation:] + _CUBE_DIMENSIONS[:rotation]
        window = Window.partitionBy("customer_id").orderBy(*sort_keys)
        is_first = lag("customer_id").over(window).isNull()
        for prefix_len in range(len(sort_keys) + 1):
            if prefix_len:
                dim = sort_keys[prefix_len - 1]
                is_first |= ~equal_null(dim, lag(dim).over(window))
            bits = "".join(
                "0" if dim in sort_keys[:prefix_len] else "1"
                for dim in _CUBE_DIMENSIONS
            )
            flags[f"mark_{bits}"] = (is_first & isnotnull("customer_id")).cast("int")
    return dict(sorted(flags.items()))


def _fill_missing_months(df: DataFrame) -> DataFrame:
    """Fill gaps so that every category has a row for each month in the overall date range."""
    df, date_range = materialize_with_metrics(
        df,
        first=F.min("month_start").cast("string"),
        last=F.max("month_start").cast("string"),
    )
    first, last = (lit(date_range[bound]).cast("date") for bound in ("first", "last"))
    calendar = explode(sequence(first, last, expr("INTERVAL 1 MONTH"))).alias(
        "month_start"
    )
    date_spine = df.select("category").distinct().select("category", calendar)
    return (
        union_all([df, date_spine.withColumn("facts", lit(0))])
        .groupBy("category", "month_start")
        .agg(*sum_columns("facts"), total_revenue("revenue"))
    )
