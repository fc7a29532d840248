"""A four-week forecast of daily units per category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from tillstar.functions.measures import total_units
from tillstar.models.common import commit_with_metrics, max_sale_day
from tillstar.operators.star_joins import sales_with, join_metrics
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import get_output_warehouse
from tillstar.sources.workspace import materialize_with_metrics

FORECAST = "category_demand"
HORIZON_DAYS = 28

# Use whole weeks so that every weekday is weighted equally.
_LEVEL_DAYS = 56
_SHARE_DAYS = 182
_YEAR_DAYS = 364


def forecast_category_demand(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest a forecast of daily units per category, holding out the last four weeks.

    Individual categories are too noisy to model, so total demand is forecast and then allocated
    top-down. The result is saved as ``category_demand``, along with its squared error and that of
    a baseline that always predicts the category mean.
    """
    daily_units, day_range = materialize_with_metrics(
        sales_with(
            Tables(spark, tables_dir), "sale_date", "product_category", how="inner"
        )
        .where(isnotnull("product_category"))
        .groupBy(
            col("product_category").alias("category"),
            unix_date("sale_date").alias("day"),
        )
        .agg(total_units()),
        first=zeroifnull(F.min("day")),
        last=max_sale_day(),
    )
    forecast = forecast_units(
        daily_units, day_range["first"], day_range["last"] - HORIZON_DAYS + 1
    )
    transaction = get_output_warehouse(spark, output).begin()
    backtest = transaction.replace(
        FORECAST,
        join_metrics(forecast, daily_units, "category", "day").select(
            "category",
            date_from_unix_date("day").alias("sale_date"),
            col("units").alias("actual_units"),
            "forecast_units",
            "mean_units",
        ),
    )
    errors = backtest.agg(
        F.sum((backtest.actual_units - backtest.forecast_units) ** 2).alias(
            "squared_error"
        ),
        F.sum((backtest.actual_units - backtest.mean_units) ** 2).alias(
            "baseline_squared_error"
        ),
    )
    commit_with_metrics(transaction, FORECAST, errors.first().asDict())
    return backtest.drop("mean_units")


def forecast_units(
    daily_units: DataFrame, history_start: int, cutoff: int
) -> DataFrame:
    """Forecast daily units per category for four weeks from day ``cutoff``, using earlier days.

    Total demand is the recent level multiplied by a seasonal factor from the same weeks last year
    and a weekday weight. It is allocated to categories by their share of the last 26 weeks.
    """
    history = daily_units.where(col("day") < cutoff)
    history_days = max(cutoff - history_start, 1)
    year_ago = cutoff - _YEAR_DAYS
    weekday = pmod("day", lit(7))
    half_year_units = _sum_units_between(cutoff - _SHARE_DAYS, cutoff)
    recent_total, half_year_total, preseason_total, season_total, weekday_totals = (
        history.agg(
            _sum_units_between(cutoff - _LEVEL_DAYS, cutoff),
            half_year_units,
            _sum_units_between(year_ago - _LEVEL_DAYS, year_ago),
            _sum_units_between(year_ago, year_ago + HORIZON_DAYS),
            array(*(_sum_units_where(weekday == index) for index in range(7))),
        ).first()
    )

    level = recent_total / min(_LEVEL_DAYS, history_days)
    if (
        history_start <= year_ago - _LEVEL_DAYS
        and min(preseason_total, season_total) > 0
    ):
        # Dampen the seasonal factor with a square root, since it is based on only one year.
        level *= (
            (season_total / HORIZON_DAYS) / (preseason_total / _LEVEL_DAYS)
        ) ** 0.5
    level_per_unit = level / half_year_total if half_year_total > 0 else 0.0
    weekday_weight = lit(
        _compute_weekday_weights(weekday_totals, history_start, cutoff)
    )[weekday]
    return (
        history.groupBy("category")
        .agg(
            (half_year_units * level_per_unit).alias("level"),
            (F.sum("units") / history_days).alias("mean_units"),
        )
        .withColumn(
            "day", explode(sequence(lit(cutoff), lit(cutoff + HORIZON_DAYS - 1)))
        )
        .withColumn("forecast_units", greatest(col("level") * weekday_weight, lit(0.0)))
        .drop("level")
    )


def _sum_units_between(start: int, end: int) -> Column:
    """Sum the units from day ``start`` (inclusive) to day ``end`` (exclusive)."""
    return _sum_units_where(col("day").between(start, end - 1))


def _sum_units_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("units"))))


def _compute_weekday_weights(
    weekday_totals: list[int], start: int, end: int
) -> list[float]:
    """Return each weekday's mean units relative to the average across weekdays.

    All weights are 1 if there is less than a full week of history or no positive total.
    """
    day_counts = [
        len(range(start + (weekday - start) % 7, end, 7)) for weekday in range(7)
    ]
    if not all(day_counts) or max(weekday_totals) <= 0:
        return [1.0] * 7
    means = [max(total, 0) / days for total, days in zip(weekday_totals, day_counts)]
    return [7 * mean / sum(means) for mean in means]
