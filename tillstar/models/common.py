"""Shared helpers for training jobs: train/test splits and persistence of models and metrics."""

import logging
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnotnull,
    isnull,
    unix_date,
    when,
    zeroifnull,
)

from tillstar.operators.star_joins import StarSource, sales_with
from tillstar.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Warehouse state keys for each job's evaluation metrics and model path.
METRICS = "metrics"
MODELS = "models"

HOLDOUT_MODULUS = 5


def assign_split(id_col: str, label_col: str) -> Column:
    """Return ``split``: ``unknown`` for null labels, ``test`` for every 5th id, else ``train``."""
    return (
        when(isnull(label_col), "unknown")
        .when(col(id_col) % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
        .alias("split")
    )


def get_training_rows(df: DataFrame) -> DataFrame:
    return df.where(col("split") == "train")


def get_test_rows(df: DataFrame) -> DataFrame:
    return df.where(col("split") == "test")


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that satisfy ``condition``."""
    return avg(condition.cast("int"))


def get_customer_sales(star: StarSource) -> DataFrame:
    """Return sales that have a customer and a date, adding ``day`` as days since the Unix epoch."""
    sales = sales_with(star, "sale_date", how="inner").where(isnotnull("customer_id"))
    return sales.withColumn("day", unix_date("sale_date"))


def max_sale_day() -> Column:
    """Return an aggregate expression for the maximum ``day``, or 0 if there are no sales."""
    return zeroifnull(F.max("day"))


def commit_with_metrics(transaction: Transaction, name: str, metrics: dict) -> None:
    """Log a job's evaluation metrics and commit them in the same transaction as its output."""
    log.info("%s: %s", name, metrics)
    transaction.state.setdefault(METRICS, {})[name] = metrics
    transaction.commit()


def save_model(
    warehouse: Warehouse, name: str, model: PipelineModel, metrics: dict
) -> None:
    """Save a fitted model to a new directory and register it as the current version of ``name``."""
    path = f"_models/{name}-{uuid4().hex}"
    model.save((warehouse.root / path).path)
    transaction = warehouse.begin()
    transaction.state.setdefault(MODELS, {})[name] = path
    commit_with_metrics(transaction, name, metrics)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    return PipelineModel.load(
        (warehouse.root / warehouse.snapshot().state[MODELS][name]).path
    )
