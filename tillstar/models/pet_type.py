"""Predict a customer's pet type from the product categories they buy.

The model is multinomial naive Bayes, stored as a table with one row per observed (label, category)
pair. It is joined rather than collected, so it scales to high-cardinality free-text values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    log2,
    struct,
    when,
)

from tillstar.models.common import (
    commit_with_metrics,
    get_test_rows,
    fraction_where,
    assign_split,
    get_training_rows,
)
from tillstar.operators.groups import skew_join
from tillstar.operators.star_joins import StarSource, sales_with, join_dimensions
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import get_output_warehouse
from tillstar.sources.workspace import materialize

MODEL = "pet_type"
MODEL_TABLE = "pet_type_model"


def predict_pet_type(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each buyer's pet type with naive Bayes, to impute missing values in the dimension.

    One in five labelled customers is held out for testing. The model is saved as ``pet_type_model``
    along with its test accuracy and that of a majority-class baseline.
    """
    star = Tables(spark, tables_dir)
    transaction = get_output_warehouse(spark, output).begin()
    features = materialize(
        join_dimensions(
            build_purchase_features(star), star, "customer_pet_type", how="inner"
        )
        .withColumnRenamed("customer_pet_type", "pet_type")
        .select("*", assign_split("customer_id", "pet_type"))
    )
    model = transaction.replace(MODEL_TABLE, fit(get_training_rows(features)))
    customers = features.select("customer_id", "split", "pet_type").distinct()
    predictions = materialize(customers.join(predict(features, model), "customer_id"))
    metrics = get_test_rows(predictions).agg(
        count("*").alias("test_rows"),
        fraction_where(col("pet_type") == col("predicted_pet_type")).alias("accuracy"),
        fraction_where(col("pet_type") == _get_most_common_label(model)).alias(
            "baseline_accuracy"
        ),
    )
    commit_with_metrics(transaction, MODEL, metrics.first().asDict())
    return predictions


def build_purchase_features(star: StarSource) -> DataFrame:
    """Compute the feature ``weight`` for each customer and ``product_category``.

    The weight is a log-scaled purchase count, so that a catch-all account does not dominate.
    """
    return (
        sales_with(star, "product_category", how="inner")
        .where(isnotnull("product_category"))
        .groupBy("customer_id", "product_category")
        .agg((1 + log2(count("*"))).cast("int").alias("weight"))
    )


def fit(training_df: DataFrame) -> DataFrame:
    """Fit the model on ``build_purchase_features`` rows labelled with ``pet_type``.

    With Laplace smoothing, P(category | label) is ``(seen + 1) / mass``.
    """
    labelled = training_df.withColumnRenamed("pet_type", "label")
    num_categories = labelled.agg(count_distinct("product_category")).scalar()
    label_stats = labelled.groupBy("label").agg(
        count_distinct("customer_id").alias("customers"), F.sum("weight").alias("mass")
    )
    counts = labelled.groupBy("label", "product_category").agg(
        F.sum("weight").alias("seen")
    )
    return skew_join(
        counts, label_stats.withColumn("mass", col("mass") + num_categories), "label"
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``predicted_pet_type`` for ``build_purchase_features`` rows.

    Picks the most probable label, breaking ties by the lowest label. Unseen categories are ignored,
    so a customer with only unseen categories gets the most common label.
    """
    known_categories = model.select(
        "product_category", lit(True).alias("known")
    ).distinct()
    features = features.select("customer_id", "product_category", "weight")
    totals = materialize(
        skew_join(features, known_categories, "product_category", "left")
        .groupBy("customer_id")
        .agg(F.sum(when(col("known"), col("weight")).otherwise(0)).alias("weight"))
    )
    evidence = (
        features.join(model, "product_category")
        .groupBy("customer_id", "label", "customers", "mass")
        .agg(F.sum(col("weight") * log1p("seen")).alias("evidence"))
    )
    sort_key = when(isnotnull("evidence"), _label_sort_key(col("evidence")))
    best_observed = (
        totals.join(evidence, "customer_id", "left")
        .groupBy("customer_id", "weight")
        .agg(F.min(sort_key).alias("best"))
    )
    return skew_join(
        best_observed, _rank_baseline_labels(totals, model), "weight", "left"
    ).select("customer_id", least("best", "rival").label.alias("predicted_pet_type"))


def _rank_baseline_labels(totals: DataFrame, model: DataFrame) -> DataFrame:
    """Return the sort key of the best zero-evidence label, as ``rival``, per total ``weight``.

    Evidence is non-negative, so no other label without evidence for a customer can outrank it.
    """
    labels = model.groupBy("customers", "mass").agg(F.min("label").alias("label"))
    pairs = totals.select("weight").distinct().crossJoin(labels)
    return pairs.groupBy("weight").agg(F.min(_label_sort_key(lit(0.0))).alias("rival"))


def _label_sort_key(evidence: Column) -> Column:
    """Build a key that sorts by descending log posterior, then by ascending label."""
    log_posterior = log("customers") + evidence - col("weight") * log("mass")
    return struct(F.round(-log_posterior, 9).alias("cost"), "label")


def _get_most_common_label(model: DataFrame) -> str | None:
    return model.agg(F.min(struct(-col("customers"), "label")).label).first()[0]
