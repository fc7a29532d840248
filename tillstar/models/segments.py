"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, greatest, lit, log1p

from tillstar.functions.measures import total_revenue
from tillstar.models.common import get_customer_sales, max_sale_day, save_model
from tillstar.operators.star_joins import StarSource
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import get_output_warehouse
from tillstar.sources.workspace import materialize_with_metrics

MODEL = "customer_segments"
NUM_SEGMENTS = 5


def customer_segments(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value.

    K-means runs on the standardised, log-transformed features. The saved model contains the scaler
    and the centroids, and can assign a segment to any row from ``build_rfm_features``.
    """
    features = build_rfm_features(Tables(spark, tables_dir))
    if features.isEmpty():
        return features.drop("logarithms").withColumn("segment", lit(0))
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        # The default solver fails when there are fewer distinct points than segments.
        KMeans(
            k=NUM_SEGMENTS,
            predictionCol="segment",
            solver="row",
            maxIter=40,
            tol=0.01,
            seed=1,
        ),
    ]
    model = Pipeline(stages=stages).fit(features)
    metrics = {"squared_distances": model.stages[-1].summary.trainingCost}
    save_model(get_output_warehouse(spark, output), MODEL, model, metrics)
    return model.transform(features).drop("logarithms", "features")


def build_rfm_features(star: StarSource) -> DataFrame:
    """Compute each customer's days since last purchase, number of active days and revenue.

    ``logarithms`` is the vector of ``ln(1 + x)`` of the three, with negative revenue clipped to 0.
    """
    active_days = count_distinct("day").alias("active_days")
    activity, day_stats = materialize_with_metrics(
        get_customer_sales(star)
        .groupBy("customer_id")
        .agg(max_sale_day().alias("day"), active_days, total_revenue()),
        last=max_sale_day(),
    )
    recency = day_stats["last"] - col("day")
    rfm_columns = recency, col("active_days"), greatest("revenue", lit(0))
    return activity.select(
        "customer_id",
        recency.alias("recency_days"),
        "active_days",
        "revenue",
        array_to_vector(array(*map(log1p, rfm_columns))).alias("logarithms"),
    )
