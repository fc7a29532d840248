"""Repeat-purchase propensity model."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from tillstar.models.common import (
    get_customer_sales,
    get_test_rows,
    max_sale_day,
    save_model,
    assign_split,
    get_training_rows,
)
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import get_output_warehouse
from tillstar.sources.workspace import materialize

MODEL = "repeat_purchase"
HORIZON_DAYS = 90


def predict_repeat_purchase(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each customer's 90-day repeat-purchase probability with logistic regression.

    Labels come from the last 90 days of facts, and features only from earlier facts. One in five
    customers is held out for testing; the test ROC AUC is saved with the model.
    """
    sales = get_customer_sales(Tables(spark, tables_dir))
    cutoff = sales.agg(max_sale_day()).first()[0] - HORIZON_DAYS
    customers = materialize(build_purchase_histories(sales, cutoff)).withColumns(
        {
            "split": assign_split("customer_id", "bought_again"),
            "label": col("bought_again").cast("double"),
        }
    )
    output_columns = ["customer_id", "split", "bought_again", "probability"]
    training_df = get_training_rows(customers)
    if training_df.isEmpty():
        return customers.withColumn("probability", lit(0.5)).select(output_columns)

    stages = [
        VectorAssembler(
            inputCols=list(_build_feature_aggregates()), outputCol="features"
        ),
        LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(training_df)
    scored = customers.withColumn("probability", repeat_probability(model))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    metrics = {"area_under_roc": evaluator.evaluate(get_test_rows(scored))}
    save_model(get_output_warehouse(spark, output), MODEL, model, metrics)
    return scored.select(output_columns)


def repeat_probability(model: PipelineModel) -> Column:
    """Convert a fitted or loaded model to a column expression over ``build_purchase_histories``."""
    assembler, regression = model.stages
    weights = zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    log_odds = (
        sum(col(feature) * weight for feature, weight in weights) + regression.intercept
    )
    return 1 / (1 + exp(-log_odds))


def build_purchase_histories(sales: DataFrame, cutoff: int) -> DataFrame:
    """Build features and the ``bought_again`` label for each customer seen by day ``cutoff``."""
    day = col("day")
    features = (
        feature.alias(name) for name, feature in _build_feature_aggregates().items()
    )
    return (
        sales.select("customer_id", "day")
        .distinct()
        .withColumn("age", when(day <= cutoff, cutoff - day))
        .groupBy("customer_id")
        .agg((F.max(day) > cutoff).alias("bought_again"), *features)
        .where(isnotnull("recency"))
    )


def _build_feature_aggregates() -> dict[str, Column]:
    """Return aggregates over a customer's purchase days; ``age`` is null after the cutoff."""
    age = col("age")
    recency_days = F.min(age)
    visit_count = count(age)
    # Pad tenure by a month so that a single recent visit does not inflate the visit frequency.
    tenure_days = F.max(age) + 30
    return {
        "recency": log1p(recency_days),
        "idle_years": recency_days / 365,
        "tenure": log(tenure_days),
        "visits": log(visit_count),
        "visits_in_quarter": log1p(count_if(age < 90)),
        "visits_in_year": log1p(count_if(age < 365)),
        "missed_visits": log1p(recency_days * visit_count / tenure_days),
    }
