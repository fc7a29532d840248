"""Product recommendations based on customer preference clusters.

Each best-selling product seeds a cluster with its buyers. Every customer is then assigned to the
most likely cluster given their purchases, and is recommended its top products. All steps are joins
and aggregations that scale linearly with the purchases: no customer is scored against the full
catalogue, and no product pairs are generated.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    ifnull,
    isnotnull,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
)

from tillstar.models.common import (
    commit_with_metrics,
    get_customer_sales,
    max_sale_day,
    fraction_where,
)
from tillstar.operators.ordered import range_sort, number_rows
from tillstar.session import run_concurrently
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import get_output_warehouse
from tillstar.sources.workspace import materialize, materialize_with_metrics

RECOMMENDATIONS = "product_recommendations"
RECOMMENDATIONS_PER_CUSTOMER = 10
HOLDOUT_DAYS = 90
NUM_PREFERENCE_CLUSTERS = 16

_PURCHASE_KEY = ["customer_id", "product_id"]
# Smoothing pseudo-count of buyers added to each product's likelihood, equally for all clusters.
_PRIOR_BUYERS = 4
# Weight of a product's global popularity in each cluster's ranking.
_POPULARITY_WEIGHT = 0.3
# Each customer's candidate ranks are split into buckets of this size to spread them across tasks.
_RANK_BUCKET_SIZE = 10_000


def product_recommendations(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend to each customer ten products that they have not bought.

    The last 90 days are held out. Results are saved as ``product_recommendations``, with the hit
    rate (share of returning customers who bought a recommendation) and a best-seller baseline.
    """
    customer_products, day_stats = materialize_with_metrics(
        get_customer_sales(Tables(spark, tables_dir))
        .where(isnotnull("product_id"))
        .groupBy(_PURCHASE_KEY)
        .agg(F.min("day").alias("first_day"), F.max("day").alias("day")),
        last=max_sale_day(),
    )
    cutoff = day_stats["last"] - HOLDOUT_DAYS
    purchases = customer_products.where(col("first_day") <= cutoff).select(
        _PURCHASE_KEY
    )
    holdout = customer_products.where(col("day") > cutoff).select(_PURCHASE_KEY)

    recs = materialize(
        recommend(purchases, compared=holdout.select("customer_id").distinct())
    )
    transaction = get_output_warehouse(spark, output).begin()
    saved_recs, metrics = run_concurrently(
        spark,
        lambda: transaction.replace(
            RECOMMENDATIONS, recs.where("personal").drop("personal")
        ),
        lambda: _compute_hit_rates(recs, purchases, holdout),
    )
    commit_with_metrics(transaction, RECOMMENDATIONS, metrics)
    return saved_recs


def recommend(purchases: DataFrame, compared: DataFrame) -> DataFrame:
    """Build recommendations, flagged ``personal``, for each customer from deduplicated purchases.

    Customers in ``compared`` also get a list of best sellers as a baseline.
    """
    products, metrics = materialize_with_metrics(
        purchases.groupBy("product_id").count(), products=count("*")
    )
    seeds = products.orderBy(desc("count"), "product_id").take(NUM_PREFERENCE_CLUSTERS)
    customers = materialize(
        _assign_preference_clusters(purchases, [row.product_id for row in seeds] or [0])
    )

    # An extra cluster id represents all customers and provides the best-seller baseline.
    baseline_id = len(seeds)
    scores = _score_products_by_cluster(purchases, customers, baseline_id)
    ranking = number_rows(
        range_sort(scores, "taste", desc("score"), "product_id"), "entry"
    )
    baseline = customers.join(compared, "customer_id").withColumn(
        "taste", lit(baseline_id)
    )
    rank_window = Window.partitionBy("customer_id", "taste").orderBy("entry")
    return (
        _generate_candidates(customers.union(baseline), metrics["products"])
        .join(ranking, "entry")
        .join(purchases, _PURCHASE_KEY, "left_anti")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= RECOMMENDATIONS_PER_CUSTOMER)
        .withColumn("personal", col("taste") != baseline_id)
        .select("customer_id", "place", "product_id", "score", "personal")
    )


def _assign_preference_clusters(purchases: DataFrame, seed_ids: list[int]) -> DataFrame:
    """Return each customer's cluster id (``taste``) and product count (``bought``).

    This is one expectation-maximisation step for a mixture model. A customer's own weight is
    excluded from the evidence; otherwise rare products would just reinforce the initial assignment.
    """
    product = col("product_id")
    cluster_ids = range(len(seed_ids))
    seed_weights = materialize(
        purchases.where(product.isin(seed_ids))
        .groupBy("customer_id")
        .agg(
            *(
                fraction_where(product == seed).alias(f"own_{i}")
                for i, seed in enumerate(seed_ids)
            )
        )
    )
    weighted = purchases.join(seed_weights, "customer_id", "left").fillna(
        0.0, seed_weights.columns[1:]
    )
    evidence, cluster_totals = materialize_with_metrics(
        weighted.groupBy(product).agg(
            *(F.sum(f"own_{i}").alias(f"all_{i}") for i in cluster_ids)
        ),
        **{f"all_{i}": ifnull(F.sum(f"all_{i}"), lit(1.0)) for i in cluster_ids},
    )

    def log_likelihood(i: int) -> Column:
        prior = cluster_totals[f"all_{i}"] / sum(cluster_totals.values())
        leave_one_out = greatest(col(f"all_{i}") - col(f"own_{i}"), lit(0))
        return F.round(
            math.log(prior) + F.sum(log(leave_one_out / prior + _PRIOR_BUYERS)), 6
        )

    best_cluster = array_position("fits", array_max("fits")).cast("int") - 1
    return (
        weighted.join(evidence, "product_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("bought"),
            array(*map(log_likelihood, cluster_ids)).alias("fits"),
        )
        .select("customer_id", "bought", best_cluster.alias("taste"))
    )


def _score_products_by_cluster(
    purchases: DataFrame, customers: DataFrame, num_clusters: int
) -> DataFrame:
    """Score products per cluster as size-normalised buyer count plus weighted global popularity."""
    cluster_sizes = dict(customers.groupBy("taste").sum("bought").collect())
    buyer_count = count("*").cast("double")
    scores = (
        count_if(col("taste") == i)
        * (sum(cluster_sizes.values()) / cluster_sizes.get(i, 1))
        + buyer_count * _POPULARITY_WEIGHT
        for i in range(num_clusters)
    )
    return (
        purchases.join(customers, "customer_id")
        .groupBy("product_id")
        .agg(array(*scores, buyer_count).alias("scores"))
        .select("product_id", posexplode("scores").alias("taste", "score"))
    )


def _generate_candidates(customers: DataFrame, num_products: int) -> DataFrame:
    """Generate the candidate ranking entries for each customer.

    For a customer who bought ``n`` products, the cluster's top ``n + 10`` contain the best ten
    unpurchased ones.
    """
    offset = col("taste").cast("bigint") * num_products
    max_rank = offset + least(
        col("bought") + RECOMMENDATIONS_PER_CUSTOMER, lit(num_products)
    )
    starts = sequence(offset + 1, max_rank, lit(_RANK_BUCKET_SIZE))
    bucket_ranks = sequence(
        "start", least(col("start") + (_RANK_BUCKET_SIZE - 1), "bottom")
    )
    return (
        customers.select(
            "customer_id", max_rank.alias("bottom"), explode(starts).alias("start")
        )
        .repartition("customer_id", "start")
        .select("customer_id", explode(bucket_ranks).alias("entry"))
    )


def _compute_hit_rates(
    recs: DataFrame, purchases: DataFrame, holdout: DataFrame
) -> dict:
    hit_counts = (
        holdout.join(recs, _PURCHASE_KEY, "left")
        .groupBy("customer_id")
        .agg(
            count_if("personal").alias("hits"),
            count_if(~col("personal")).alias("baseline"),
        )
    )
    rates = hit_counts.join(
        purchases.select("customer_id").distinct(), "customer_id"
    ).agg(
        count("*").alias("returning_customers"),
        fraction_where(col("hits") > 0).alias("hit_rate"),
        fraction_where(col("baseline") > 0).alias("baseline_hit_rate"),
    )
    return rates.first().asDict()
