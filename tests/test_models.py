"""Test that models beat their baselines on held-out data and score every row of edge-case data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.comparing import assert_same_rows, create_duckdb_connection
from tests.made_up import write_tables
from tillstar.models import (
    demand,
    pet_type,
    recommendations,
    repeat_purchase,
    sale_totals,
    segments,
)
from tillstar.models.common import METRICS, load_model
from tillstar.sources.tables import Tables

PURCHASES_SQL = """
    SELECT customer_id, product_id, full_date > max(full_date) OVER () - 90 AS is_later
    FROM fact_sales JOIN dim_date ON date_id = sale_date_id
    WHERE customer_id IS NOT NULL
"""


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample, warehouse
):
    result = segments.customer_segments(spark, sample, warehouse.root.path)
    customers = result.toPandas()
    rfm_values = customers[["recency_days", "active_days", "revenue"]].to_numpy(float)
    features = np.log1p(rfm_values.clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == i].mean(axis=0) for i in range(5)]
    )
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == customers.segment).mean() >= 0.95
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()

    rfm_df = segments.build_rfm_features(Tables(spark, sample))
    rescored_df = load_model(warehouse, segments.MODEL).transform(rfm_df)
    assert_same_rows(rescored_df.select(result.columns), result)


def test_segments_cover_all_customers_with_dated_sales(spark, odd_dir):
    expected = create_duckdb_connection(odd_dir).sql("""
        SELECT customer_id, max(max(full_date)) OVER () - max(full_date), count(DISTINCT full_date),
            coalesce(sum(sale_total_price), 0)
        FROM fact_sales JOIN dim_date ON date_id = sale_date_id
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
    """)
    result = segments.customer_segments(spark, odd_dir).where("segment BETWEEN 0 AND 4")
    assert_same_rows(result.drop("segment"), expected.fetchall())


def verify_and_count_hits(spark, tables_dir: str, output: str) -> tuple[int, int, int]:
    """Validate recommendations and count returning customers, model hits and best-seller hits."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    purchases = create_duckdb_connection(tables_dir).sql(
        f"{PURCHASES_SQL} AND product_id IS NOT NULL"
    )
    for customer, product, is_holdout in purchases.fetchall():
        (holdout if is_holdout else history)[customer].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs_by_customer = defaultdict(list)
    for row in sorted(
        recommendations.product_recommendations(spark, tables_dir, output).collect()
    ):
        recs_by_customer[row.customer_id].append(row)
    assert recs_by_customer.keys() <= history.keys()
    hits = baseline_hits = 0
    for customer, purchased in history.items():
        recommended = {row.product_id for row in recs_by_customer[customer]}
        scores = [row.score for row in recs_by_customer[customer]]
        baseline = [
            p for p in best_sellers[: len(purchased) + 10] if p not in purchased
        ][:10]
        assert [row.place for row in recs_by_customer[customer]] == list(
            range(1, len(baseline) + 1)
        )
        assert len(recommended - purchased) == len(baseline) and all(
            p in buyer_counts for p in recommended
        )
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
        hits += not recommended.isdisjoint(holdout.get(customer, ()))
        baseline_hits += not set(baseline).isdisjoint(holdout.get(customer, ()))
    return len(history.keys() & holdout.keys()), hits, baseline_hits


def test_recommendations_beat_best_seller_baseline(spark, sample, warehouse):
    num_returning, hits, baseline_hits = verify_and_count_hits(
        spark, sample, warehouse.root.path
    )
    assert num_returning >= 200 and hits > baseline_hits
    assert warehouse.snapshot().state[METRICS][recommendations.RECOMMENDATIONS] == {
        "returning_customers": num_returning,
        "hit_rate": pytest.approx(hits / num_returning),
        "baseline_hit_rate": pytest.approx(baseline_hits / num_returning),
    }


def test_recommends_unpurchased_products_to_catch_all_account(
    spark, odd_dir, warehouse, as_if_large
):
    verify_and_count_hits(spark, odd_dir, warehouse.root.path)


def test_pet_type_model_beats_majority_class_baseline(spark, sample, warehouse):
    customers = pet_type.predict_pet_type(spark, sample, warehouse.root.path).toPandas()
    train, test = (customers[customers.split == name] for name in ("train", "test"))
    accuracy = (test.pet_type == test.predicted_pet_type).mean()
    assert accuracy >= (test.pet_type == train.pet_type.mode()[0]).mean() + 0.25
    assert set(customers.predicted_pet_type) <= set(train.pet_type)
    saved_metrics = warehouse.snapshot().state[METRICS][pet_type.MODEL]
    assert saved_metrics["accuracy"] == pytest.approx(accuracy)


def test_pet_type_model_supports_high_cardinality_labels(spark, tmp_path):
    customer_ids = range(3005)
    tables_dir = write_tables(
        tmp_path,
        dim_customer=[
            {"customer_id": n, "pet_type": f"kind {n % 601}"} for n in customer_ids
        ],
        dim_product=[{"product_id": n, "category": f"food {n}"} for n in range(601)],
        fact_sales=[
            {"fact_id": n, "customer_id": n, "product_id": n % 601}
            for n in customer_ids
        ],
    )
    predictions = pet_type.predict_pet_type(spark, tables_dir).collect()
    assert [row.pet_type == row.predicted_pet_type for row in predictions] == [
        True
    ] * 3005


def test_pet_type_can_be_predicted_without_category_overlap(spark):
    schema = "customer_id long, product_category string, weight int"
    train_rows = [(n, "kibble", 1, "dog") for n in range(10)]
    train_rows += [(100 + n, f"treat {n}", 1, f"kind {n}") for n in range(40)]
    model = pet_type.fit(
        spark.createDataFrame(train_rows, f"{schema}, pet_type string")
    )
    purchases = [(1, f"treat {n}", 1) for n in range(3)]
    purchases += [(2, "treat 7", 5), (2, "treat 8", 5)]
    purchases += [(3, "new", 30), (4, "new", 30), (4, "kibble", 1)]
    predictions_df = pet_type.predict(spark.createDataFrame(purchases, schema), model)
    # For customer 1, "dog" scores 10 / 51**3, while each treat's own label scores only 2 / 42**3.
    assert_same_rows(
        predictions_df, [(1, "dog"), (2, "kind 7"), (3, "dog"), (4, "dog")]
    )


def test_held_out_pet_types_do_not_affect_predictions(spark, odd, odd_dir, tmp_path):
    relabelled = [
        row | {"pet_type": "newt"} if row["customer_id"] % 5 == 0 else row
        for row in odd["dim_customer"]
    ]
    relabelled_dir = write_tables(tmp_path, **odd | {"dim_customer": relabelled})
    original_df, relabelled_df = (
        pet_type.predict_pet_type(spark, tables_dir).select(
            "customer_id", "predicted_pet_type"
        )
        for tables_dir in (odd_dir, relabelled_dir)
    )
    assert_same_rows(original_df.dropna(), relabelled_df)


def test_repeat_purchase_auc_meets_threshold(spark, sample):
    test = (
        repeat_purchase.predict_repeat_purchase(spark, sample)
        .where("split = 'test'")
        .toPandas()
    )
    positives = test.bought_again.sum()
    negatives = (~test.bought_again).sum()
    rank_sum = test.probability.rank()[test.bought_again].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.72


def test_repeat_purchase_scores_all_customers_with_history(spark, odd_dir):
    expected = create_duckdb_connection(odd_dir).sql(f"""
        SELECT customer_id, if(customer_id % 5 = 0, 'test', 'train'), max(is_later)
        FROM ({PURCHASES_SQL})
        GROUP BY customer_id
        HAVING NOT min(is_later)
    """)
    scored_df = repeat_purchase.predict_repeat_purchase(spark, odd_dir)
    valid_df = scored_df.where("probability BETWEEN 0 AND 1")
    assert_same_rows(valid_df.drop("probability"), expected.fetchall())


def test_forecast_beats_historical_mean_baseline(spark, sample):
    sales = create_duckdb_connection(sample).sql("""
        SELECT category, full_date - min(full_date) OVER () AS day, sale_quantity
        FROM fact_sales JOIN dim_date ON date_id = sale_date_id JOIN dim_product USING (product_id)
        WHERE category IS NOT NULL
    """)
    daily = (
        sales.df()
        .groupby(["category", "day"])
        .sale_quantity.sum()
        .unstack(fill_value=0)
    )
    units = daily.reindex(
        columns=range(daily.columns.max() + 1), fill_value=0
    ).to_numpy(float)
    history, actual = units[:, :-28], units[:, -28:]
    result = (
        demand.forecast_category_demand(spark, sample)
        .sort("category", "sale_date")
        .toPandas()
    )
    assert result.actual_units.tolist() == actual.ravel().tolist()
    assert result.forecast_units.min() >= 0
    baseline_error = ((actual - history.mean(axis=1, keepdims=True)) ** 2).sum()
    assert (
        (result.actual_units - result.forecast_units) ** 2
    ).sum() <= 0.9 * baseline_error


def test_held_out_days_do_not_affect_forecast(spark, odd, odd_dir, tmp_path):
    last_date_id = max(odd["dim_date"], key=lambda row: row["full_date"])["date_id"]
    inflated_sales = [
        row | {"sale_quantity": 99} if row["sale_date_id"] == last_date_id else row
        for row in odd["fact_sales"]
    ]
    original_df, inflated_df = (
        demand.forecast_category_demand(spark, tables_dir).drop("actual_units")
        for tables_dir in (
            odd_dir,
            write_tables(tmp_path, **odd | {"fact_sales": inflated_sales}),
        )
    )
    assert_same_rows(original_df.where("forecast_units BETWEEN 0 AND 1e9"), inflated_df)


def test_estimated_totals_beat_list_total_baseline(spark, sample):
    test = (
        sale_totals.estimate_sale_totals(spark, sample)
        .where("split = 'test'")
        .toPandas()
    )
    actual = test.sale_total_price.astype(float)
    baseline = test.list_total.astype(float)
    assert (actual - test.estimated_total).abs().median() <= 0.7 * (
        actual - baseline
    ).abs().median()


def test_estimates_totals_for_all_priced_sales(spark, odd_dir):
    expected = create_duckdb_connection(odd_dir).sql("""
        SELECT fact_id,
            CASE WHEN sale_total_price IS NULL THEN 'unknown' WHEN fact_id % 5 = 0 THEN 'test'
                 ELSE 'train' END,
            price * sale_quantity, sale_total_price
        FROM fact_sales JOIN dim_date ON date_id = sale_date_id JOIN dim_product USING (product_id)
        WHERE sale_quantity > 0 AND price > 0
    """)
    finite_df = sale_totals.estimate_sale_totals(spark, odd_dir).where(
        "abs(estimated_total) < 1e30"
    )
    assert_same_rows(finite_df.drop("estimated_total"), expected.fetchall())


@pytest.mark.parametrize("days, row_id", [([0, 100], 1), ([0, 100], 5), ([0], 1)])
def test_all_models_handle_single_customer(spark, tmp_path, days, row_id):
    """Cover an empty test split, an empty training split, and no history to train on."""
    purchase = {
        "customer_id": row_id,
        "product_id": 1,
        "sale_quantity": 1,
        "sale_total_price": 0,
    }
    tables_dir = write_tables(
        tmp_path,
        dim_customer=[{"customer_id": row_id, "pet_type": "cat"}],
        dim_product=[{"product_id": 1, "category": "Food", "price": 2}],
        dim_date=[
            {"date_id": day, "full_date": date(2024, 1, 1) + timedelta(day)}
            for day in days
        ],
        fact_sales=[
            purchase | {"fact_id": row_id + day, "sale_date_id": day} for day in days
        ],
    )
    has_history = len(days) > 1
    expected_counts = {
        segments.customer_segments: 1,
        recommendations.product_recommendations: 0,
        pet_type.predict_pet_type: 1,
        repeat_purchase.predict_repeat_purchase: 1 if has_history else 0,
        demand.forecast_category_demand: demand.HORIZON_DAYS if has_history else 0,
        sale_totals.estimate_sale_totals: len(days),
    }
    for job, count in expected_counts.items():
        predictions = [row[-1] for row in job(spark, tables_dir).collect()]
        assert len(predictions) == count
        assert all(
            math.isfinite(value) for value in predictions if isinstance(value, float)
        )
