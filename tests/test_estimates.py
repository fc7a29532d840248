"""Tests that sketch-based reports match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.comparing import create_duckdb_connection
from tests.one_by_one import OneByOneStar
from tillstar.quality import profiles
from tillstar.reports import estimates


@pytest.fixture(params=["odd", "sf0.1"])
def tables_dir(request, odd_dir, data_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_dir / request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=3)


def test_distinct_customers_at_every_grain(spark, tables_dir):
    exact = create_duckdb_connection(tables_dir).sql("""
        SELECT CASE grouping(country, month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country'
               ELSE 'all' END, country, month, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT country, date_trunc('month', full_date)::DATE AS month, customer_id
            FROM fact_sales JOIN dim_store USING (store_id) JOIN dim_date ON date_id = sale_date_id
            WHERE customer_id IS NOT NULL
        )
        GROUP BY ROLLUP (country, month)
    """)
    actual = estimates.approx_distinct_customers(spark, tables_dir).collect()
    expected = {row[:3]: (row[3], approx_estimate(row[4])) for row in exact.fetchall()}
    assert {row[:3]: row[3:] for row in actual} == expected


def test_quantiles_are_within_rank_error_tolerance(spark, tables_dir):
    sorted_totals = create_duckdb_connection(tables_dir).sql("""
        SELECT category, list(sale_total_price ORDER BY sale_total_price)
        FROM fact_sales LEFT JOIN dim_product USING (product_id)
        WHERE sale_total_price IS NOT NULL
        GROUP BY category
    """)
    unmatched = dict(sorted_totals.fetchall())
    for row in estimates.approx_sale_quantiles(spark, tables_dir).collect():
        totals = unmatched.pop(row.category)
        assert (row.facts, row.min_total, row.max_total) == (
            len(totals),
            totals[0],
            totals[-1],
        )
        tolerance = 0.002 * len(totals) + 1
        for name, quantile in estimates.QUANTILES.items():
            first = bisect_left(totals, row[name]) + 1
            last = bisect_right(totals, row[name])
            assert (
                first <= last
                and first - tolerance <= quantile * len(totals) <= last + tolerance
            )
    assert not unmatched


def test_dimension_size_estimates_match_loaded_row_counts(spark, tables_dir):
    messages = (
        create_duckdb_connection(tables_dir)
        .table("topic_messages")
        .to_arrow_table()
        .to_pylist()
    )
    star = OneByOneStar().load(messages)
    accepted = len(messages) - len(star.rejected)
    actual = profiles.approx_dimension_sizes(spark, tables_dir).collect()
    expected = {
        name: (accepted, approx_estimate(len(rows)))
        for name, rows in star.tables.items()
    }
    assert {row.table_name: row[1:] for row in actual} == expected


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, tables_dir):
    columns = ["customer_id", "seller_id", "store_id", "product_id", "supplier_id"]
    facts = (
        create_duckdb_connection(tables_dir)
        .table("fact_sales")
        .select(*columns)
        .fetchall()
    )
    counts = Counter(
        key for fact in facts for key in zip(columns, fact) if key[1] is not None
    )
    hot_keys = {
        row[:2]: row[2] for row in profiles.approx_hot_keys(spark, tables_dir).collect()
    }
    assert hot_keys.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * len(facts)
    }
    for key, estimate in hot_keys.items():
        assert counts[key] >= 0.005 * len(facts) >= abs(estimate - counts[key])
