"""Tests for key-range pruning: a small batch scans a similar number of rows at any table size."""

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.made_up import create_messages_df, sale, make_topic_rows
from tillstar.plans.loading import load_messages
from tillstar.plans.star import LAST_IDS, set_up_star
from tillstar.schema import DIM_CUSTOMER, FACT_SALES
from tillstar.sources.key_ranges import MAX_RANGES, build_key_range_filter
from tillstar.sources.warehouse import Snapshot, Warehouse

EVENT_KEY_EXPR = "format_string('MOCK_DATA (%d).csv:%d', id DIV 1000, id % 1000) AS key"
EMAIL_KEY_EXPR = "md5(string(id)) || '@home.example' AS key"


@pytest.fixture
def rows_read(monkeypatch, configure) -> list[int]:
    """Record how many rows each warehouse lookup scans from files, using query plan metrics."""
    counts, original_search = [], Snapshot._search

    def spy_search(snapshot, table, layers, keys, columns):
        result_df = original_search(snapshot, table, layers, keys, columns)
        if keys is None:
            counts.append(result_df.count())
            return result_df
        result_df.collect()
        leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = (leaves.apply(index) for index in range(leaves.size()))
        counts.extend(
            scan.metrics().apply("numOutputRows").value()
            for scan in scans
            if scan.nodeName().startswith("Scan parquet")
        )
        return result_df

    monkeypatch.setattr(Snapshot, "_search", spy_search)
    monkeypatch.setattr("tillstar.sources.warehouse.SMALL_TABLE_BYTES", 50_000)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"}
    )
    return counts


def generate_table_df(spark, table, num_rows: int, key_expr: str):
    columns = {
        name: lit(None).cast(type_) for name, type_ in table.column_types.items()
    }
    columns |= {table.id: col("id") + 1, table.key: expr(key_expr)}
    return (
        spark.range(num_rows).repartition(4).withColumns(columns).select(table.columns)
    )


def test_rows_scanned_by_load_stay_bounded_as_tables_grow(spark, tmp_path, rows_read):
    late_duplicate = sale(7, _source_file="another.csv", sale_quantity=99)
    [existing_email] = spark.range(5, 6).selectExpr(EMAIL_KEY_EXPR).first()
    new_sale = sale(1, _event_id="new:1", customer_email=existing_email)
    for size in (50_000, 500_000):
        star = Warehouse(spark, str(tmp_path / str(size)))
        set_up_star(star)
        transaction = star.begin()
        transaction.append(
            "fact_sales", generate_table_df(spark, FACT_SALES, size, EVENT_KEY_EXPR)
        )
        transaction.append(
            "dim_customer", generate_table_df(spark, DIM_CUSTOMER, size, EMAIL_KEY_EXPR)
        )
        transaction.state[LAST_IDS] |= {"fact_sales": size, "dim_customer": size}
        transaction.commit()
        load_messages(create_messages_df(spark, make_topic_rows([sale(1)])), star)

        rows_read.clear()
        load_messages(
            create_messages_df(spark, make_topic_rows([late_duplicate, new_sale], 2)),
            star,
        )
        # Allow one 1000-row Parquet page for the duplicate event and for each of the two customers.
        assert 0 < sum(rows_read) < 3100
        [fact] = (
            star.snapshot().read("fact_sales").where(col("fact_id") > size).collect()
        )
        assert (fact.event_id, fact.customer_id) == ("new:1", 6)
        assert star.unused_folders() == []


def test_sorted_copy_is_skipped_when_batch_is_large_relative_to_table(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillstar.sources.warehouse.SMALL_TABLE_BYTES", 0)
    for start_id in (1, 101):
        sales = map(sale, range(start_id, start_id + 200))
        load_messages(
            create_messages_df(spark, make_topic_rows(sales, 10 * start_id)), warehouse
        )
    assert warehouse.snapshot().read("fact_sales").count() == 300
    assert not (warehouse.root / "_sorted").exists()


def test_lookup_returns_latest_rows_without_full_scan(spark, warehouse, rows_read):
    transaction = warehouse.begin()
    for version, size in enumerate((300_000, 100_000, 50_000, 2)):
        rows = spark.range(size).selectExpr(
            EMAIL_KEY_EXPR, "id", f"{version} AS version"
        )
        transaction.upsert("profiles", rows, ["key"])
    keys_df = spark.range(1, 300_000, 40_000).selectExpr(EMAIL_KEY_EXPR)
    rows = sorted(
        transaction.read("profiles", keys_df).collect(), key=lambda row: row.id
    )
    assert [row.version for row in rows] == [3, 2, 1] + [0] * 5
    assert 0 < sum(rows_read) < 50_000


def test_ranges_cover_all_keys_and_are_bounded(spark):
    keys_df = spark.range(0, 2_000_000, 997).selectExpr(EVENT_KEY_EXPR)
    condition = build_key_range_filter(
        keys_df.union(spark.createDataFrame([(None,), ("",)], "key string"))
    )
    assert (
        keys_df.where(~condition).isEmpty() and str(condition).count(">=") == MAX_RANGES
    )
    assert keys_df.where(build_key_range_filter(keys_df.limit(0))).isEmpty()
    assert (
        build_key_range_filter(spark.range(100_000).selectExpr(EMAIL_KEY_EXPR)) is None
    )
