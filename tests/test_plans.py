"""Test physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.comparing import get_physical_plan
from tillstar.jobs import JOBS
from tillstar.models.recommendations import recommend
from tillstar.operators.groups import anti_join_keys, with_group_aggregates
from tillstar.operators.star_joins import with_member_ids
from tillstar.schema import DIM_CUSTOMER


@pytest.fixture
def hot_rows(spark, configure, as_if_large):
    """Return rows where a third share one key, and lower the AQE thresholds to detect the skew."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(30_000, numPartitions=8).withColumn("customer_email", key)


def test_group_aggregates_use_skew_join(hot_rows):
    aggregated_df = with_group_aggregates(
        hot_rows, "customer_email", F.min("id").alias("first")
    )
    assert len(aggregated_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_dimension_id_lookup_uses_skew_join(spark, hot_rows):
    customers_df = spark.createDataFrame(
        [(1, "hot")], "customer_id long, customer_email string"
    )
    sales_df = with_member_ids(hot_rows, {DIM_CUSTOMER: customers_df})
    assert len(sales_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(sales_df)


def test_recommendations_use_skew_join_for_shared_candidates(
    spark, hot_rows, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    purchases_df = hot_rows.selectExpr(
        "id AS customer_id", "IF(id = 0, 2L, 1L) AS product_id"
    )
    recommendations_df = recommend(
        purchases_df, purchases_df.select("customer_id").limit(0)
    )
    assert len(recommendations_df.collect()) == 30_000
    assert re.search(r"skew=true\) \[entry", get_physical_plan(recommendations_df))


def test_anti_join_does_not_broadcast_despite_small_size_estimate(spark):
    unmatched_df = anti_join_keys(spark.range(3), spark.range(2))
    assert [row.id for row in unmatched_df.collect()] == [2]
    assert "Broadcast" not in get_physical_plan(unmatched_df)


@pytest.mark.parametrize("name", ["typed_sale_records", "lookup_dimension_ids"])
def test_payload_is_parsed_once(spark, odd_dir, name):
    assert get_physical_plan(JOBS[name](spark, odd_dir)).count("from_json(") == 1


@pytest.mark.parametrize("name", ["fk_violations", "orphan_dim_keys", "sales_cube"])
def test_fact_table_is_scanned_once_with_string_columns_pruned(
    spark, odd_dir, configure, name
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(JOBS[name](spark, odd_dir))
    [scan] = [line for line in plan.splitlines() if "fact_sales.parquet" in line]
    assert "string" not in scan.partition("ReadSchema")[2]


def test_replay_scans_fact_table_once(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert (
        get_physical_plan(JOBS["stream_star_replay"](spark, odd_dir)).count(
            "fact_sales.parquet"
        )
        == 1
    )
