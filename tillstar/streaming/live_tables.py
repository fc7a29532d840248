"""Customer profile and daily revenue tables, updated incrementally from the topic.

Both depend on offset order and must never evict a key, so their state is stored in a table that is
committed with each batch. Spark's streaming deduplication would keep an arbitrary duplicate of an
event, and its per-key state would route all messages for the walk-in account through one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, ifnull, lit, max_by, struct

from tillstar.functions.measures import (
    MONEY_TYPE,
    sum_columns,
    total_revenue,
    total_units,
)
from tillstar.functions.text import stripped
from tillstar.operators.ordered import range_sort, last_before
from tillstar.operators.records import accepted_sales
from tillstar.plans.running_totals import (
    add_to_totals,
    append_new_events,
    deduplicate_sales,
)
from tillstar.sources.tables import Tables
from tillstar.sources.topics import Source
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.sources.workspace import materialize
from tillstar.streaming.ordering import commit_in_order
from tillstar.streaming.runner import Progress
from tillstar.streaming.stored_topic import run_on_stored_topic

PROFILES_TABLE = "customer_profiles"
DAILY_REVENUE_TABLE = "daily_revenue"
COUNTED_SALES_TABLE = "daily_revenue_sales"

_PROFILE_SCHEMA = (
    "customer_email string, messages bigint, first_offset bigint, last_offset bigint, "
    "country string, postal_code string, latest_sale_date date, moves bigint, known_country string"
)
_REVENUE_SCHEMA = f"sale_date date, category string, events bigint, units bigint, revenue {MONEY_TYPE}"


def stream_customer_state(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored topic into customer profiles: activity, latest address, country changes."""
    tables = run_on_stored_topic(follow_customers, Tables(spark, tables_dir), output)
    return tables.read(PROFILES_TABLE).drop("known_country")


def stream_daily_revenue(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored topic into revenue per sale date and category, counting each event once."""
    tables = run_on_stored_topic(follow_revenue, Tables(spark, tables_dir), output)
    return tables.read(DAILY_REVENUE_TABLE)


def follow_customers(topic: Source, target: Warehouse, progress: Progress) -> None:
    """Maintain ``customer_profiles``, upserting only the profiles that each batch changes.

    ``moves`` counts changes from the last known country, ignoring messages with a null country.
    """
    target.create_tables({PROFILES_TABLE: _PROFILE_SCHEMA})
    commit_in_order(topic, target, progress, _update_profiles)


def follow_revenue(topic: Source, target: Warehouse, progress: Progress) -> None:
    """Maintain ``daily_revenue`` from the first message of each event, however late it arrives."""
    target.create_tables({DAILY_REVENUE_TABLE: _REVENUE_SCHEMA})
    commit_in_order(topic, target, progress, _update_revenue)


def _update_profiles(transaction: Transaction, messages: DataFrame) -> None:
    """Merge one partial profile per message into the stored profiles, in offset order."""
    keys = ["customer_email"]
    updates_df = materialize(_build_message_profiles(messages)).withColumn(
        "is_new", lit(True)
    )
    existing_df = transaction.read(PROFILES_TABLE, updates_df.select(keys))
    combined_df = updates_df.unionByName(existing_df.withColumn("is_new", lit(False)))
    sorted_df = range_sort(combined_df, *keys, "is_new", "last_offset")
    sort_key = struct("is_new", "last_offset")
    country_changed = col("known_country") != col("country_before")
    profiles_df = (
        last_before(sorted_df, keys, "country_before", col("known_country"))
        .groupBy(keys)
        .agg(
            *sum_columns("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            max_by("country", sort_key).alias("country"),
            max_by("postal_code", sort_key).alias("postal_code"),
            F.max("latest_sale_date").alias("latest_sale_date"),
            (F.sum("moves") + count_if(country_changed)).alias("moves"),
            max_by(ifnull("known_country", "country_before"), sort_key).alias(
                "known_country"
            ),
            F.max("is_new").alias("is_touched"),
        )
    )
    transaction.upsert(
        PROFILES_TABLE, profiles_df.where("is_touched").drop("is_touched"), keys
    )


def _build_message_profiles(messages: DataFrame) -> DataFrame:
    return accepted_sales(
        messages, ["customer_country", "customer_postal_code"]
    ).select(
        "customer_email",
        lit(1).alias("messages"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        col("customer_country").alias("country"),
        col("customer_postal_code").alias("postal_code"),
        col("sale_date").alias("latest_sale_date"),
        lit(0).alias("moves"),
        col("customer_country").alias("known_country"),
    )


def _update_revenue(transaction: Transaction, messages: DataFrame) -> None:
    keys = ["sale_date", "category"]
    sales_df = (
        accepted_sales(messages, ["product_category"])
        .withColumn("category", stripped("product_category"))
        .select("_event_id", "msg_offset", *keys, "sale_quantity", "sale_total_price")
    )
    batch_totals_df = (
        append_new_events(
            transaction, COUNTED_SALES_TABLE, materialize(deduplicate_sales(sales_df))
        )
        .groupBy(keys)
        .agg(count("*").alias("events"), total_units(), total_revenue())
    )
    add_to_totals(transaction, DAILY_REVENUE_TABLE, batch_totals_df, keys)
