"""Reconstruct the dimension history that last-write-wins upserts discard, using the messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, try_divide, when

from tillstar.operators.ordered import first_after, range_sort, last_before, sum_before
from tillstar.operators.records import extract_valid_members, keyed_sales
from tillstar.schema import DIM_CUSTOMER
from tillstar.sources.tables import read_messages
from tillstar.sources.warehouse import save_table
from tillstar.sources.workspace import materialize

CUSTOMER_HISTORY = "customer_history"


def customer_history(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write each customer version and its offset range to ``customer_history`` (SCD Type 2).

    A version ends at the customer's next message that changes any attribute. The current version
    is open-ended and matches the dimension row after a load.
    """
    key_columns = [DIM_CUSTOMER.key]
    states = extract_valid_members(
        read_messages(spark, tables_dir), DIM_CUSTOMER
    ).select(
        *key_columns, "msg_offset", struct(*DIM_CUSTOMER.attributes).alias("state")
    )
    ordered = range_sort(materialize(states), *key_columns, "msg_offset")
    ordered = first_after(
        ordered, key_columns, "next", struct("msg_offset", "state")
    ).withColumn(
        "ended_at", when(col("next.state") != col("state"), col("next.msg_offset"))
    )
    versions = (
        sum_before(
            ordered, key_columns, "ended_before", isnotnull("ended_at").cast("int")
        )
        .groupBy(*key_columns, (col("ended_before") + 1).alias("version_no"), "state")
        .agg(
            F.min("msg_offset").alias("from_offset"),
            F.max("ended_at").alias("to_offset"),
            count("*").alias("messages"),
        )
    )
    return save_table(
        versions.select("*", "state.*").drop("state"), CUSTOMER_HISTORY, output
    )


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the messages whose list price differs from the product's previous list price."""
    sales = keyed_sales(read_messages(spark, tables_dir))
    prices = materialize(
        sales.select("product_ref", "msg_offset", "product_price").dropna()
    )
    ordered = range_sort(prices, "product_ref", "msg_offset")
    ordered = last_before(
        ordered, ["product_ref"], "previous", struct("msg_offset", "product_price")
    )
    old = col("previous.product_price")
    new = col("product_price")
    return ordered.where(new != old).select(
        "msg_offset",
        "product_ref",
        col("previous.msg_offset").alias("previous_offset"),
        old.alias("old_price"),
        new.alias("new_price"),
        try_divide((new - old).cast("double"), old.cast("double")).alias(
            "change_ratio"
        ),
    )
