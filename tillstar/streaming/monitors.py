"""Topic monitors for hourly volume, publishing sessions and deviations from list price.

The aggregates have no watermark, because a producer's clock can be days behind and every message
must be counted. State grows with the number of hours and files seen, not with message volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lag,
    octet_length,
    to_date,
    when,
    window,
    zeroifnull,
)

from tillstar.functions.measures import MONEY_TYPE, sum_columns
from tillstar.operators.groups import first_per_key
from tillstar.operators.records import decode, judged_messages, keyed_sales
from tillstar.operators.star_joins import StarSource, get_surrogate_ids, with_member_ids
from tillstar.quality.fact_audits import LATE_AFTER_DAYS
from tillstar.schema import DIM_PRODUCT, DIM_SUPPLIER
from tillstar.session import run_concurrently
from tillstar.sources.tables import Tables
from tillstar.sources.topics import Source
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.sources.workspace import materialize, new_work_dir
from tillstar.streaming.runner import Progress, commit_each_batch
from tillstar.streaming.stored_topic import run_on_stored_topic, stored_topic

HOURLY_INGEST_TABLE = "hourly_ingest"
SENDING_SLOTS_TABLE = "sending_slots"
PRICE_ALERTS_TABLE = "price_alerts"

SESSION_GAP = "10 minutes"
PRICE_TOLERANCE_PERCENT = 25


def stream_ingest_windows(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored topic into hourly metrics for volume, rejected messages and late sales."""
    tables = run_on_stored_topic(
        monitor_hours, Tables(spark, tables_dir), output, ordered=False
    )
    return tables.read(HOURLY_INGEST_TABLE)


def stream_publish_runs(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the stored topic by source file. Multiple sessions indicate a stall or resend."""
    tables = run_on_stored_topic(
        monitor_sending, Tables(spark, tables_dir), output, ordered=False
    )
    return sessionize_slots(tables.read(SENDING_SLOTS_TABLE))


def stream_price_alerts(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored topic and return sales outside the tolerance of the stored list prices."""
    tables = Tables(spark, tables_dir)
    alerts_dir = f"{output or new_work_dir(spark, 'output')}/{PRICE_ALERTS_TABLE}"
    with stored_topic(tables, PRICE_ALERTS_TABLE, output, ordered=False) as (
        topic,
        progress,
    ):
        return monitor_prices(topic, tables, alerts_dir, progress)


def monitor_hours(topic: Source, target: Warehouse, progress: Progress) -> None:
    """Maintain ``hourly_ingest``, counting each message in the hour it was published."""
    delay_days = when(isnull("reason"), datediff(to_date("published_at"), "sale_date"))
    hourly_df = (
        judged_messages(topic.stream())
        .groupBy(window("published_at", "1 hour")["start"].alias("window_start"))
        .agg(
            count("*").alias("messages"),
            zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
            count("reason").alias("rejected"),
            count_if(delay_days > LATE_AFTER_DAYS).alias("late_sales"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    _upsert_streaming_aggregate(
        hourly_df, HOURLY_INGEST_TABLE, ["window_start"], target, progress
    )


def monitor_sending(topic: Source, target: Warehouse, progress: Progress) -> None:
    """Maintain ``sending_slots``: per-file message stats in tumbling windows of ``SESSION_GAP``.

    A session boundary cannot split a slot's messages, so slots are enough for ``sessionize_slots``.
    Unlike session windows, they are pre-aggregated before the shuffle, and a late message updates
    only one row.
    """
    slot = window("published_at", SESSION_GAP)["start"].alias("slot")
    slots_df = (
        decode(topic.stream(), ["_source_file"])
        .where(isnotnull("_source_file"))
        .groupBy(col("_source_file").alias("source_file"), slot)
        .agg(
            F.min("published_at").alias("first_sent"),
            F.max("published_at").alias("last_sent"),
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    _upsert_streaming_aggregate(
        slots_df, SENDING_SLOTS_TABLE, ["source_file", "slot"], target, progress
    )


def sessionize_slots(slots_df: DataFrame) -> DataFrame:
    """Group each file's slots into sessions, splitting on gaps longer than ``SESSION_GAP``."""
    file_window = Window.partitionBy("source_file").orderBy("slot")
    session_expiry = lag("last_sent").over(file_window) + expr(
        f"INTERVAL {SESSION_GAP}"
    )
    return (
        slots_df.withColumn("after_pause", col("first_sent") > session_expiry)
        .withColumn("run", count_if("after_pause").over(file_window))
        .groupBy("source_file", "run")
        .agg(
            F.min("first_sent").alias("run_start"),
            F.max("last_sent").alias("run_end"),
            *sum_columns("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        .drop("run")
    )


def monitor_prices(
    topic: Source, star: StarSource, alerts_dir: str, progress: Progress
) -> DataFrame:
    """Append price alerts to ``alerts_dir`` and return its full contents once the stream ends.

    The file sink's metadata log prevents duplicate alerts after a restart.
    """
    alerts_df = detect_price_alerts(topic.stream(), star)
    progress.run(alerts_df.writeStream.format("parquet").option("path", alerts_dir))
    return star.spark.read.schema(alerts_df.schema).parquet(alerts_dir)


def detect_price_alerts(messages_df: DataFrame, star: StarSource) -> DataFrame:
    """Return sales whose total deviates from quantity times the current list price by over 25%."""
    products_df = star.read(DIM_PRODUCT.name).select(
        "product_key", "product_id", "price"
    )
    supplier_ids_df, prices_df = run_concurrently(
        star.spark,
        lambda: get_surrogate_ids(star, DIM_SUPPLIER),
        lambda: materialize(first_per_key(products_df, ["product_key"], "product_id")),
    )
    expected_total = (col("price") * col("sale_quantity")).cast(MONEY_TYPE)
    deviation = F.abs(col("sale_total_price") - expected_total)
    return (
        with_member_ids(keyed_sales(messages_df), {DIM_SUPPLIER: supplier_ids_df})
        .join(prices_df, "product_key")
        .where(deviation * 100 > F.abs(expected_total) * PRICE_TOLERANCE_PERCENT)
        .select(
            "msg_offset",
            col("_event_id").alias("event_id"),
            "product_id",
            col("price").alias("list_price"),
            "sale_quantity",
            "sale_total_price",
            expected_total.alias("expected_total"),
        )
    )


def _upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    table_name: str,
    key: list[str],
    target: Warehouse,
    progress: Progress,
) -> None:
    """Upsert the changed rows of a streaming aggregate after each micro-batch."""

    def upsert_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        transaction.upsert(table_name, updates_df, key)

    target.create_tables({table_name: aggregate_df.schema.toDDL()})
    commit_each_batch(
        aggregate_df, target, progress, upsert_batch, output_mode="update"
    )
