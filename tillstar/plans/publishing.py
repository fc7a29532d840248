"""Read the sales CSV files and publish one JSON message per record."""

import logging
import math
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, size, to_json, zeroifnull

from tillstar.functions import json_text
from tillstar.sources.csv_folder import CsvFiles
from tillstar.sources.file_archive import restore_sales_folder, filter_sales_files
from tillstar.sources.tables import FILE_ARCHIVE, Tables
from tillstar.sources.topics import FolderTopic, Topic
from tillstar.sources.warehouse import save_table
from tillstar.sources.workspace import materialize, new_work_dir

log = logging.getLogger(__name__)

SENT_COUNTS = "sent_counts"
TOTAL = "TOTAL"

# Approximate interval between batches when publishing is rate-limited.
THROTTLE_INTERVAL_SECONDS = 5


def scan_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the archived CSV files as strings, with normalized nulls, lineage and arrival order."""
    files = restore_sales_folder(spark, tables_dir)
    return files.in_arrival_order(files.records())


def sent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the message count for each archived CSV file, plus a ``TOTAL`` row."""
    return _build_archive_report(
        restore_sales_folder(spark, tables_dir).record_counts(), tables_dir
    )


def publish_csv_messages(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every record of the archived CSV files, in order, to the folder ``output/topic``.

    Per-file message counts are saved to ``sent_counts`` under ``output``. Returns the published
    messages read back from the topic, with their sequence numbers and payload summary columns.
    """
    output = output or new_work_dir(spark, "output")
    files = restore_sales_folder(spark, tables_dir)
    topic = FolderTopic(spark, f"{output}/topic")
    seq = col("msg_offset") - (topic.last_offset() or 0)
    publish_files(files, topic)
    save_table(_build_archive_report(files.index, tables_dir), SENT_COUNTS, output)

    fields = col("members")
    published = (
        topic.read().where(seq > 0).withColumn("members", json_text.members("payload"))
    )
    return published.select(
        seq.alias("seq"),
        fields["_source_file"].alias("source_file"),
        fields["_event_id"].alias("event_id"),
        size(fields).alias("key_count"),
        json_text.count_null_values(fields).alias("null_count"),
        fields["customer_email"].alias("customer_email"),
        fields["product_description"].alias("product_description"),
        "payload",
    )


def publish_files(
    files: CsvFiles,
    topic: Topic,
    messages_per_second: float | None = None,
    delivery: str | None = None,
) -> int:
    """Publish one message per CSV record and return the number of messages sent."""
    messages = build_outgoing_messages(files)
    total = files.index.agg(zeroifnull(F.sum("records"))).first()[0]
    if messages_per_second:
        _publish_throttled(materialize(messages), total, topic, messages_per_second)
    elif total:
        topic.publish(messages, delivery)
    log.info("%d messages sent", total)
    return total


def build_outgoing_messages(files: CsvFiles) -> DataFrame:
    """Return ``seq``, ``source_file`` and a JSON ``payload`` for every record, valid or not.

    The payload contains all columns of the source file, plus ``_source_file`` and ``_event_id``.
    """
    payload = to_json("members").alias("payload")
    encoded = files.messages().select("source_file", "row_no", payload)
    return files.in_arrival_order(encoded).drop("row_no")


def build_sent_report(record_counts: DataFrame) -> DataFrame:
    """Aggregate ``messages_sent`` by ``source_file`` and add a ``TOTAL`` row."""
    group_key = explode(array("source_file", lit(TOTAL))).alias("source_file")
    exploded_counts = record_counts.select(group_key, "records")
    return exploded_counts.groupBy("source_file").agg(
        F.sum("records").alias("messages_sent")
    )


def _build_archive_report(record_counts: DataFrame, tables_dir: str) -> DataFrame:
    """Report message counts for all archived files, including zero-byte files that scans skip."""
    archive = filter_sales_files(
        Tables(record_counts.sparkSession, tables_dir).read(FILE_ARCHIVE)
    )
    counts = record_counts.select("source_file", "records")
    return build_sent_report(counts.union(archive.select("file_name", lit(0))))


def _publish_throttled(
    messages: DataFrame, total: int, topic: Topic, messages_per_second: float
) -> None:
    batch_size = math.ceil(messages_per_second * THROTTLE_INTERVAL_SECONDS)
    start_time = monotonic()
    for sent_count in range(0, total, batch_size):
        sleep(max(start_time + sent_count / messages_per_second - monotonic(), 0))
        batch = messages.where(
            col("seq").between(sent_count + 1, sent_count + batch_size)
        )
        topic.publish(batch.withColumn("seq", col("seq") - sent_count))
