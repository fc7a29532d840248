"""Publish CSV files to the topic as they arrive, and verify message delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sha2,
)

from tillstar.functions import json_text
from tillstar.functions.measures import sum_columns
from tillstar.operators.groups import union_all
from tillstar.operators.records import decode
from tillstar.operators.star_joins import join_metrics
from tillstar.plans.publishing import build_outgoing_messages, publish_files
from tillstar.plans.star import QUARANTINE_TABLE
from tillstar.quality.counts import facts_per_file
from tillstar.sources.csv_folder import CsvFiles, read_file_stream, read_micro_batch
from tillstar.sources.file_archive import (
    restore_files,
    restore_sales_folder,
    filter_sales_files,
)
from tillstar.sources.tables import FILE_ARCHIVE, Tables
from tillstar.sources.topics import FolderTopic, Topic
from tillstar.sources.warehouse import get_output_warehouse
from tillstar.sources.workspace import scratch_folder, new_work_dir
from tillstar.streaming.runner import Progress, for_each_batch, fresh_progress
from tillstar.streaming.star_load import load_stream
from tillstar.streaming.stored_topic import stream_home

FILES_PER_BATCH = 10_000


def stream_csv_folder(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived CSV files to a watched directory and publish each one once.

    The older half is restored first, and the stream is restarted for the newer half. Returns a
    per-file summary of the topic. If ``output`` is set, the watched directory and checkpoint are
    persisted alongside the messages, so later runs publish only new files.
    """
    archive_df = filter_sales_files(Tables(spark, tables_dir).read(FILE_ARCHIVE))
    [median_mtime] = archive_df.agg(
        percentile_approx("modified_at", 0.5).cast("string")
    ).first()
    is_older = col("modified_at") <= lit(median_mtime).cast("timestamp_ntz")
    topic = FolderTopic(spark, output or new_work_dir(spark, "topic"))
    with stream_home(spark, "csv", output) as stream_dir:
        input_dir = f"{stream_dir}/files"
        progress = Progress(f"{stream_dir}/progress")
        for file_filter in (is_older, ~is_older):
            restore_files(archive_df.where(file_filter), input_dir)
            watch_folder(spark, input_dir, topic, progress)
    return summarize_messages_by_file(topic.read())


def verify_round_trip(files: CsvFiles, topic: Topic) -> DataFrame:
    """Publish the files' records to an empty topic, consume it from the start, and reconcile.

    Returns the ``sent``, ``received``, ``lost`` and ``surplus`` message counts per file. Messages
    are matched on a hash of the full payload.
    """
    spark = files.spark
    publish_files(files, topic)

    digest = sha2("payload", 256).alias("digest")
    stream_df = decode(topic.stream(), ["_source_file"]).select(
        col("_source_file").alias("source_file"), digest, "msg_offset"
    )
    sink_dir = new_work_dir(spark, "inbox")
    with fresh_progress(spark) as progress:
        progress.run(stream_df.writeStream.format("parquet").option("path", sink_dir))

    sent_df = build_outgoing_messages(files).select("source_file", digest, "seq")
    received_df = spark.read.schema(stream_df.schema).parquet(sink_dir)
    count_diff = col("sent") - col("received")
    return (
        union_all([sent_df, received_df])
        .groupBy("source_file", "digest")
        .agg(count("seq").alias("sent"), count("msg_offset").alias("received"))
        .groupBy("source_file")
        .agg(
            *sum_columns("sent", "received"),
            F.sum(greatest(count_diff, lit(0))).alias("lost"),
            F.sum(greatest(-count_diff, lit(0))).alias("surplus"),
        )
    )


def stream_csv_to_star(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archived CSV files, stream them into a star schema, and reconcile the counts.

    Returns the number of messages sent, messages rejected and facts loaded per non-empty file.
    """
    files = restore_sales_folder(spark, tables_dir)
    target = get_output_warehouse(spark, output)
    with scratch_folder(spark, "topic") as topic_dir, fresh_progress(spark) as progress:
        topic = FolderTopic(spark, topic_dir)
        publish_files(files, topic)
        load_stream(topic, target, progress)
    star = target.snapshot()
    rejected_df = (
        decode(star.read(QUARANTINE_TABLE), ["_source_file"])
        .groupBy(col("_source_file").alias("source_file"))
        .agg(count("*").alias("rejected"))
    )
    sent_df = files.index.where(col("records") > 0).select(
        "source_file", col("records").alias("messages_sent")
    )
    message_counts_df = join_metrics(sent_df, rejected_df, "source_file")
    return join_metrics(message_counts_df, facts_per_file(star), "source_file")


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    progress: Progress,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Publish the records of each new matching file in ``input_dir``, resuming after restarts.

    Files must appear atomically, so copy them in under a temporary name and then rename them.
    """

    def publish_batch(batch_df: DataFrame, stream_id: str, batch_id: int) -> None:
        publish_files(
            read_micro_batch(batch_df, input_dir),
            topic,
            delivery=f"{stream_id}-{batch_id}",
        )

    for_each_batch(
        read_file_stream(spark, input_dir, files_per_batch), progress, publish_batch
    )


def summarize_messages_by_file(messages_df: DataFrame) -> DataFrame:
    """Return message, event and null counts and the first and last event ID per source file."""
    fields = col("members")
    events_df = (
        messages_df.select("msg_offset", json_text.members("payload").alias("members"))
        .groupBy(
            fields["_source_file"].alias("source_file"),
            fields["_event_id"].alias("event"),
        )
        .agg(
            count("*").alias("messages"),
            count_if(fields["id"].isNull()).alias("null_ids"),
            F.sum(json_text.count_null_values(fields)).alias("null_values"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    return events_df.groupBy("source_file").agg(
        *sum_columns("messages"),
        count("*").alias("events"),
        *sum_columns("null_ids", "null_values"),
        min_by("event", "first_offset").alias("first_event_id"),
        max_by("event", "last_offset").alias("last_event_id"),
    )
