"""Tests that live tables and monitors match reference SQL across batches, restarts and crashes."""

import pytest

from tests.comparing import assert_same_rows, create_duckdb_connection
from tests.made_up import (
    sort_by_offset,
    create_messages_df,
    sale,
    make_topic_rows,
    write_tables,
)
from tillstar.plain_sql import load_plain_sql
from tillstar.sources.tables import STORED_TOPIC
from tillstar.sources.warehouse import save_table
from tillstar.streaming import live_tables, monitors

STREAMING_JOBS = {
    "stream_customer_state": (
        live_tables.follow_customers,
        lambda tables: tables.read(live_tables.PROFILES_TABLE).drop("known_country"),
    ),
    "stream_daily_revenue": (
        live_tables.follow_revenue,
        lambda tables: tables.read(live_tables.DAILY_REVENUE_TABLE),
    ),
    "stream_ingest_windows": (
        monitors.monitor_hours,
        lambda tables: tables.read(monitors.HOURLY_INGEST_TABLE),
    ),
    "stream_publish_runs": (
        monitors.monitor_sending,
        lambda tables: monitors.sessionize_slots(
            tables.read(monitors.SENDING_SLOTS_TABLE)
        ),
    ),
}


def test_job_with_output_dir_resumes_after_stored_topic_grows(spark, odd, tmp_path):
    messages = sort_by_offset(odd["topic_messages"])
    output_dir = str(tmp_path / "output")
    for stored_messages in (messages[:3], messages, messages):
        tables_dir = write_tables(tmp_path / "tables", topic_messages=stored_messages)
        result_df = live_tables.stream_customer_state(spark, tables_dir, output_dir)
        expected = create_duckdb_connection(tables_dir).sql(
            load_plain_sql("stream_customer_state")
        )
        assert_same_rows(result_df, expected.fetchall())


def test_monitor_processes_new_topic_files_exactly_once(spark, tmp_path):
    topic_dir = str(tmp_path / "topic_messages.parquet")
    output_dir = str(tmp_path / "output")
    for offset in (1, 2):
        create_messages_df(spark, make_topic_rows([sale()], offset)).write.parquet(
            topic_dir, mode="append"
        )
        [hourly_stats] = monitors.stream_ingest_windows(
            spark, str(tmp_path), output_dir
        ).collect()
        assert hourly_stats.messages == offset


def test_monitor_reads_stored_topic_from_warehouse(spark, warehouse):
    save_table(
        create_messages_df(spark, make_topic_rows([sale(), "{"])),
        STORED_TOPIC,
        warehouse.root.path,
    )
    [hourly_stats] = monitors.stream_ingest_windows(
        spark, warehouse.root.path
    ).collect()
    assert (hourly_stats.messages, hourly_stats.rejected) == (2, 1)
