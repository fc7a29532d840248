"""Test that rerunning a job on the same output is idempotent and processes only new data."""

import inspect

import pytest

from tests.comparing import assert_same_rows, create_duckdb_connection, collect_rows
from tests.made_up import START_TIME, sort_by_offset, write_tables
from tillstar.jobs import JOBS
from tillstar.plain_sql import load_plain_sql
from tillstar.plans.daily_summary import refresh_daily_summary
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.csv_feed import stream_csv_folder

# Non-idempotent by design: one republishes the files, the other requires an empty directory.
NON_IDEMPOTENT_JOBS = {"publish_csv_messages", "export_database_bundle"}
# These jobs have dedicated tests that already run them twice on the same output.
RERUN_TESTED_ELSEWHERE = {
    "incremental_star_load",
    "init_star_schema",
    "validate_messages",
    "upsert_dim_product",
    "refresh_daily_summary",
    "export_flat_sales",
    "reload_rejected_messages",
    "stream_star_replay",
    "stream_csv_folder",
    "stream_customer_state",
    "stream_ingest_windows",
}
# These jobs return the changes made by each run, so only their output tables can be compared.
CHANGE_REPORTING_PREFIXES = ("upsert_", "restate_", "star_change_feed")
WRITER_JOBS = {
    name for name, job in JOBS.items() if "output" in inspect.signature(job).parameters
}


@pytest.mark.parametrize(
    "name", sorted(WRITER_JOBS - NON_IDEMPOTENT_JOBS - RERUN_TESTED_ELSEWHERE)
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, name):
    def run_job() -> tuple[list, dict]:
        result = JOBS[name](spark, odd_dir, str(tmp_path / "output")).drop(
            "published_at"
        )
        snapshot = Warehouse(spark, str(tmp_path / "output")).snapshot()
        return collect_rows(result), {
            table: snapshot.read(table).count() for table in snapshot
        }

    (first_rows, first_counts), (second_rows, second_counts) = run_job(), run_job()
    assert second_counts == first_counts
    if not name.startswith(CHANGE_REPORTING_PREFIXES):
        assert_same_rows(second_rows, first_rows)


def test_rerun_publishes_only_new_files(spark, tmp_path):
    files = [
        {
            "file_name": f"MOCK_DATA ({number}).csv",
            "modified_at": START_TIME,
            "content": "id\n1\n2\n",
        }
        for number in (1, 2)
    ]
    for available_files in (files[:1], files):
        tables_dir = write_tables(tmp_path / "tables", drop_files=available_files)
        published_df = stream_csv_folder(spark, tables_dir, str(tmp_path / "output"))
        assert [row.messages for row in published_df.collect()] == [2] * len(
            available_files
        )


def test_daily_summary_includes_backfills_and_reads_only_new_messages(
    spark, odd, tmp_path
):
    facts = odd["fact_sales"]
    messages = sort_by_offset(odd["topic_messages"])
    num_consumed = 0
    for num_facts, num_messages in (40, 300), (120, 300), (len(facts), len(messages)):
        tables = odd | {
            "fact_sales": facts[:num_facts],
            "topic_messages": messages[:num_messages],
        }
        reference_db = create_duckdb_connection(
            write_tables(tmp_path / "whole", **tables)
        )
        # Corrupt already consumed messages so that rereading them would change the result.
        corrupted = [
            row | {"payload": "{"} for row in messages[:num_consumed]
        ] + messages[num_consumed:num_messages]
        tables_dir = write_tables(
            tmp_path / "tables", **tables | {"topic_messages": corrupted}
        )
        summary_df = refresh_daily_summary(spark, tables_dir, str(tmp_path / "output"))
        assert_same_rows(
            summary_df,
            reference_db.sql(load_plain_sql("refresh_daily_summary")).fetchall(),
        )
        num_consumed = num_messages
