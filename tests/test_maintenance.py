"""Tests for the output of the maintenance and export jobs."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import zeroifnull

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import create_messages_df, sale, make_topic_rows, write_tables
from tests.one_by_one import OneByOneStar
from tillstar.operators.star_joins import get_loaded_sales, sales_with
from tillstar.plans import compaction, daily_summary, exports, identity, repairs
from tillstar.plans.loading import load_messages
from tillstar.plans.star import set_up_star
from tillstar.quality.constraints import dangling_references, fk_violations
from tillstar.quality.member_audits import customer_email_variants
from tillstar.schema import DIM_PRODUCT, FACT_SALES, MESSAGE_FIELDS, STAR_TABLES
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import ConcurrentCommitError, Warehouse


def as_tuples(table, rows) -> list[tuple]:
    return [tuple(row[column] for column in table.columns) for row in rows]


def test_compaction_preserves_facts_and_partitions_by_month(
    spark, odd, odd_dir, warehouse
):
    result_df = compaction.compact_fact_sales(spark, odd_dir, warehouse.root.path)
    month_by_date_id = {
        row["date_id"]: f"{row['full_date']:%Y-%m}" for row in odd["dim_date"]
    }
    partitions = defaultdict(list)
    for fact in odd["fact_sales"]:
        partitions[month_by_date_id.get(fact["sale_date_id"], "unknown")].append(fact)
    expected = []
    for month, facts in partitions.items():
        ids = [fact["fact_id"] for fact in facts]
        files = {fact["source_file"] for fact in facts} - {None}
        revenue = sum(fact["sale_total_price"] or 0 for fact in facts)
        expected.append((month, len(ids), min(ids), max(ids), len(files), revenue, 1))
    assert_same_rows(result_df, expected)

    after = warehouse.snapshot()
    before = warehouse.snapshot(after.version - 1)
    for star in (before, after):
        assert_same_rows(
            star.read("fact_sales"), as_tuples(FACT_SALES, odd["fact_sales"])
        )
    [folder] = after.folders("fact_sales")
    assert len(before.folders("fact_sales")) > 1
    assert {path.name for path in Path(folder).iterdir()} == {
        f"sale_month={m}" for m in partitions
    }


def test_compaction_is_not_committed_on_row_mismatch(
    spark, odd_dir, warehouse, monkeypatch
):
    def get_corrupted_sales(star, *fields):
        return sales_with(star, *fields).withColumn(
            "sale_quantity", zeroifnull("sale_quantity")
        )

    set_up_star(warehouse, Tables(spark, odd_dir), copy=False)
    monkeypatch.setattr(compaction, "sales_with", get_corrupted_sales)
    with pytest.raises(compaction.CompactionMismatchError):
        compaction.compact_facts(warehouse)
    assert warehouse.snapshot().version == 1


def test_customer_merge_persists_across_loads(spark, warehouse):
    def load_sales(offset: int, *emails: str) -> None:
        numbered_emails = enumerate(emails, offset)
        sales = [
            sale(n, customer_email=email, customer_age=n)
            for n, email in numbered_emails
        ]
        load_messages(
            create_messages_df(spark, make_topic_rows(sales, offset)), warehouse
        )

    warehouse_dir = warehouse.root.path
    load_sales(1, "ada@x", " ADA@x")
    for _ in range(2):
        identity.merge_customer_variants(spark, warehouse_dir, warehouse_dir)
    assert customer_email_variants(spark, warehouse_dir).isEmpty()
    load_sales(3, " ADA@x")
    star = warehouse.snapshot()
    customers_df = star.read("dim_customer").select(
        "customer_id", "customer_email", "age"
    )
    assert_same_rows(customers_df, [(1, "ada@x", 3)])
    assert_same_rows(star.read("fact_sales").select("customer_id"), [(1,)] * 3)


@pytest.mark.parametrize(
    "job", [daily_summary.refresh_daily_summary, exports.export_flat_sales]
)
def test_job_is_idempotent(spark, odd_dir, warehouse, job):
    first_run_rows = collect_rows(job(spark, odd_dir, warehouse.root.path))
    assert_same_rows(job(spark, odd_dir, warehouse.root.path), first_run_rows)


@pytest.mark.parametrize(
    "job, member",
    [
        (identity.merge_split_stores, "store"),
        (identity.merge_customer_variants, "customer"),
    ],
)
def test_merge_updates_only_its_own_foreign_key(
    spark, odd, odd_dir, warehouse, job, member
):
    job(spark, odd_dir, warehouse.root.path)
    star = warehouse.snapshot()
    column = f"{member}_id"
    survivors = dict(
        star.read(f"{member}_survivors").select(column, "survivor_id").collect()
    )
    assert len(set(survivors.values())) < len(survivors) == len(odd[f"dim_{member}"])
    facts = [
        row | {column: survivors.get(row[column], row[column])}
        for row in odd["fact_sales"]
    ]
    assert_same_rows(star.read("fact_sales"), as_tuples(FACT_SALES, facts))


def test_repair_clears_dangling_references_and_preserves_other_values(
    spark, odd, odd_dir, warehouse
):
    set_up_star(warehouse, Tables(spark, odd_dir), copy=False)
    warehouse_dir = warehouse.root.path
    cleared = defaultdict(dict)
    for row in repairs.clear_dangling_references(
        spark, warehouse_dir, warehouse_dir
    ).collect():
        cleared[row.child_table, row.child_id][row.child_column] = None
    assert fk_violations(spark, warehouse_dir).isEmpty()
    for table in (DIM_PRODUCT, FACT_SALES):
        expected = [row | cleared[table.name, row[table.id]] for row in odd[table.name]]
        assert_same_rows(
            warehouse.snapshot().read(table.name), as_tuples(table, expected)
        )


def test_in_place_repair_fails_on_concurrent_commit(
    spark, odd_dir, warehouse, monkeypatch
):
    def inject_concurrent_commit(star):
        warehouse.begin().commit()
        return dangling_references(star)

    set_up_star(warehouse, Tables(spark, odd_dir), copy=False)
    monkeypatch.setattr(repairs, "dangling_references", inject_concurrent_commit)
    with pytest.raises(ConcurrentCommitError):
        repairs.clear_dangling_references(
            spark, warehouse.root.path, warehouse.root.path
        )


def test_message_export_round_trip_preserves_sales(spark, odd, warehouse, tmp_path):
    load_messages(create_messages_df(spark, odd["topic_messages"]), warehouse)
    exports.export_star_messages(spark, warehouse.root.path, str(tmp_path / "export"))
    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "copy"))
    load_messages(Tables(spark, str(tmp_path / "export")).messages(), rebuilt_warehouse)
    original_df, rebuilt_df = (
        sales_with(star.snapshot(), *MESSAGE_FIELDS).withColumnsRenamed(
            FACT_SALES.sources
        )
        for star in (warehouse, rebuilt_warehouse)
    )
    assert not get_loaded_sales(rebuilt_warehouse.snapshot()).isEmpty()
    assert_same_rows(
        rebuilt_df.select(*MESSAGE_FIELDS), original_df.select(*MESSAGE_FIELDS)
    )


def test_each_exported_fact_is_loadable_or_flagged(spark, odd, warehouse, tmp_path):
    valid_fact = next(
        fact for fact in reversed(odd["fact_sales"]) if None not in fact.values()
    )
    facts = [*odd["fact_sales"], valid_fact | {"fact_id": 10**9}]
    tables_dir = write_tables(tmp_path / "in", **odd | {"fact_sales": facts})
    output_dir = tmp_path / "out"
    exported = exports.export_star_messages(
        spark, tables_dir, str(output_dir)
    ).collect()
    assert {row.msg_offset for row in exported} == {fact["fact_id"] for fact in facts}
    assert {row.reason for row in exported} == {None, "missing_key", "repeated_event"}
    assert all(row.published_at for row in exported)
    load_messages(Tables(spark, str(output_dir)).messages(), warehouse)
    star = warehouse.snapshot()
    assert star.read("fact_sales").count() == sum(
        row.reason is None for row in exported
    )
    assert star.read("rejected_messages").isEmpty()


def test_export_writes_messages_once_and_flags_duplicates_after_first_loadable_fact(
    spark, odd, tmp_path, monkeypatch
):
    valid_fact = next(
        fact for fact in reversed(odd["fact_sales"]) if None not in fact.values()
    )
    overrides = [
        {"customer_id": None},
        {"product_id": None},
        {},
        {"event_id": "another"},
    ]
    facts = [
        valid_fact | override | {"fact_id": n} for n, override in enumerate(overrides)
    ]
    tables_dir = write_tables(tmp_path / "in", **odd | {"fact_sales": facts})
    written_columns = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs) -> None:
        written_columns.extend(writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    exported_df = exports.export_star_messages(spark, tables_dir, str(tmp_path / "out"))
    assert written_columns.count("payload") == 1
    reasons = ["missing_key", None, "repeated_event", None]
    assert_same_rows(
        exported_df.select("msg_offset", "reason"), list(enumerate(reasons))
    )
    assert Warehouse(spark, str(tmp_path / "out")).unused_folders() == []


def test_change_feed_matches_row_by_row_reference_load(spark, odd, odd_dir):
    reference_tables = OneByOneStar(odd).load(odd["topic_messages"]).tables
    updates, inserts = [], []
    for table in STAR_TABLES:
        inserts += [(table.name,)] * (
            len(reference_tables[table.name]) - len(odd[table.name])
        )
        for old in odd[table.name]:
            new = reference_tables[table.name][old[table.key]]
            changed = ",".join(
                column for column in table.columns if old[column] != new[column]
            )
            if changed:
                updates.append(
                    (table.name, old[table.id], str(old[table.key]), "updated", changed)
                )
    changes_df = exports.star_change_feed(spark, odd_dir)
    assert not any(
        file.endswith("fact_sales.parquet") for file in changes_df.inputFiles()
    )
    change_rows = changes_df.collect()
    assert_same_rows([row for row in change_rows if row.change != "inserted"], updates)
    assert_same_rows(
        [row[:1] for row in change_rows if row.change == "inserted"], inserts
    )
