"""Test that batch and streaming star schema loads match the row-by-row reference implementation."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import sort_by_offset, create_messages_df, sale, make_topic_rows
from tests.one_by_one import OneByOneStar, assert_same_star
from tillstar.jobs import JOBS
from tillstar.operators.merge import NUMBERING_SETTING
from tillstar.plans import loading, upserts
from tillstar.plans.messages import validate_messages
from tillstar.plans.star import QUARANTINE_TABLE
from tillstar.schema import (
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIMENSIONS,
    FACT_FOREIGN_KEYS,
    STAR_TABLES,
)
from tillstar.sources.tables import SCHEMAS
from tillstar.streaming import drills


def snapshot_tables(
    snapshot, names=tuple(table.name for table in STAR_TABLES)
) -> dict[str, set]:
    return {name: set(collect_rows(snapshot.read(name))) for name in names}


def test_init_star_schema_imports_each_row_once(spark, odd, odd_dir, warehouse):
    for _ in range(2):
        metadata_df = loading.init_star_schema(spark, odd_dir, warehouse.root.path)
    assert warehouse.snapshot().version == 1
    assert_same_star(warehouse.snapshot(), OneByOneStar(odd), odd)
    columns = {
        (row.table_name, row.column_name): tuple(row)[2:]
        for row in metadata_df.collect()
    }
    num_dated_facts = sum(
        fact["sale_date_id"] is not None for fact in odd["fact_sales"]
    )
    assert len(columns) == 78
    assert columns["fact_sales", "sale_date_id"] == (
        10,
        "bigint",
        False,
        "dim_date",
        num_dated_facts,
    )
    assert columns["dim_date", "full_date"] == (
        2,
        "date",
        True,
        None,
        len(odd["dim_date"]),
    )


def test_incremental_load_merges_into_existing_tables_and_is_idempotent(
    spark, odd, odd_dir, warehouse, as_if_large
):
    result = loading.incremental_star_load(spark, odd_dir, warehouse.root.path)
    expected = OneByOneStar(odd).load(odd["topic_messages"])
    snapshot = warehouse.snapshot()
    assert_same_star(snapshot, expected, odd)
    existing_events = {fact["event_id"] for fact in odd["fact_sales"]}
    events = [
        (event, event not in existing_events) for event in expected.tables["fact_sales"]
    ]
    assert_same_rows(result.select("event_id", "is_new"), events)

    loading.incremental_star_load(spark, odd_dir, warehouse.root.path)
    assert snapshot_tables(warehouse.snapshot(), snapshot) == snapshot_tables(
        snapshot, snapshot
    )


def test_incremental_load_returns_facts_with_latest_dimension_values(
    spark, data_dir, warehouse
):
    sample_dir = data_dir / "sf0.01"
    inputs = {
        name: pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    expected = OneByOneStar(inputs).load(inputs["topic_messages"])
    result = loading.incremental_star_load(spark, str(sample_dir), warehouse.root.path)
    assert_same_star(warehouse.snapshot(), expected, inputs)

    sales = [dict(fact) for fact in expected.tables["fact_sales"].values()]
    for _, id_column, table in FACT_FOREIGN_KEYS:
        dim_rows_by_id = {
            row[table.id]: row for row in expected.tables[table.name].values()
        }
        for record in sales:
            dim_row = dim_rows_by_id.get(record[id_column], {})
            for column, field in table.sources.items():
                record.setdefault(field, dim_row.get(column))
    actual = result.drop("is_new", "fact_id")
    assert_same_rows(
        actual, [[record[column] for column in actual.columns] for record in sales]
    )


def test_replay_is_idempotent(spark, odd, odd_dir):
    reference_tables = OneByOneStar(odd).load(odd["topic_messages"]).tables
    expected = []
    for table in STAR_TABLES:
        before, after = odd[table.name], reference_tables[table.name]
        num_changed = sum(after[row[table.key]] != row for row in before)
        expected.append(
            (table.name, len(before), len(after), len(after), num_changed, 0)
        )
    assert_same_rows(drills.stream_star_replay(spark, odd_dir), expected)


def test_rank_numbering_supports_full_int64_offset_range(spark, warehouse, configure):
    messages = make_topic_rows([sale(1)], first_offset=-(2**63))
    messages += make_topic_rows([sale(2, sale_date="1/1/0001")], first_offset=2**63 - 1)
    with pytest.raises(OverflowError, match=NUMBERING_SETTING):
        loading.load_messages(create_messages_df(spark, messages), warehouse)
    configure({NUMBERING_SETTING: "rank"})
    loading.load_messages(create_messages_df(spark, messages), warehouse)
    assert_same_star(warehouse.snapshot(), OneByOneStar().load(messages))


def test_rejected_messages_are_quarantined_unchanged(spark, odd, odd_dir, warehouse):
    for _ in range(2):
        validate_messages(spark, odd_dir, warehouse.root.path)
    reasons = OneByOneStar().load(odd["topic_messages"]).rejected
    expected = [
        (*message.values(), reasons[message["msg_offset"]])
        for message in odd["topic_messages"]
        if message["msg_offset"] in reasons
    ]
    assert_same_rows(warehouse.snapshot().read(QUARANTINE_TABLE), expected)


@pytest.mark.parametrize(
    "table",
    [dim for dim in DIMENSIONS if dim is not DIM_PRODUCT],
    ids=lambda dim: dim.name,
)
def test_upsert_single_dimension(spark, odd, odd_dir, warehouse, table):
    result = JOBS[f"upsert_{table.name}"](spark, odd_dir, warehouse.root.path)
    expected = OneByOneStar(odd).load(odd["topic_messages"])
    assert_same_star(warehouse.snapshot(), expected, odd, [table])
    existing = {row[table.key]: row for row in odd[table.name]}
    outcomes = [
        (
            (
                key,
                existing[key][table.id],
                "unchanged" if existing[key] == row else "updated",
            )
            if key in existing
            else (key, None, "inserted")
        )
        for key, row in expected.tables[table.name].items()
    ]
    assert_same_rows(result.select(table.key, "stored_id", "outcome"), outcomes)
    assert_same_rows(
        result.select(table.columns), warehouse.snapshot().read(table.name)
    )


def test_product_upsert_merges_suppliers_first(spark, odd, odd_dir, warehouse):
    result = upserts.upsert_dim_product(spark, odd_dir, warehouse.root.path)
    expected = OneByOneStar(odd).load(odd["topic_messages"])
    assert_same_star(warehouse.snapshot(), expected, odd, [DIM_SUPPLIER, DIM_PRODUCT])
    after = expected.tables["dim_product"]
    existing = [
        (row["product_id"], after[row["product_key"]] != row)
        for row in odd["dim_product"]
    ]
    assert_same_rows(result.where("NOT is_new").select("origin", "changed"), existing)

    reference, insert_offsets = OneByOneStar(odd), []
    for message in sort_by_offset(odd["topic_messages"]):
        if len(reference.load([message]).tables["dim_product"]) > len(existing) + len(
            insert_offsets
        ):
            insert_offsets.append(message["msg_offset"])
    inserted_df = result.where(
        "is_new AND NOT changed AND supplier_key IS NOT NULL"
    ).orderBy("product_id")
    assert [row.origin for row in inserted_df.collect()] == insert_offsets

    rerun_df = upserts.upsert_dim_product(spark, odd_dir, warehouse.root.path)
    outcome_columns = ["is_new", "origin", "changed"]
    assert_same_rows(rerun_df.drop(*outcome_columns), result.drop(*outcome_columns))
    assert rerun_df.where("is_new OR changed OR origin != product_id").isEmpty()
