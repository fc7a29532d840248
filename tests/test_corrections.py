"""Tests for the reload, restatement and erasure jobs on a star schema, using synthetic sales."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import START_TIME, sale, make_topic_rows, write_tables
from tillstar.plans.reloading import reload_rejected_messages
from tillstar.plans.restatement import restate_redelivered_files
from tillstar.plans.retention import erase_lapsed_customers
from tillstar.plans.star import QUARANTINE_TABLE

DAY = date(2021, 1, 5)


def test_repaired_messages_are_loaded_at_original_offsets(spark, tmp_path, warehouse):
    overrides = {"customer_email": "bo@home.example", "product_name": "Mat"}
    messages = make_topic_rows(
        [
            sale(1, sale_date=" 2021-01-05 ", customer_age=10, supplier_contact="Old"),
            sale(
                2,
                **overrides,
                product_price="$1,5",
                customer_age="",
                supplier_contact="Older",
            ),
            sale(
                2,
                **overrides,
                sale_total_price="7,25",
                product_price=9,
                customer_age=30,
            ),
            sale(1, customer_age=40, sale_total_price=8, supplier_contact="New"),
            sale(5, sale_date="2021-01-05", product_price="1,000"),
            "{",
        ]
    )
    tables_dir = write_tables(tmp_path / "in", topic_messages=messages)
    null_fields = [None] * 6
    first_id, second_id = (sale(number)["_event_id"] for number in (1, 2))
    expected = [
        (1, "bad_date", None, "repeated", first_id, DAY, 5, 40, Decimal("2.5"), 0),
        (2, "bad_number", None, "inserted", second_id, DAY, 5, 30, 9, 0),
        (3, "bad_number", None, "repeated", second_id, DAY, Decimal("7.25"), 30, 9, 2),
        (5, "bad_date", "bad_number", "rejected", *null_fields),
        (6, "bad_json", "bad_json", "rejected", *null_fields),
    ]
    states = []
    for _ in range(2):
        assert_same_rows(
            reload_rejected_messages(spark, tables_dir, warehouse.root.path), expected
        )
        star = warehouse.snapshot()
        states.append(
            {name: sorted(map(str, collect_rows(star.read(name)))) for name in star}
        )
    assert states[0] == states[1]
    facts_df = star.read("fact_sales").dropna().select("event_id", "sale_total_price")
    assert_same_rows(facts_df, [(first_id, 8), (second_id, 5)])
    assert_same_rows(star.read("dim_supplier").select("contact_name"), [("New",)])
    quarantined = [
        (*messages[4].values(), "bad_number"),
        (*messages[5].values(), "bad_json"),
    ]
    assert_same_rows(star.read(QUARANTINE_TABLE), quarantined)


def test_reload_reads_topic_once_and_deduplicates_across_runs(
    spark, tmp_path, warehouse, monkeypatch
):
    messages = make_topic_rows([sale(1, customer_age="1,0"), sale(2, customer_age=20)])
    tables_dir = write_tables(tmp_path / "in", topic_messages=messages)
    input_files = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs) -> None:
        input_files.extend(Path(file).name for file in writer._df.inputFiles())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    [first] = reload_rejected_messages(spark, tables_dir, warehouse.root.path).collect()
    assert input_files.count("topic_messages.parquet") == 1

    transaction = warehouse.begin()
    transaction.replace(
        QUARANTINE_TABLE,
        warehouse.snapshot(transaction.version - 1).read(QUARANTINE_TABLE),
    )
    transaction.commit()
    [second] = reload_rejected_messages(
        spark, tables_dir, warehouse.root.path
    ).collect()
    actual = [
        (row.outcome, row.customer_age, row.latest_for) for row in (first, second)
    ]
    assert actual == [("inserted", 20, 0), ("repeated", 20, 0)]


def test_redelivered_file_restates_its_facts(spark, tmp_path, warehouse):
    name = "MOCK_DATA (1).csv"
    existing_facts = [
        {
            "fact_id": n,
            "event_id": f"{name}:{n}",
            "source_file": name,
            "sale_quantity": 1,
        }
        for n in (1, 2, 3, 5, 9)
    ]
    existing_facts[3]["source_file"] = "elsewhere"
    records = [
        f"{n},a,s,1/5/2021,{units}" for n, units in zip("12345", [1, "", "x", 4, 5])
    ]
    header = "id,customer_email,seller_email,sale_date,sale_quantity"
    file = {
        "file_name": name,
        "modified_at": START_TIME,
        "content": "\n".join([header, *records]),
    }
    tables_dir = write_tables(
        tmp_path / "in", fact_sales=existing_facts, drop_files=[file]
    )
    report_df = restate_redelivered_files(spark, tables_dir, warehouse.root.path)
    assert_same_rows(report_df, [(name, 1, 1, 1, 2, 4, 4, 0, 0)])
    star = warehouse.snapshot()
    facts_df = star.read("fact_sales").select("fact_id", "sale_quantity")
    assert_same_rows(facts_df, [(1, 1), (2, None), (3, 1), (5, 1), (13, 4)])
    assert_same_rows(
        star.read("rejected_records").drop("record"), [(3, name, "bad_number")]
    )


def test_erasure_removes_lapsed_customers_and_retains_their_sales(
    spark, tmp_path, warehouse
):
    old_ts = datetime(2020, 1, 1)
    created_at_by_email = {
        "gone": old_ts,
        "bought": old_ts,
        "named": old_ts,
        "unknown": None,
    }
    tables_dir = write_tables(
        tmp_path / "in",
        dim_customer=[
            {
                "customer_id": customer_id,
                "customer_email": email,
                "created_at": created_at,
            }
            for customer_id, (email, created_at) in enumerate(
                created_at_by_email.items(), start=1
            )
        ],
        dim_date=[{"date_id": day, "full_date": date(2024, 1, day)} for day in (1, 2)],
        fact_sales=[
            {"fact_id": n, "customer_id": n, "sale_date_id": n} for n in (1, 2, 4, 9)
        ],
        topic_messages=make_topic_rows(
            [
                sale(customer_email="named"),
                sale(customer_email="gone", sale_date="never"),
            ]
        ),
    )
    assert_same_rows(
        erase_lapsed_customers(spark, tables_dir, warehouse.root.path),
        [
            (1, date(2024, 1, 1), "erased", None, 1, 0),
            (2, date(2024, 1, 2), "kept", "bought", 1, 1),
            (3, old_ts.date(), "waiting", "named", 0, 0),
            (4, None, "kept", "unknown", 1, 1),
        ],
    )
    facts_df = warehouse.snapshot().read("fact_sales").select("fact_id", "customer_id")
    assert_same_rows(facts_df, [(1, None), (2, 2), (4, 4), (9, 9)])
    written_tables = map(pq.read_table, Path(warehouse.root.path).rglob("*.parquet"))
    assert "gone" not in str([table.to_pylist() for table in written_tables])
