"""Tests for a star schema's exported bulk-load files and SQL scripts. No database is contacted."""

from collections import Counter

import duckdb
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import write_tables
from tillstar.plans.database_bundle import (
    FRESH_SCRIPT,
    TAKE_OVER_SCRIPT,
    export_database_bundle,
)
from tillstar.schema import FOREIGN_KEYS, STAR_TABLES


@pytest.fixture(scope="module")
def exported(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("bundle")
    duplicate = odd["dim_seller"][0] | {
        "seller_id": -5,
        "first_name": ' "a",\r\n\\. ',
        "last_name": "",
    }
    tables = odd | {"dim_seller": [*odd["dim_seller"], duplicate]}
    tables_dir = write_tables(folder / "in", **tables)
    report_df = export_database_bundle(spark, tables_dir, str(folder / "out"))
    return tables, folder / "out", {tuple(row[:3]): row for row in report_df.collect()}


def test_load_files_preserve_all_rows(exported):
    tables, bundle_dir, _ = exported
    for table in STAR_TABLES:
        types = {
            name: type_.removesuffix("_ntz")
            for name, type_ in table.column_types.items()
        }
        loaded = duckdb.sql(f"""
            FROM read_csv('{bundle_dir}/{table.name}/part-*.csv', columns = {types}, header = false,
                auto_detect = false, quote = '"', escape = '"', new_line = '\\n',
                allow_quoted_nulls = false)
        """)
        expected = [
            [row[column] for column in table.columns] for row in tables[table.name]
        ]
        assert_same_rows(loaded.fetchall(), expected)


def test_report_includes_violation_counts_and_next_ids(exported):
    tables, _, report = exported
    assert Counter(kind for _, _, kind in report) == dict.fromkeys(
        ["primary_key", "sequence", "unique", "not_null", "default", "foreign_key"], 7
    ) | {"index": 6}
    expected = {("dim_seller", "seller_email", "unique"): 2}
    for child, column, parent in FOREIGN_KEYS:
        valid_ids = {None, *(row[parent.id] for row in tables[parent.name])}
        orphan_count = sum(row[column] not in valid_ids for row in tables[child.name])
        expected[child.name, column, "foreign_key"] = orphan_count
    violations = {
        key: row.violating_rows for key, row in report.items() if not row.on_takeover
    }
    assert violations == expected
    assert report["dim_supplier", "supplier_id", "sequence"].next_id == 9_500_000_001


def test_fresh_script_has_all_ddl_and_takeover_script_skips_violated_constraints(
    exported,
):
    _, bundle_dir, report = exported
    fresh, takeover = (
        (bundle_dir / name).read_text() for name in (FRESH_SCRIPT, TAKE_OVER_SCRIPT)
    )
    for row in report.values():
        assert row.statement in fresh and (row.statement in takeover) == row.on_takeover
    assert fresh.count("IS NULL THEN") == 7
    load_order = "dim_supplier", "dim_product", "fact_sales"
    positions = [takeover.index(f"\\copy {name} ") for name in load_order]
    assert positions == sorted(positions) and positions[-1] < takeover.index(
        "ADD PRIMARY KEY"
    )
    sequence = "pg_get_serial_sequence('dim_supplier', 'supplier_id')"
    assert f"GREATEST(nextval({sequence}), 9500000001)" in takeover
