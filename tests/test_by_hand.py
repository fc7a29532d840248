"""Check reports and audits against hand-computed results on a synthetic star schema with six fact rows.

The data covers null and orphaned foreign keys, unreferenced dimension rows, returns, and revenue ties.
"""

from datetime import date, datetime
from hashlib import md5

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import START_TIME, sale, make_topic_rows, write_tables
from tillstar.jobs import JOBS

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
JAN_8 = date(2024, 1, 8)
SOURCE_FILE = "MOCK_DATA (1).csv"
SUPPLIER_KEY = "Kibble & Kin||1|2|3"
NEW_SALE = sale(_event_id="n:1", _source_file="n", customer_email="a@x")


def rows(columns: str, *values: tuple, **shared_fields) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | shared_fields for row in values
    ]


TABLES = {
    "dim_date": rows(
        "date_id full_date", (1, JAN), (2, JAN_8), (3, APR), (4, date(2023, 5, 5))
    ),
    "dim_customer": rows(
        "customer_id customer_email pet_type",
        (1, "a@x", "cat"),
        (2, " A@x", None),
        (3, "i@x", None),
    ),
    "dim_seller": rows("seller_id seller_email", (1, "s@x"), (2, "t@x")),
    "dim_store": rows(
        "store_id store_key store_name country",
        (1, "k1", "North", "X"),
        (2, "k2", "South", "X"),
        (3, "k2", "Web", None),
    ),
    "dim_supplier": rows(
        "supplier_id supplier_key supplier_name country",
        (1, md5(b"Kin|||").hexdigest(), "Kin", "X"),
        (2, "u2", "Idle", None),
    ),
    "dim_product": rows(
        "product_id product_key product_name category price rating reviews expiry_date supplier_id",
        (1, "p1", "Ring", "Toys", 2, 4, 3, JAN, 1),
        (2, "p2", "Ball", "Toys", 4, 2, 1, None, 1),
        (3, "p3", "Mat", None, None, 5, 0, None, 2),
    ),
    "fact_sales": rows(
        """fact_id event_id source_file source_row_id customer_id seller_id store_id product_id
        supplier_id sale_date_id sale_quantity sale_total_price""",
        (1, f"{SOURCE_FILE}:1", SOURCE_FILE, 1, 1, 1, 1, 1, 1, 1, 2, 10),
        (2, f"{SOURCE_FILE}:2", SOURCE_FILE, 2, 1, 1, 1, 1, 1, 2, 1, 10),
        (3, f"{SOURCE_FILE}:5", SOURCE_FILE, 5, 2, 2, 2, 2, 1, 2, 3, 20),
        (4, "g:2", "g", 2, 1, 2, 2, 1, 1, 3, -1, None),
        (5, "lost", None, None, None, None, 9, 9, None, 1, -2, -5),
        (6, "g:7", "g", 3, 9, 1, None, 2, 1, 9, None, 7),
        created_at=datetime(2024, 4, 8, 23),
    ),
    "topic_messages": make_topic_rows(
        [
            sale(1, customer_email="a@x", customer_age=30.4),
            NEW_SALE | {"supplier_phone": "1|2", "supplier_city": "3"},
            NEW_SALE
            | {"supplier_phone": "1", "supplier_city": "2|3", "sale_total_price": 6},
            "{",
            NEW_SALE | {"_event_id": "n:2", "seller_email": None},
        ]
    ),
    "drop_files": rows(
        "file_name modified_at",
        (SOURCE_FILE, START_TIME),
        content="id,customer_email,seller_email,sale_date,sale_quantity,sale_total_price\n"
        "1,a,s,1/1/2024,2,10\n2,a,s,1/8/2024,NA,10\n3,a,s,1/8/2024,1,4\n5,a,s,never,3,20\n",
    ),
}
# For jobs with large outputs, expected results cover only the rows matching these filters.
RESULT_FILTERS = {
    "sales_cube": "rolled_up IN (7, 14, 15)",
    "key_constraint_audit": "NOT passed",
    "message_schema_drift": "key_name = 'customer_age'",
    "csv_column_profile": "field = 'sale_quantity'",
}


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


def test_basket_analysis_and_duplicate_sales_match_expected(spark, tmp_path):
    """Check twelve baskets: ten contain a toy, five food, and three both. One food sale is duplicated."""
    purchases = [(n, 1) for n in range(10)] + [
        (n, 2) for n in (7, 8, 9, 9, 10, 11, None)
    ]
    shared_fields = dict.fromkeys(
        ["seller_id", "store_id", "sale_date_id", "sale_quantity"], 1
    )
    fact_rows = ((fact_id, *purchase) for fact_id, purchase in enumerate(purchases))
    tables_dir = write_tables(
        tmp_path,
        fact_sales=rows(
            "fact_id customer_id product_id",
            *fact_rows,
            sale_total_price=4,
            **shared_fields,
        ),
        dim_product=rows("product_id category", (1, "Toys"), (2, "Food")),
    )
    expected = {
        "product_pair_affinity": [(1, 2, 3, 10, 5, 0.3, 0.72)],
        "frequent_category_sets": [(["Toys"], 1, 10, 10 / 12)],
        "duplicate_sales": [(9, 1, 1, 2, 1, 1, 4, 2, 12, 13, 4)],
    }
    for job_name, expected_rows in expected.items():
        assert_same_rows(JOBS[job_name](spark, tables_dir), expected_rows)
