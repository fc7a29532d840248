"""Builders for small test input tables. All people, stores and addresses are synthetic."""

import csv
import io
import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.one_by_one import OneByOneStar
from tillstar.schema import FACT_FOREIGN_KEYS, RECORD_FIELDS, STAR_TABLES, TOPIC_SCHEMA
from tillstar.sources.tables import SCHEMAS

START_TIME = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}


def sale(number: int = 1, **changes) -> dict:
    """Build a valid sale message with id ``number``, then apply ``changes`` as field overrides."""
    return {
        "_event_id": f"MOCK_DATA (1).csv:{number}",
        "_source_file": "MOCK_DATA (1).csv",
        "id": number,
        "customer_email": "ada@home.example",
        "seller_email": "sam@staff.example",
        "store_name": "Paw Stop",
        "supplier_name": "Kibble & Kin",
        "product_name": "Chew Ring",
        "product_price": 2.5,
        "sale_date": "1/5/2021",
        "sale_quantity": 2,
        "sale_total_price": 5.0,
    } | changes


def make_topic_rows(
    messages: Iterable[dict | str | None], first_offset: int = 1
) -> list[dict]:
    """Convert messages (dicts or raw payloads) to topic rows with consecutive offsets."""
    return [
        {
            "msg_offset": offset,
            "published_at": START_TIME + timedelta(minutes=offset % 1000),
            "payload": json.dumps(message) if isinstance(message, dict) else message,
        }
        for offset, message in enumerate(messages, first_offset)
    ]


def sort_by_offset(messages: list[dict]) -> list[dict]:
    return sorted(messages, key=lambda message: message["msg_offset"])


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split(" ") for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((n, _ARROW_TYPES[t]) for n, t in columns)
    )


def create_messages_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table("topic_messages", rows), TOPIC_SCHEMA
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all nine input tables as Parquet. Omitted tables are empty; omitted columns are null."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with ties, nulls, hot keys, duplicates, orphaned foreign keys and edge-case text."""
    rng = random.Random(seed)
    initial_star = OneByOneStar().load(
        generate_edge_case_messages(rng, 500, files=range(4))
    )
    tables = {
        table.name: list(initial_star.tables[table.name].values())
        for table in STAR_TABLES
    }
    for table in STAR_TABLES:
        for row in tables[table.name]:
            row["created_at"] = rng.choice([START_TIME, START_TIME, None])
            if rng.random() < 0.15:
                row[rng.choice(table.attributes)] = None
    for index, foreign_key in enumerate(FACT_FOREIGN_KEYS * 2):
        tables["fact_sales"][index][foreign_key.column] = 9_000_000_000 + index % 3
    tables["dim_product"][0]["supplier_id"] = 9_500_000_000

    file_names = [f"MOCK_DATA ({n}).csv" for n in (1, 2, 3, 10)]
    file_names += [
        "MOCK_DATA (4) a+b 50% [9:30].csv",
        "MOCK_DATA.csv",
        "MOCK_DATA (5).CSV",
    ]
    contents = {
        name: generate_edge_case_csv(rng, rng.choice([5, 40, 90]))
        for name in file_names
    }
    contents |= {"MOCK_DATA (0).csv": "", "MOCK_DATA (6).csv": "id,sale_date\r\n"}
    files = [
        {
            "file_name": name,
            "modified_at": START_TIME.replace(hour=rng.randrange(4)),
            "content": text,
        }
        for name, text in contents.items()
    ]
    messages = generate_edge_case_messages(rng, 500, files=range(3, 7))
    rng.shuffle(messages)
    return tables | {"topic_messages": messages, "drop_files": files}


def generate_edge_case_messages(
    rng: random.Random, count: int, files: Iterable[int]
) -> list[dict]:
    rows, offset = [], -50
    for _ in range(count):
        file_name = f"MOCK_DATA ({rng.choice(list(files))}).csv"
        message = generate_edge_case_sale(rng)
        event_id = rng.choice([f"{file_name}:{message['id']}"] * 6 + ["hot", "hot", ""])
        message |= {
            "_event_id": event_id,
            "_source_file": rng.choice([file_name] * 9 + [None]),
        }
        payload = json.dumps(message, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.05:
            # Inject payloads that are malformed or have an unexpected structure.
            duplicate_key_payload = (
                payload[:-1] + ', "till": [1], "till": {"a": 2}, "customer_age": 7.50}'
            )
            payload = rng.choice(
                [None, "", payload[:40], f"[{payload}]", "{}", duplicate_key_payload]
            )
        offset += rng.randint(1, 9)
        published_at = START_TIME + timedelta(minutes=5 * rng.randrange(200))
        rows.append(
            {"msg_offset": offset, "published_at": published_at, "payload": payload}
        )
    return rows


def generate_edge_case_sale(rng: random.Random) -> dict:
    choice = rng.choice
    store = rng.randrange(12)
    supplier = rng.randrange(8)
    email = f"p{rng.randrange(25)}@home.example"
    emails = [email] * 6 + ["walk.in@till.example"] * 4 + [f" {email.upper()}", ""]
    dates = ["12/31/2024"] * 5 + [
        "1/ 1/2024",
        "01/01/2024",
        "2/29/2024",
        "3/6/2024",
        "1/7/2023",
    ]
    fields = {
        "id": choice([rng.randrange(150)] * 12 + [None]),
        "customer_email": choice(emails),
        "customer_age": choice([34, 34, 34.0, " 34 ", 33.5, 34, None]),
        "customer_country": choice(["Alba"] * 6 + ["alba", "Ýland", None]),
        "customer_postal_code": choice(["00123"] * 8 + [12345.0, "", None]),
        "customer_pet_type": choice(["cat"] * 6 + ["dog", None]),
        "seller_email": f"s{rng.randrange(9)}@staff.example",
        "seller_postal_code": choice(["7", None]),
        "store_name": choice(["", "\u00a0", "\x1c"]) + f"Shop {store}",
        "store_email": choice([f"shop{store // 2}@stores.example"] * 5 + [" "]),
        "store_phone": f"+999-{(store + 1) // 2}" if store < 8 else None,
        "store_country": [None, "Alba", "Alba", "\U0001f43e"][store % 4],
        "supplier_email": (
            f"DESK{supplier // 3}@trade.example" if supplier % 2 else None
        ),
        "supplier_contact": choice(["Bo", "Cy", None]),
        "product_name": choice(
            ["Ring"] * 4 + [" Ring\t", 'Bowl 12"', "Mat,\nlarge", "a\\b"]
        ),
        "product_category": choice(
            ["Food", "Food", "Toys", "Care", "Food\u3000", "\uff21", None]
        ),
        "product_price": choice([2.675, 2.68, 10, 10, 0, None]),
        "product_rating": choice([4.5, 4.5, 3, None]),
        "product_reviews": choice([0, 5, -1, None]),
        "product_expiry_date": choice(["1/1/2024", "", None]),
        "sale_date": choice(dates),
        "sale_quantity": choice([1, 1, 2, 0, -1, None]),
        "sale_total_price": choice([10, 10, 10, 12.5, 12.51, -10, 0, None]),
    }
    phone, city = [("1|2", "3"), ("1", "2|3"), ("4", None)][supplier % 3]
    fields |= {"supplier_phone": phone, "supplier_city": city}
    if rng.random() < 0.06:
        invalid_values = {
            "seller_email": None,
            "sale_date": "2/30/2024",
            "product_rating": 100,
        }
        fields.update([choice(list(invalid_values.items()))])
    return fields


def generate_edge_case_csv(rng: random.Random, num_records: int) -> str:
    header = rng.sample(RECORD_FIELDS, len(RECORD_FIELDS)) + ["coupon", "id"]
    header.remove(rng.choice(["pet_category", "customer_age"]))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(header)
    for _ in range(num_records):
        fields = generate_edge_case_sale(rng)
        if fields["id"] is not None:
            fields["id"] = rng.choice(["{}", "{}.0", "00{}"]).format(fields["id"])
        values = map(fields.get, header)
        cells = [rng.choice(["", "NA"]) if value is None else value for value in values]
        writer.writerows(rng.choice([[cells]] * 8 + [[cells, cells], [[], cells[:30]]]))
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().rstrip(
        rng.choice(["", "\r\n"])
    )
