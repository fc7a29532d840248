"""Sequential pure-Python reference implementation of the load rules, used to verify the Spark jobs."""

import hashlib
import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from tillstar.schema import (
    ARTICLE_IDENTITY,
    DATE_FIELDS,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_FOREIGN_KEYS,
    FACT_SALES,
    MESSAGE_FIELDS,
    NUMBER_TYPES,
    STAR_TABLES,
    STORE_IDENTITY,
    SUPPLIER_IDENTITY,
)

_NUMERIC_RANGES = {
    "int": (Decimal(1), -(2**31), 2**31 - 1),
    "bigint": (Decimal(1), -(2**63), 2**63 - 1),
    "decimal(12,2)": (
        Decimal("0.01"),
        Decimal("-9999999999.99"),
        Decimal("9999999999.99"),
    ),
    "decimal(4,2)": (Decimal("0.01"), Decimal("-99.99"), Decimal("99.99")),
}


def decoded(payload: str | None) -> dict | None:
    """Return the message fields as strings, or ``None`` if the payload is not a single JSON object."""
    try:
        parsed = json.loads(payload, parse_float=str, parse_int=str, parse_constant=int)
    except (TypeError, ValueError):
        return None
    if not isinstance(parsed, dict):
        return None
    values = {field: parsed.get(field) for field in MESSAGE_FIELDS}
    return {
        f: v if v is None or isinstance(v, str) else json.dumps(v)
        for f, v in values.items()
    }


def parse_number(text: str, data_type: str) -> int | Decimal | None:
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    step, min_value, max_value = _NUMERIC_RANGES[data_type]
    value = Decimal(text).quantize(step, ROUND_HALF_UP, Context(prec=40, traps=[]))
    if value.is_nan() or not min_value <= value <= max_value:
        return None
    return int(value) if step == 1 else value


def parse_date(text: str) -> date | None:
    match = re.fullmatch(r"(\d\d?)/([ \d]?\d)/(\d{4})", text, re.ASCII)
    try:
        return match and date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def validate_payload(payload: str | None) -> tuple[str | None, dict | None]:
    """Return ``(None, typed_fields)`` for a valid payload, otherwise ``(rejection_reason, None)``."""
    fields = decoded(payload)
    if fields is None:
        return "bad_json", None
    keys = [fields[name] for name in ("_event_id", "customer_email", "seller_email")]
    if None in keys or not fields["sale_date"]:
        return "missing_key", None
    dates = {name: parse_date(fields[name]) for name in DATE_FIELDS if fields[name]}
    if None in dates.values():
        return "bad_date", None
    numbers = {
        n: parse_number(fields[n], t)
        for n, t in NUMBER_TYPES.items()
        if fields[n] is not None
    }
    if None in numbers.values():
        return "bad_number", None
    return None, fields | dict.fromkeys(DATE_FIELDS) | dates | numbers


def digest(row: dict, columns) -> str:
    key_parts = [
        "" if row[column] is None else f"{row[column]}".strip() for column in columns
    ]
    return hashlib.md5("|".join(key_parts).encode()).hexdigest()


class OneByOneStar:
    """In-memory star schema: seven dicts of rows by natural key. New ids increment above all stored ids."""

    def __init__(self, stored: dict[str, list[dict]] | None = None):
        self.tables = {
            table.name: {
                row[table.key]: dict(row) for row in (stored or {}).get(table.name, [])
            }
            for table in STAR_TABLES
        }
        self.rejected: dict[int, str] = {}
        self._last_id = 10**12 if stored else 0

    def load(self, messages: list[dict]) -> "OneByOneStar":
        for message in sorted(messages, key=lambda msg: msg["msg_offset"]):
            reason, sale = validate_payload(message["payload"])
            if reason:
                self.rejected[message["msg_offset"]] = reason
            else:
                self._apply(sale)
        return self

    def _apply(self, sale: dict) -> None:
        self._last_id += 1
        sale["store_key"] = digest(sale, STORE_IDENTITY)
        sale["supplier_key"] = digest(sale, SUPPLIER_IDENTITY)
        for _, column, table in FACT_FOREIGN_KEYS:
            if table == DIM_PRODUCT:
                sale["product_key"] = digest(sale, [*ARTICLE_IDENTITY, "supplier_id"])
            row = self._row(table, sale)
            row.update(self._attributes(table, sale))
            sale[column] = row[table.id]
        if sale["_event_id"] not in self.tables[FACT_SALES.name]:
            self._row(FACT_SALES, sale).update(self._attributes(FACT_SALES, sale))

    def _row(self, table, sale: dict) -> dict:
        natural_key = sale[table.key_field]
        new_row = {table.id: self._last_id, table.key: natural_key, "created_at": None}
        return self.tables[table.name].setdefault(natural_key, new_row)

    @staticmethod
    def _attributes(table, sale: dict) -> dict:
        if table != DIM_DATE:
            return {name: sale[table.sources[name]] for name in table.attributes}
        day, month, year, weekday = map(int, f"{sale['sale_date']:%d %m %Y %u}".split())
        return dict(zip(table.attributes, (day, month, year, -(-month // 3), weekday)))


def assert_same_star(
    actual, expected: OneByOneStar, stored: dict | None = None, tables=STAR_TABLES
):
    """Assert that the loaded tables match the reference model, allowing new surrogate ids to differ.

    New ids must exceed the stored ids and follow the model's ordering, so rows are paired in id order.
    """
    id_mapping = {}
    for table in tables:
        actual_rows = sorted(
            actual.read(table.name).toArrow().to_pylist(), key=lambda row: row[table.id]
        )
        expected_rows = sorted(
            expected.tables[table.name].values(), key=lambda row: row[table.id]
        )
        assert (
            len({row[table.id] for row in actual_rows})
            == len(actual_rows)
            == len(expected_rows)
        ), table.name
        id_mapping[table] = {
            row[table.id]: expected_row[table.id]
            for row, expected_row in zip(actual_rows, expected_rows)
        }
        stored_ids = {row[table.id] for row in (stored or {}).get(table.name, [])}
        for row, expected_row in zip(actual_rows, expected_rows):
            assert list(row) == table.columns
            if row[table.id] not in stored_ids:
                assert row["created_at"] is not None
                row |= {table.id: expected_row[table.id], "created_at": None}
                if table == DIM_PRODUCT:
                    key_columns = (
                        "product_name category brand color size material supplier_id"
                    )
                    assert row["product_key"] == digest(row, key_columns.split())
                    row["product_key"] = expected_row["product_key"]
            for _, column, parent in FACT_FOREIGN_KEYS:
                if column in table.attributes:
                    row[column] = id_mapping[parent].get(row[column], row[column])
            assert row == dict.fromkeys(table.columns) | expected_row
