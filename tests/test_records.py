"""Test message decoding, type casting and key generation. Malformed payloads are intentional."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tests import one_by_one
from tests.comparing import collect_rows
from tests.made_up import create_messages_df, sale, make_topic_rows
from tillstar.functions import text, typed
from tillstar.functions.csv_text import event_id
from tillstar.operators.records import decode, judged_messages
from tillstar.schema import NUMBER_TYPES


def evaluate(spark, expression: Column, values: list) -> list:
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [row[0] for row in df.select(expression).collect()]


def decode_all(spark, payloads: list, fields=("id", "store_name")) -> list[tuple]:
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    return collect_rows(decode(df, fields).select("decoded", *fields))


def test_decode_requires_exactly_one_valid_json_object(spark):
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
        '{"id": 1},{"id": 2}]}',
        '{"id": 1}],"x":[{}',
        '{"id": 1}}',
        '{"id": 1,}',
        "{'id': 1}",
        '{"id": NaN}',
        '{"id": 01.50}',
        '{"id": 1.50.5}',
        "{1.50: 1}",
        '{"unknown": "\\q", "id": 1}',
        '{"store_name": "raw\ttab"}',
        '\ufeff{"id": 1}',
    ]
    assert decode_all(spark, payloads) == [(False, None, None)] * len(payloads)


def test_decode_preserves_value_formatting(spark):
    numbers = [
        *"12345.0 1.50 -0 -0.0 0.0001 10000000.5 2.67499999999999999".split(),
        "9" * 30,
    ]
    numbers += ["9007199254740993e0", "1E+2", "1.5e-7"]
    expected = {f'{{"id":{number}}}': (True, number, None) for number in numbers} | {
        ' \n{"id": true}\r\n': (True, "true", None),
        "{}": (True, None, None),
        '{"id": 1, "id": null, "ID": 3}': (True, None, None),
        '{"id": "", "store_name": "NA"}': (True, "", "NA"),
        '{"store_name": ": 1.50, \\" 2.0]", "id": 3.10}': (
            True,
            "3.10",
            ': 1.50, " 2.0]',
        ),
        '{"store_name": " caf\\u00e9\\\\", "malformed": {"id": 1.10}}': (
            True,
            None,
            " café\\",
        ),
    }
    assert decode_all(spark, list(expected)) == list(expected.values())


def test_decode_preserves_formatting_of_short_decimals(spark):
    rng = random.Random(1)
    numbers = [
        f"{rng.choice(['', '-'])}{rng.randrange(10 ** rng.randint(1, 10))}."
        + "".join(rng.choices("0001234567899", k=rng.randint(1, 6)))
        for _ in range(20_000)
    ]
    actual = decode_all(spark, [f'{{"id": {number}}}' for number in numbers], ["id"])
    assert [number for _, number in actual] == numbers


def test_decode_matches_python_on_fuzzed_payloads(spark):
    rng = random.Random(2)
    valid_payload = (
        '{"id": -10.50, "x": [0, {"y": null}], "store_name": "a \\"1.0\\", b"}'
    )
    payloads = []
    for _ in range(5000):
        chars = list(valid_payload)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice([*'{}[]",:\\-.0 1', ""])
        payloads.append("".join(chars))
    expected = [
        (True, fields["id"], fields["store_name"]) if fields else (False, None, None)
        for fields in map(one_by_one.decoded, payloads)
    ]
    assert decode_all(spark, payloads) == expected


def test_decode_does_not_truncate_long_strings(spark):
    name = '\\"1.50", ' * 100_000
    payload = json.dumps({"store_name": name})[:-1] + ', "id": 1.50}'
    assert decode_all(spark, [payload]) == [(True, "1.50", name)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("type_", sorted(set(NUMBER_TYPES.values())))
def test_numbers_convert_as_exact_decimals(spark, configure, type_, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    values = """
        34 34.0 34.5 -34.5 2.675 -2.675 +.5 5. . - 1e2 1E-2 .5e+1 1e e1 0e99 1e99 1e-99 0.000e400
        1e-999999999 1e999999999 99.994 99.995 2147483647.4 2147483647.5 -2147483648.4 1_0 0x10 1d
        9223372036854775807 9223372036854775807.5 -9223372036854775808 9999999999.995 NaN Infinity
        0.49999999999999999999999999999999999999999999 0000000000000000000000000000000000000000007
        1,5 $5 5kg forty ٣ 1e0000000000000000001 --1
    """.split() + ["", " ", " 34 ", "\t34", "34\n", "3 4"]
    expected = [one_by_one.parse_number(value, type_) for value in values]
    actual = evaluate(spark, typed.to_number(col("value"), type_), values)
    assert dict(zip(values, actual)) == dict(zip(values, expected))


def test_to_number_rounds_half_away_from_zero(spark):
    int_col, decimal_col = (
        typed.to_number(col("value"), type_) for type_ in ("int", "decimal(12,2)")
    )
    assert evaluate(spark, int_col, ["34.5", "-34.5"]) == [35, -35]
    assert evaluate(spark, decimal_col, ["2.675"]) == [Decimal("2.68")]


def test_to_date_accepts_only_valid_month_first_dates(spark):
    valid = {
        "1/5/2021": date(2021, 1, 5),
        "01/05/2021": date(2021, 1, 5),
        "1/ 5/2021": date(2021, 1, 5),
        "2/29/2020": date(2020, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
        "12/31/9999": date(9999, 12, 31),
    }
    invalid = ["2/29/2021", "2/29/1500", "13/1/2021", "0/1/2021", "1/0/2021"]
    invalid += ["1/5/21", "001/5/2021", "1/5/12021", "1/5/0000"]
    invalid += ["1/5/2021 ", " 1/5/2021", "1/5/2021\n", "1/ 15/2021"]
    invalid += ["2021-01-05", "１/5/2021", "", None]
    actual = evaluate(spark, typed.to_date(col("value")), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_reports_first_matching_rejection_reason(spark):
    cases = [
        (sale(), None),
        (
            sale(
                customer_email="",
                _event_id="",
                product_expiry_date="",
                sale_quantity=-3,
            ),
            None,
        ),
        (sale(seller_email=None, product_release_date="x"), "missing_key"),
        (sale(sale_date=""), "missing_key"),
        (sale(product_release_date="x", customer_age="forty"), "bad_date"),
        (sale(product_reviews=""), "bad_number"),
        (sale(product_rating=99.995), "bad_number"),
        (sale(sale_quantity=[1]), "bad_number"),
        (sale(id=True), "bad_number"),
        ([sale()], "bad_json"),
    ]
    df = spark.createDataFrame(
        [(json.dumps(message),) for message, _ in cases], "payload string"
    )
    assert [row.reason for row in judged_messages(df).collect()] == [
        reason for _, reason in cases
    ]


def test_strips_only_unicode_whitespace(spark):
    chars = [chr(code) for code in range(0x3100)] + ["\ufeff", "\U0001f43e"]
    values = [
        template.format(char)
        for char in chars
        for template in ("{}a", "a{}", "{}", "a{}b")
    ]
    assert evaluate(spark, text.stripped("value"), [None, *values]) == [
        "",
        *map(str.strip, values),
    ]


def test_hash_key_concatenates_stripped_columns(spark):
    key = text.hash_key(["value", lit("b")])
    assert set(evaluate(spark, key, ["a", "\u00a0a\x1c"])) == {
        "d0726241020676b14aa6298ce6a18b21"
    }
    assert len(set(evaluate(spark, key, [None, "", " "]))) == 1
    assert (
        len(set(evaluate(spark, key, ["a", "A", "a\u200b", "\u00e9", "e\u0301"]))) == 5
    )


def test_normalize_contact_lowercases_only_ascii(spark):
    actual = evaluate(
        spark, text.normalize_contact("value"), [" ÉVA@Home\t", "\u3000", None]
    )
    assert actual == ["Éva@home", None, None]


def test_event_id_normalizes_integer_ids(spark):
    cases = {"007": "7", "7.0": "7", "000": "0", "0.0": "0", "100": "100", None: "None"}
    cases |= {raw_id: raw_id for raw_id in ("7.00", "-07", " 7", "7\n", "x")}
    actual = evaluate(spark, event_id(lit("f"), "value"), list(cases))
    assert actual == [f"f:{normalized_id}" for normalized_id in cases.values()]


def test_payload_cannot_escape_json_wrapper(spark):
    # Simulate an injection: a valid object, a guessed end sentinel, and trailing text.
    payload = json.dumps(sale()) + ',{"_tillstar_frame_end":""}]} junk'
    assert (
        judged_messages(create_messages_df(spark, make_topic_rows([payload])))
        .first()
        .reason
        == "bad_json"
    )
