"""Parse JSON messages into typed sales: decode, validate and derive keys, without shuffling.

Every function supports both batch and streaming DataFrames.

Decoding and validation each use ``inline`` over a single-record array. The generator blocks
predicate pushdown; pushed below a projection, each filter would reparse the payload. It also keeps
the rules out of the whole-stage codegen method, which would grow too large for the JVM to compile.
"""

from collections.abc import Callable, Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from tillstar.functions import csv_text, json_text, typed
from tillstar.functions.text import (
    hash_key,
    concat_key,
    product_hash,
    get_whitespace_chars,
)
from tillstar.schema import (
    ARTICLE_IDENTITY,
    DATE_FIELDS,
    MESSAGE_FIELDS,
    NUMBER_TYPES,
    STORE_IDENTITY,
    SUPPLIER_IDENTITY,
    StarTable,
)

REQUIRED_FIELDS = ("_event_id", "customer_email", "seller_email", "sale_date")
TYPED_FIELDS = (*DATE_FIELDS, *NUMBER_TYPES)
VALIDATED_FIELDS = tuple(dict.fromkeys((*REQUIRED_FIELDS, *TYPED_FIELDS)))
IDENTITY_FIELDS = (*STORE_IDENTITY, *SUPPLIER_IDENTITY, *ARTICLE_IDENTITY)


def decode(messages: DataFrame, fields: Iterable[str] = MESSAGE_FIELDS) -> DataFrame:
    """Parse ``fields`` from ``payload`` into string columns and add a ``decoded`` flag.

    ``decoded`` is true when the payload is exactly one standard JSON object; otherwise every field
    is null. Numeric literals are preserved as written, and duplicate keys take the last value.
    Decoding is the expensive step of most jobs, so unrequested fields are skipped.
    """
    return messages.select("*", _decode_payload(tuple(dict.fromkeys(fields)))).drop(
        json_text.END_SENTINEL_FIELD
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Cast numbers and dates to their star schema types and add the rejection ``reason``, if any.

    The reason is the first that applies: ``bad_json``, ``missing_key``, ``bad_date`` or
    ``bad_number``.
    """
    return records_df.select(
        expr(f"* EXCEPT ({', '.join(TYPED_FIELDS)})"), _inline_validation_result()
    )


def find_field_errors(records_df: DataFrame) -> DataFrame:
    """Return one row per decoded record and invalid ``field``, with its ``reason`` and ``text``.

    Unlike ``validate_records``, which stops at the first reason, this lists every error that the
    producer would have to fix.
    """
    errors = array_compact(flatten(_apply_typed_rule(_build_error_array)))
    return records_df.where("decoded").select("*", inline(errors))


def with_keys(records_df: DataFrame) -> DataFrame:
    """Add ``store_key``, ``supplier_key``, ``article`` and ``product_ref``.

    ``article`` is a product's supplier-independent key string. ``product_ref`` hashes it with the
    supplier key to identify a product without a surrogate id.
    """
    return (
        records_df.withColumn("_white_space", get_whitespace_chars(IDENTITY_FIELDS))
        .withColumns(_keys())
        .withColumn("product_ref", product_hash("article", "supplier_key"))
        .drop("_white_space")
    )


def validate_csv_records(records_df: DataFrame) -> DataFrame:
    """Add lineage fields to CSV records, then cast and validate them like messages."""
    metadata_cols = {
        "decoded": lit(True),
        "_event_id": csv_text.event_id("source_file", "id"),
        "_source_file": col("source_file"),
    }
    return validate_records(records_df.withColumns(metadata_cols))


def judged_messages(messages: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Return all messages with their rejection ``reason``, validated fields and ``fields``."""
    return validate_records(decode(messages, (*VALIDATED_FIELDS, *fields)))


def accepted_sales(messages: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Return the rows of ``judged_messages`` that pass validation."""
    return judged_messages(messages, fields).where(isnull("reason"))


def extract_valid_members(messages: DataFrame, table: StarTable) -> DataFrame:
    """Return each valid message's ``msg_offset`` and its customer or seller dimension columns."""
    sales_df = accepted_sales(messages, table.message_fields)
    return sales_df.select("msg_offset", *table.sources.values()).toDF(
        "msg_offset", *table.sources
    )


def keyed_sales(messages: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Return ``accepted_sales`` with their identity fields and the keys from ``with_keys``."""
    return with_keys(accepted_sales(messages, (*IDENTITY_FIELDS, *fields)))


def _apply_typed_rule(rule: Callable[[Column, Column], Column]) -> Column:
    """Apply ``rule(texts, values)`` to the validated fields, returning a single-element array."""

    def cast_fields(texts: Column) -> Column:
        dates = (typed.to_date(texts[name]).alias(name) for name in DATE_FIELDS)
        numbers = (
            typed.to_number(texts[name], type_).alias(name)
            for name, type_ in NUMBER_TYPES.items()
        )
        return struct(*dates, *numbers)

    record = array(struct("decoded", *VALIDATED_FIELDS))
    return zip_with(record, transform(record, cast_fields), rule)


def _build_error_conditions(
    texts: Column, values: Column
) -> dict[str, dict[str, Column]]:
    """Map each rejection reason, in order of precedence, to its per-field error conditions."""
    missing = {name: texts[name].isNull() for name in REQUIRED_FIELDS}
    missing["sale_date"] |= texts["sale_date"] == ""
    bad_dates = {
        name: values[name].isNull() & (texts[name] != "") for name in DATE_FIELDS
    }
    bad_numbers = {
        name: values[name].isNull() & texts[name].isNotNull() for name in NUMBER_TYPES
    }
    return {"missing_key": missing, "bad_date": bad_dates, "bad_number": bad_numbers}


def _build_validation_result(texts: Column, values: Column) -> Column:
    first_reason = when(~texts["decoded"], "bad_json")
    for reason, conditions in _build_error_conditions(texts, values).items():
        first_reason = first_reason.when(reduce(or_, conditions.values()), reason)
    return values.withField("reason", first_reason)


def _build_error_array(texts: Column, values: Column) -> Column:
    errors = (
        when(condition, struct(lit(reason), lit(name), texts[name].alias("text")))
        for reason, conditions in _build_error_conditions(texts, values).items()
        for name, condition in conditions.items()
    )
    return array(*errors).cast(
        "array<struct<reason: string, field: string, text: string>>"
    )


# The expressions below take hundreds of JVM calls to build, so they are cached.


@cache
def _decode_payload(fields: tuple[str, ...]) -> Column:
    payload = (
        json_text.preserve_number_literals(col("payload")) if fields else col("payload")
    )
    return inline(json_text.parse_single_object(payload, fields))


@cache
def _inline_validation_result() -> Column:
    return inline(_apply_typed_rule(_build_validation_result))


@cache
def _keys() -> dict[str, Column]:
    whitespace = col("_white_space")
    return {
        "store_key": hash_key(STORE_IDENTITY, whitespace),
        "supplier_key": hash_key(SUPPLIER_IDENTITY, whitespace),
        "article": concat_key(ARTICLE_IDENTITY, whitespace),
    }
