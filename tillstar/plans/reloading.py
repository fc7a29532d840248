"""Reprocess quarantined messages after normalizing their date and number formats."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    ifnull,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_replace,
    size,
    trim,
    when,
)

from tillstar.functions.text import product_hash
from tillstar.operators.groups import union_all
from tillstar.operators.records import (
    decode,
    validate_records,
    judged_messages,
    keyed_sales,
    with_keys,
)
from tillstar.operators.star_joins import (
    get_surrogate_ids,
    with_member_ids,
    join_dimensions,
)
from tillstar.plans.star import (
    QUARANTINE_TABLE,
    Batch,
    merge_messages,
    merge_sales,
    set_up_star,
    quarantine_columns,
    with_surviving_customers,
)
from tillstar.schema import (
    DATE_FIELDS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIMENSIONS,
    FACT_SALES,
    NUMBER_TYPES,
    StarTable,
)
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import Snapshot, Warehouse, get_output_warehouse
from tillstar.sources.workspace import materialize, temporary_tables

RELOADED = "reloaded_messages"

# State key for the high watermark: the highest offset this job has loaded.
_WATERMARK_KEY = "reload_loaded_up_to"
_MEMBER_KEY_FIELDS = {
    table: "product_ref" if table is DIM_PRODUCT else table.key_field
    for table in DIMENSIONS
}


def reload_rejected_messages(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load pending messages, then normalize the rejected ones and load those that become valid.

    Returns each rejected message's old and new rejection reason and its ``outcome``. ``latest_for``
    counts the dimension members whose attributes it set, as no later message references them.
    """
    source = Tables(spark, tables_dir)
    target = get_output_warehouse(spark, output)
    set_up_star(target, source, copy=False)
    with temporary_tables(spark):
        previously_loaded, sales = _load_new_messages(source.messages(), target)
        reload_quarantine(previously_loaded, target, sales)
    return _build_report(target.snapshot())


def normalize_formats(records: DataFrame) -> DataFrame:
    """Normalize ISO or padded dates, dollar signs and decimal commas in decoded records.

    Empty numeric fields become null.
    """

    def normalize_date(field: str) -> Column:
        return regexp_replace(
            trim(field), r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$2/$3/$1"
        )

    def normalize_number(field: str) -> Column:
        stripped = regexp_replace(nullif(field, lit("")), r"\A\$", "")
        return regexp_replace(stripped, r",(?=[0-9]{1,2}\z)", ".")

    dates = {field: normalize_date(field) for field in DATE_FIELDS}
    return records.withColumns(
        dates | {field: normalize_number(field) for field in NUMBER_TYPES}
    )


def reload_quarantine(
    loaded: DataFrame, target: Warehouse, *decoded_sales: DataFrame
) -> None:
    """Merge quarantined messages that are valid after ``normalize_formats``, in one commit.

    Messages keep their original offsets, so they never overwrite values from a later message in
    ``loaded``. Existing facts are never updated. Messages that are still invalid stay in quarantine
    with their new rejection reason. Each attempt is recorded in ``reloaded_messages``.

    Loaded messages already decoded by ``keyed_sales`` can be passed as ``decoded_sales`` instead.
    """
    transaction = target.begin()
    with temporary_tables(target.spark):
        quarantined = transaction.read(QUARANTINE_TABLE).drop("reason")
        original = judged_messages(quarantined).select(*quarantined.columns, "reason")
        normalized = normalize_formats(
            decode(original.withColumnRenamed("reason", "old_reason"))
        )
        batch = Batch.of(
            with_surviving_customers(
                transaction, with_keys(validate_records(normalized))
            )
        )

        accepted = [batch.sales]
        for sales in (keyed_sales(loaded), *decoded_sales):
            accepted.append(with_surviving_customers(transaction, sales))
        if RELOADED in transaction:
            accepted.append(transaction.read(RELOADED).where(isnull("reason")))
        latest = _find_latest_references(
            batch.sales, union_all(map(_unpivot_member_references, accepted))
        )
        records = materialize(batch.records.join(latest, "msg_offset", "left"))
        is_latest = {
            table: array_contains("latest_for", table.name) for table in DIMENSIONS
        }
        written = merge_sales(
            transaction, replace(batch, records=records), is_latest=is_latest
        )

        new_facts = written.get(FACT_SALES, transaction.read(FACT_SALES.name).limit(0))
        inserted = (
            batch.sales.join(
                new_facts.select(col("event_id").alias("_event_id")), "_event_id"
            )
            .groupBy("_event_id")
            .agg(F.min("msg_offset").alias("msg_offset"), lit(True).alias("inserted"))
            .drop("_event_id")
        )
        status_columns = "msg_offset", "old_reason", "reason", "inserted", "latest_for"
        attempts = records.join(inserted, "msg_offset", "left").select(
            *status_columns,
            "_event_id",
            "sale_total_price",
            "article",
            *_MEMBER_KEY_FIELDS.values(),
        )
        transaction.upsert(RELOADED, attempts, ["msg_offset"])
        transaction.replace(
            QUARANTINE_TABLE, batch.rejects.select(quarantine_columns())
        )
    transaction.commit()


def _load_new_messages(
    messages: DataFrame, target: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Load the messages above the high watermark.

    Returns the previously loaded messages and the keyed sales from this run. Loading a message
    twice would quarantine it again or overwrite values written by a repaired message.
    """
    transaction = target.begin()
    watermark = transaction.state.get(_WATERMARK_KEY)
    is_new = lit(True) if watermark is None else col("msg_offset") > watermark
    batch, _ = merge_messages(transaction, messages.where(is_new))
    if batch.accepted or batch.rejected:
        transaction.state[_WATERMARK_KEY] = batch.last_offset
        transaction.commit()
    sales = batch.sales.withColumn(
        "product_ref", product_hash("article", "supplier_key")
    )
    return messages.where(~is_new), sales


def _unpivot_member_references(sales: DataFrame) -> DataFrame:
    def get_key(table: StarTable) -> Column:
        return col(_MEMBER_KEY_FIELDS[table]).cast("string").alias(table.name)

    return sales.unpivot(
        "msg_offset", list(map(get_key, DIMENSIONS)), "dimension", "member"
    )


def _find_latest_references(sales: DataFrame, references: DataFrame) -> DataFrame:
    """For each offset in ``sales``, list the dimensions where it is a member's latest reference."""
    return (
        references.groupBy("dimension", "member")
        .agg(F.max("msg_offset").alias("msg_offset"))
        .join(sales, "msg_offset", "left_semi")
        .groupBy("msg_offset")
        .agg(collect_list("dimension").alias("latest_for"))
    )


def _build_report(star: Snapshot) -> DataFrame:
    attempts = star.read(RELOADED).withColumnRenamed("reason", "new_reason")
    status_columns = "msg_offset", "old_reason", "new_reason"
    ids = {
        table: get_surrogate_ids(star, table)
        for table in (DIM_CUSTOMER, DIM_SUPPLIER, DIM_PRODUCT)
    }
    accepted = with_member_ids(attempts.where(isnull("new_reason")), ids)
    loaded = join_dimensions(accepted, star, "customer_age", "product_price").select(
        *status_columns,
        when(col("inserted"), "inserted").otherwise("repeated").alias("outcome"),
        col("_event_id").alias("event_id"),
        "sale_date",
        "sale_total_price",
        "customer_age",
        "product_price",
        size(ifnull("latest_for", array())).alias("latest_for"),
    )
    rejected = attempts.where(isnotnull("new_reason"))
    return union_all(
        [loaded, rejected.select(*status_columns, lit("rejected").alias("outcome"))]
    )
