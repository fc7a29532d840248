"""Audits of sales that are silently dropped by the load rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillstar.functions.measures import sum_columns
from tillstar.operators.groups import anti_join_keys, first_per_key, union_all
from tillstar.operators.records import (
    VALIDATED_FIELDS,
    decode,
    find_field_errors,
    judged_messages,
    validate_csv_records,
    keyed_sales,
)
from tillstar.schema import FACT_SALES
from tillstar.sources.file_archive import restore_redelivered_files
from tillstar.sources.tables import Tables, read_messages
from tillstar.sources.workspace import materialize

_SALE_FIELDS = (
    "customer_email",
    "product_ref",
    "sale_date",
    "sale_quantity",
    "sale_total_price",
)


def reconcile_sent_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile message counts per source file: rejected, already loaded, duplicate or inserted.

    ``facts_after`` is the file's expected fact count once the topic is loaded.
    """
    tables = Tables(spark, tables_dir)
    facts = tables.read(FACT_SALES.name)
    accepted_event_id = when(isnull("reason"), col("_event_id")).alias("event_id")
    message_counts = materialize(
        judged_messages(tables.messages(), ["_source_file"])
        .groupBy(accepted_event_id, col("_source_file").alias("source_file"))
        .agg(count("*").alias("copies"), F.min("msg_offset").alias("first_offset"))
    )
    accepted = message_counts.where(isnotnull("event_id"))
    new_events = materialize(anti_join_keys(accepted, facts.select("event_id")))
    inserted = first_per_key(new_events, ["event_id"], "first_offset")
    categories = {
        "messages": message_counts,
        "accepted": accepted,
        "unloaded": new_events,
        "inserted": inserted.withColumn("copies", lit(1)),
        "facts_before": facts.withColumn("copies", lit(1)),
    }
    category_counts = union_all(
        df.select("source_file", col("copies").alias(name))
        for name, df in categories.items()
    )
    counts = (
        category_counts.groupBy("source_file").agg(*sum_columns(*categories)).fillna(0)
    )
    return counts.select(
        "source_file",
        "messages",
        (counts.messages - counts.accepted).alias("rejected"),
        (counts.accepted - counts.unloaded).alias("already_loaded"),
        (counts.unloaded - counts.inserted).alias("repeated"),
        "inserted",
        "facts_before",
        (counts.facts_before + counts.inserted).alias("facts_after"),
    )


def rejected_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize validation errors by reason and field, so that producers know what to fix.

    A message is counted once per error. ``example`` is the most frequent invalid value.
    """
    error_counts = (
        find_field_errors(decode(read_messages(spark, tables_dir), VALIDATED_FIELDS))
        .groupBy("reason", "field", "text")
        .agg(count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
    )
    return error_counts.groupBy("reason", "field").agg(
        *sum_columns("messages"),
        count("text").alias("distinct_texts"),
        F.min(struct(-col("messages"), "text"))["text"].alias("example"),
        F.min("first_offset").alias("first_offset"),
    )


def conflicting_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List sales and corrections that a load drops because they reuse an earlier event id.

    Identical retries are excluded. ``differing`` lists the fields that differ from the event's
    first message.
    """
    sales = materialize(
        keyed_sales(read_messages(spark, tables_dir)).select(
            col("_event_id").alias("event_id"),
            "msg_offset",
            struct(*_SALE_FIELDS).alias("sale"),
        )
    )
    duplicate_events = (
        sales.groupBy("event_id")
        .agg(F.min("msg_offset").alias("winner_offset"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    candidates = sales.toDF("event_id", "winner_offset", "winner")
    first_messages = candidates.join(duplicate_events, "winner_offset", "left_semi")
    differing_fields = (
        when(~equal_null(f"sale.{field}", f"winner.{field}"), field)
        for field in _SALE_FIELDS
    )
    return (
        sales.join(materialize(first_messages), "event_id")
        .where(col("sale") != col("winner"))
        .select(
            "msg_offset",
            "event_id",
            "winner_offset",
            concat_ws(",", *differing_fields).alias("differing"),
            col("winner.sale_total_price").alias("kept_total"),
            col("sale.sale_total_price").alias("dropped_total"),
        )
    )


def redelivered_file_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare redelivered CSV files with the facts previously loaded from them.

    Lists the sales that were ``added``, ``corrected`` or ``withdrawn``. A load would pick up only
    the added ones. Files with no loaded facts are not parsed.
    """
    tables = Tables(spark, tables_dir)
    facts = tables.read(FACT_SALES.name)
    file_names, files = restore_redelivered_files(tables, facts)

    join_keys = ["source_file", "event_id"]
    measures = struct("sale_quantity", "sale_total_price")
    records = validate_csv_records(files.records())
    new = records.where(isnull("reason")).select(
        "source_file",
        col("_event_id").alias("event_id"),
        "row_no",
        measures.alias("new"),
    )
    old = facts.join(file_names, "source_file", "left_semi").select(
        *join_keys, measures.alias("old")
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "withdrawn")
        .otherwise("corrected")
    )
    return (
        old.join(first_per_key(new, join_keys, "row_no"), join_keys, "full")
        .where(~equal_null("old", "new"))
        .select(
            *join_keys,
            change_type.alias("difference"),
            col("old.sale_quantity").alias("old_quantity"),
            col("new.sale_quantity").alias("new_quantity"),
            col("old.sale_total_price").alias("old_total"),
            col("new.sale_total_price").alias("new_total"),
        )
    )
