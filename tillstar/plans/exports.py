"""Export the star schema as a denormalized table, replayable messages or a change feed."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    equal_null,
    ifnull,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    to_json,
    when,
)

from tillstar.functions.measures import month_label
from tillstar.functions.typed import format_date, to_utc
from tillstar.operators.groups import union_all, with_group_aggregates
from tillstar.operators.records import VALIDATED_FIELDS, judged_messages
from tillstar.operators.star_joins import (
    StarSource,
    sales_with,
    join_wide_dimensions,
    join_dimensions,
)
from tillstar.plans.star import QUARANTINE_SCHEMA, merge_messages, set_up_star
from tillstar.schema import (
    DATE_FIELDS,
    FACT_SALES,
    MESSAGE_FIELDS,
    TOPIC_SCHEMA,
    StarTable,
)
from tillstar.sources.tables import STORED_TOPIC, Tables
from tillstar.sources.warehouse import get_output_warehouse, save_table
from tillstar.sources.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

FLAT_SALES = "flat_sales"
UNLOADABLE_FACTS = "unloadable_facts"

_MESSAGE_COLUMNS = "msg_offset", "published_at", "payload"
_FLAT_FACT_COLUMNS = (
    "fact_id event_id sale_date sale_month sale_quantity sale_total_price".split()
)
_FLAT_ATTRIBUTES = """
    customer_email customer_age customer_country customer_pet_type seller_email seller_country
    store_name store_city store_country supplier_name supplier_country
    product_name product_category product_brand product_price
""".split()


def export_flat_sales(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the facts with their dimension attributes to ``flat_sales``, partitioned by month.

    A later run overwrites the export atomically.
    """
    denormalized_df = (
        sales_with(Tables(spark, tables_dir), "sale_date", *_FLAT_ATTRIBUTES)
        .withColumn("sale_month", month_label("sale_date"))
        .select(*_FLAT_FACT_COLUMNS, *_FLAT_ATTRIBUTES)
    )
    return save_table(denormalized_df, FLAT_SALES, output, partition_by="sale_month")


def export_star_messages(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Serialize every fact as a sale message, to seed another warehouse after the topic expires.

    Messages carry the current dimension attributes, the fact id as offset, and the load time (or
    the current time if null). Loadable messages are written to ``topic_messages``, so
    ``stream_star_load`` can run on ``output``. The rest, such as facts with no customer or a
    duplicate event, go to ``unloadable_facts``. Returns both, the latter with a ``reason``.
    """
    star = Tables(spark, tables_dir)
    transaction = get_output_warehouse(spark, output).begin()
    transaction.create(STORED_TOPIC, TOPIC_SCHEMA)
    transaction.create(UNLOADABLE_FACTS, QUARANTINE_SCHEMA)
    with temporary_tables(spark):
        facts_df = star.read(FACT_SALES.name).join(
            _find_duplicate_facts(star), FACT_SALES.id, "left"
        )
        sales_df = join_wide_dimensions(facts_df, star, *MESSAGE_FIELDS)
        validated_df = judged_messages(
            _serialize_as_messages(sales_df, MESSAGE_FIELDS, "repeat")
        )
        messages_df = validated_df.select(
            *_MESSAGE_COLUMNS, ifnull("reason", "repeat").alias("reason")
        )
        target_table = nvl2("reason", lit(UNLOADABLE_FACTS), lit(STORED_TOPIC))
        transaction.replace_each(
            [STORED_TOPIC, UNLOADABLE_FACTS], messages_df, target_table
        )
    loadable_df = transaction.read(STORED_TOPIC)
    unloadable_df = transaction.read(UNLOADABLE_FACTS)
    transaction.state[UNLOADABLE_FACTS] = dict(
        unloadable_df.groupBy("reason").count().collect()
    )
    log.info(
        "facts that cannot be loaded again: %s", transaction.state[UNLOADABLE_FACTS]
    )
    transaction.commit()
    return union_all([loadable_df, unloadable_df])


def star_change_feed(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load the pending messages and return a change feed of the inserted and updated rows.

    ``changed_columns`` is a comma-separated list of an updated row's changed columns. The feed is
    built from the rows that the load wrote, so it reads no existing facts. Without ``output`` the
    load is discarded, making this a dry run.
    """
    source = Tables(spark, tables_dir)
    target = get_output_warehouse(spark, output)
    set_up_star(target, source, copy=False)
    transaction = target.begin()
    previous_snapshot = target.snapshot(transaction.version)
    with temporary_tables(spark):
        _, written_dfs = merge_messages(transaction, source.messages())
    transaction.commit()
    facts_df = written_dfs.pop(
        FACT_SALES, previous_snapshot.read(FACT_SALES.name).limit(0)
    )
    inserted_df = _format_change_feed(FACT_SALES, facts_df, lit(None).cast("string"))
    return union_all(
        [
            inserted_df,
            *(
                _detect_member_changes(*entry, previous_snapshot)
                for entry in written_dfs.items()
            ),
        ]
    )


def _serialize_as_messages(
    sales_df: DataFrame, fields: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Serialize ``fields`` of denormalized facts as messages, passing ``extra_cols`` through."""
    dates = {field: format_date(field) for field in DATE_FIELDS}
    payload = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return (
        sales_df.withColumnsRenamed(FACT_SALES.sources)
        .withColumns(dates)
        .select(
            "fact_id",
            ifnull("created_at", to_utc(current_timestamp())),
            payload,
            *extra_cols,
        )
        .toDF(*_MESSAGE_COLUMNS, *extra_cols)
    )


def _find_duplicate_facts(star: StarSource) -> DataFrame:
    """Return the ids of loadable facts that duplicate an earlier loadable fact's event.

    ``repeat`` holds the rejection reason. Only facts that share an event are validated here, so
    duplicates are known before the export is written.
    """
    facts_df = star.read(FACT_SALES.name)
    event_key = FACT_SALES.key
    duplicate_keys_df = materialize(
        facts_df.groupBy(event_key).count().where(col("count") > 1).select(event_key)
    )
    candidates_df = join_dimensions(
        facts_df.join(duplicate_keys_df, event_key, "left_semi"),
        star,
        *VALIDATED_FIELDS,
    )
    validated_df = judged_messages(
        _serialize_as_messages(candidates_df, VALIDATED_FIELDS)
    )
    accepted_df = validated_df.where(isnull("reason")).select("_event_id", "msg_offset")
    return materialize(
        with_group_aggregates(
            accepted_df, "_event_id", F.min("msg_offset").alias("first")
        )
        .where(col("msg_offset") > col("first"))
        .select(
            col("msg_offset").alias(FACT_SALES.id),
            lit("repeated_event").alias("repeat"),
        )
    )


def _detect_member_changes(
    table: StarTable, upserted_df: DataFrame, previous_snapshot: StarSource
) -> DataFrame:
    attributes = struct(*table.attributes)
    existing_df = previous_snapshot.read(table.name).join(
        upserted_df, table.id, "left_semi"
    )
    joined_df = upserted_df.join(
        existing_df.select(table.id, attributes.alias("old")), table.id, "left"
    )
    changed_names = (
        when(~equal_null(f"old.{name}", name), name) for name in table.attributes
    )
    changed_columns = when(isnotnull("old"), concat_ws(",", *changed_names))
    return _format_change_feed(
        table, joined_df.where(~equal_null("old", attributes)), changed_columns
    )


def _format_change_feed(
    table: StarTable, df: DataFrame, changed_columns: Column
) -> DataFrame:
    return df.select(
        lit(table.name).alias("table_name"),
        col(table.id).alias("row_id"),
        col(table.key).cast("string").alias("natural_key"),
        nvl2(changed_columns, lit("updated"), lit("inserted")).alias("change"),
        changed_columns.alias("changed_columns"),
    )
