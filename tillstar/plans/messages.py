"""Individual load stages, for previewing how the topic's messages will affect the star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from tillstar.functions.text import product_hash
from tillstar.operators.groups import anti_join_keys, first_per_key
from tillstar.operators.ordered import range_sort, number_rows, sum_before
from tillstar.operators.records import (
    accepted_sales,
    decode,
    judged_messages,
    keyed_sales,
)
from tillstar.operators.star_joins import get_surrogate_ids, with_member_ids
from tillstar.plans.star import (
    QUARANTINE_TABLE,
    QUARANTINE_SCHEMA,
    Batch,
    quarantine_messages,
    quarantine_columns,
    with_surviving_customers,
)
from tillstar.schema import (
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIMENSIONS,
    FACT_FOREIGN_KEYS,
    FACT_SALES,
    MESSAGE_FIELDS,
    STAR_TABLES,
    StarTable,
)
from tillstar.sources.tables import Tables, read_messages
from tillstar.sources.warehouse import get_output_warehouse, save_table
from tillstar.sources.workspace import materialize

STAGED_FACTS = "staged_facts"


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every message into the 49 string fields that the loader reads."""
    return decode(read_messages(spark, tables_dir)).select(
        "msg_offset", "decoded", *MESSAGE_FIELDS
    )


def validate_messages(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Return the validation result for each message and quarantine the invalid ones.

    Rejected messages are written unchanged to ``rejected_messages``, with the rejection reason.
    """
    batch = Batch.of(
        judged_messages(read_messages(spark, tables_dir)).select(quarantine_columns())
    )
    transaction = get_output_warehouse(spark, output).begin()
    transaction.create(QUARANTINE_TABLE, QUARANTINE_SCHEMA)
    quarantine_messages(transaction, batch)
    transaction.commit()
    return batch.records.select(
        "msg_offset", isnull("reason").alias("accepted"), "reason"
    )


def typed_sale_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the numeric and date fields of accepted messages to the star schema's column types."""
    return accepted_sales(read_messages(spark, tables_dir)).select(
        "msg_offset",
        col("_event_id").alias("event_id"),
        col("id").alias("source_row_id"),
        "customer_age",
        "product_price",
        "product_quantity",
        "product_weight",
        "product_rating",
        "product_reviews",
        "product_release_date",
        "product_expiry_date",
        "sale_date",
        "sale_quantity",
        "sale_total_price",
    )


def dimension_hash_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the store, supplier and product hash keys for each accepted message.

    ``product_key`` hashes the supplier's surrogate id and is null if the supplier is not loaded
    yet. ``product_ref`` hashes the supplier's natural key instead, so it is always populated.
    """
    tables = Tables(spark, tables_dir)
    supplier_ids = {DIM_SUPPLIER: get_surrogate_ids(tables, DIM_SUPPLIER)}
    sales = with_member_ids(keyed_sales(tables.messages()), supplier_ids)
    return sales.select(
        "msg_offset", "store_key", "supplier_key", "product_key", "product_ref"
    )


def lookup_dimension_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up existing surrogate ids for each accepted message, as a read-only dry run of a load.

    If a table has duplicate natural keys, the lowest id is returned.
    """
    star = Tables(spark, tables_dir)
    dimensions = {table: star.read(table.name) for table in DIMENSIONS}
    events = star.read(FACT_SALES.name).select(
        col("event_id").alias("_event_id"), "fact_id"
    )
    id_columns = [key.column for key in FACT_FOREIGN_KEYS]
    return (
        with_member_ids(
            with_surviving_customers(star, keyed_sales(star.messages())), dimensions
        )
        .join(events.hint("merge"), "_event_id", "left")
        .groupBy("msg_offset")
        .agg(*(F.min(column).alias(column) for column in (*id_columns, "fact_id")))
        .withColumn(
            "missing_members", sum(isnull(column).cast("int") for column in id_columns)
        )
    )


def stage_new_facts(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write new, deduplicated sales to ``staged_facts``, with the message count per event."""
    tables = Tables(spark, tables_dir)
    sales = accepted_sales(tables.messages(), ["_source_file"]).select(
        col("_event_id").alias("event_id"),
        "msg_offset",
        col("_source_file").alias("source_file"),
        col("id").alias("source_row_id"),
        "sale_date",
        "sale_quantity",
        "sale_total_price",
    )
    deduplicated = first_per_key(
        sales, ["event_id"], "msg_offset", count("*").alias("copies")
    )
    new_facts = anti_join_keys(
        deduplicated, tables.read(FACT_SALES.name).select("event_id")
    )
    return save_table(new_facts, STAGED_FACTS, output)


def assign_serial_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign ids to dimension members and events as database sequences would in a row-by-row load.

    In such a load, every accepted message consumes a value from each table's sequence, even if it
    inserts no row. ``serial_id`` is that value; ``dense_id`` renumbers each table without gaps.
    """
    keys = [_natural_key_reference(table).alias(table.name) for table in STAR_TABLES]
    sales = materialize(
        keyed_sales(read_messages(spark, tables_dir)).select("msg_offset", *keys)
    )
    numbered = number_rows(range_sort(sales, "msg_offset"), "serial_id")
    first_occurrences = (
        numbered.unpivot(
            ["serial_id", "msg_offset"], sales.columns[1:], "table_name", "mention"
        )
        .groupBy("table_name", "mention.natural_key", "mention.supplier_key")
        .agg(
            F.min("serial_id").alias("serial_id"),
            F.min("msg_offset").alias("first_offset"),
        )
    )
    members = range_sort(first_occurrences, "table_name", "serial_id")
    suppliers = members.where(col("table_name") == DIM_SUPPLIER.name).select(
        col("natural_key").alias("supplier_key"), col("serial_id").alias("supplier_id")
    )
    ranked = sum_before(members, ["table_name"], "earlier", lit(1))
    is_product = col("table_name") == DIM_PRODUCT.name
    products = (
        ranked.where(is_product)
        .join(suppliers, "supplier_key")
        .withColumn("natural_key", product_hash("natural_key", "supplier_id"))
    )
    dense_id = (col("earlier") + 1).alias("dense_id")
    columns = ["table_name", "natural_key", "serial_id", "first_offset", dense_id]
    return ranked.where(~is_product).select(columns).union(products.select(columns))


def _natural_key_reference(table: StarTable) -> Column:
    """Build the natural key struct that links a sale to a row of ``table``.

    Products also carry the supplier key, since their hash needs a supplier id assigned later.
    """
    if table is DIM_PRODUCT:
        key = col("article")
        supplier_key = col("supplier_key")
    else:
        key = col(table.key_field).cast("string")
        supplier_key = lit(None).cast("string")
    return struct(key.alias("natural_key"), supplier_key.alias("supplier_key"))
