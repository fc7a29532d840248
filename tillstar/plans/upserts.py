"""Jobs that upsert pending messages into one dimension and report the outcome for each member.

Each job commits the full merged dimension to its output. Reruns on the same output are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ifnull, isnull, zeroifnull

from tillstar.operators import merge
from tillstar.operators.records import accepted_sales, keyed_sales
from tillstar.operators.star_joins import join_dimensions
from tillstar.plans.star import (
    Batch,
    get_last_ids,
    reserve_ids,
    set_up_star,
    with_surviving_customers,
)
from tillstar.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    MESSAGE_FIELDS,
    StarTable,
)
from tillstar.session import run_concurrently
from tillstar.sources.tables import STORED_TOPIC, Tables
from tillstar.sources.warehouse import Transaction, get_output_warehouse


def upsert_dim_customer(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert customers from the messages by exact email, using last-write-wins semantics."""
    return _upsert_dimension(Tables(spark, tables_dir), output, DIM_CUSTOMER)


def upsert_dim_seller(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert sellers from the messages by exact email, using last-write-wins semantics."""
    return _upsert_dimension(Tables(spark, tables_dir), output, DIM_SELLER)


def upsert_dim_store(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert stores from the messages by hash key, keeping the latest raw values."""
    return _upsert_dimension(Tables(spark, tables_dir), output, DIM_STORE)


def upsert_dim_supplier(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert suppliers from the messages by hash key, keeping the latest raw values."""
    return _upsert_dimension(Tables(spark, tables_dir), output, DIM_SUPPLIER)


def upsert_dim_date(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the messages' sale dates and their calendar attributes into the date dimension."""
    return _upsert_dimension(Tables(spark, tables_dir), output, DIM_DATE)


def upsert_dim_product(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert suppliers and then products, since the product hash key includes the supplier id.

    ``origin`` is the id of an existing product, or the offset of the first message for a new one.
    """
    source = Tables(spark, tables_dir)
    tables = [DIM_SUPPLIER, DIM_PRODUCT]
    transaction = _begin_transaction(source, output, tables)
    batch, _ = run_concurrently(
        spark,
        lambda: Batch.of_messages(source.messages(), tables),
        lambda: get_last_ids(transaction),
    )
    sales, id_count = merge.assign_arrival_numbers(
        batch.sales, batch.accepted, batch.first_offset, batch.last_offset
    )
    supplier_updates = merge.extract_member_updates(sales, DIM_SUPPLIER)
    suppliers = _rewrite_dimension(
        transaction, DIM_SUPPLIER, supplier_updates, id_count
    )
    products = _rewrite_dimension(
        transaction,
        DIM_PRODUCT,
        merge.extract_product_updates(sales, suppliers),
        id_count,
    )
    transaction.commit()
    return join_dimensions(products, transaction, "supplier_key").select(
        isnull("stored_id").alias("is_new"),
        ifnull("stored_id", "first_offset").alias("origin"),
        (col("outcome") == "updated").alias("changed"),
        DIM_PRODUCT.id,
        *DIM_PRODUCT.sources,
        "supplier_key",
        "created_at",
    )


def _upsert_dimension(
    source: Tables, output: str | None, table: StarTable
) -> DataFrame:
    """Upsert one dimension. The decoded messages are read once, so they are not materialized."""
    transaction = _begin_transaction(source, output, [table])
    topic_stats = source.read(STORED_TOPIC).agg(
        count("*"), zeroifnull(F.min("msg_offset")), zeroifnull(F.max("msg_offset"))
    )
    stats, _ = run_concurrently(
        source.spark, topic_stats.first, lambda: get_last_ids(transaction)
    )
    parse_sales = accepted_sales if table.key_field in MESSAGE_FIELDS else keyed_sales
    valid_sales = parse_sales(source.messages(), table.message_fields)
    if table is DIM_CUSTOMER:
        valid_sales = with_surviving_customers(transaction, valid_sales)
    sales, id_count = merge.assign_arrival_numbers(valid_sales, *stats)
    merged = _rewrite_dimension(
        transaction, table, merge.extract_member_updates(sales, table), id_count
    )
    transaction.commit()
    key_cols = [table.key, table.id, "stored_id"]
    return merged.select(*key_cols, "outcome", *table.attributes, "created_at")


def _begin_transaction(
    source: Tables, output: str | None, tables: list[StarTable]
) -> Transaction:
    target = get_output_warehouse(source.spark, output)
    set_up_star(target, source, tables, copy=False)
    return target.begin()


def _rewrite_dimension(
    transaction: Transaction, table: StarTable, updates: DataFrame, id_count: int
) -> DataFrame:
    """Overwrite a dimension with its ``merge_dimension`` result, keeping outcomes in the files."""
    id_allocation = reserve_ids(transaction, [table], id_count)[table]
    merged = merge.merge_dimension(
        updates, table, transaction.read(table.name), id_allocation
    )
    return transaction.replace(table.name, merged)
