"""Maintain incremental aggregate tables, counting each event once even if it is redelivered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from tillstar.operators.groups import anti_join_keys, first_per_key, union_all
from tillstar.sources.warehouse import Transaction


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate sales by event id, keeping the record with the lowest offset."""
    return first_per_key(sales, ["_event_id"], "msg_offset")


def append_new_events(
    transaction: Transaction, table_name: str, events: DataFrame
) -> DataFrame:
    """Append the events that are not yet in ``table_name`` and return them.

    ``events`` should come from ``deduplicate_sales`` and be materialized, since it is read twice.
    """
    transaction.create(table_name, events.schema.toDDL())
    existing = transaction.look_up(table_name, events.select("_event_id"))
    return transaction.append(table_name, anti_join_keys(events, existing))


def add_to_totals(
    transaction: Transaction,
    table_name: str,
    increments: DataFrame,
    key_columns: Sequence[str],
) -> None:
    """Add ``increments`` to the table's running totals, upserting only the affected rows.

    ``increments`` must have the same columns as the table.
    """
    existing = transaction.read(table_name, increments.select(*key_columns))
    totals = (
        zeroifnull(F.sum(column)).cast(dtype).alias(column)
        for column, dtype in existing.dtypes
        if column not in key_columns
    )
    updated_totals = (
        union_all([existing, increments.withColumn("is_touched", lit(True))])
        .groupBy(*key_columns)
        .agg(*totals, F.max("is_touched").alias("is_touched"))
        .where("is_touched")
    )
    transaction.upsert(table_name, updated_totals.drop("is_touched"), key_columns)
