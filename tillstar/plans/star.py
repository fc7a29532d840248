"""Star schema initialization and sales merge steps shared by batch and streaming loads.

The merge steps run in an open ``Warehouse`` or ``Database`` transaction; the caller commits.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, isnotnull, isnull, when, zeroifnull

from tillstar.operators import merge
from tillstar.operators.groups import first_per_key, union_all
from tillstar.operators.records import IDENTITY_FIELDS, judged_messages, with_keys
from tillstar.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    FACT_SALES,
    FOREIGN_KEYS,
    STAR_TABLES,
    TOPIC_SCHEMA,
    StarTable,
)
from tillstar.session import run_concurrently
from tillstar.sources.database import DatabaseTransaction
from tillstar.sources.declarations import DECLARATIONS
from tillstar.sources.tables import Tables
from tillstar.sources.targets import Target, TargetTransaction
from tillstar.sources.workspace import (
    COMPRESSED_TEXT_WRITE_OPTIONS,
    materialize,
    materialize_with_metrics,
)

QUARANTINE_TABLE = "rejected_messages"
QUARANTINE_SCHEMA = f"{TOPIC_SCHEMA}, reason string"

# Lineage for partitioned topics: the partition and offset of each fact and rejected message.
ORIGINS_TABLE = "message_origins"
ORIGINS_SCHEMA = (
    "msg_offset bigint, topic_partition int, partition_offset bigint, "
    "event_id string, reason string"
)

# Maps the id and email of each merged customer to the email of the surviving customer.
MERGED_CUSTOMERS = "merged_customers"
MERGED_SCHEMA = "customer_id bigint, customer_email string, survivor_email string"

# State key for the per-table high-water marks, which no id or foreign key exceeds.
LAST_IDS = "last_ids"

# Below this row count, a task spends more time on code generation than on processing rows.
_MIN_TASK_ROWS = 10_000
# Batches are always scanned in full, so column statistics would only slow the write.
_NO_STATISTICS_OPTIONS = {
    f"parquet.{kind}.statistics.enabled": False for kind in ("column", "size")
}
_TOPIC_POSITION_COLUMNS = ["topic_partition", "partition_offset"]
_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class Batch:
    """Validated records, materialized because a merge reads them once per star table."""

    records: DataFrame
    accepted: int
    rejected: int
    first_offset: int
    last_offset: int

    @classmethod
    def of(cls, records: DataFrame) -> "Batch":
        """Materialize records with ``msg_offset`` and ``reason``, collecting metrics on write."""
        materialized, metrics = materialize_with_metrics(
            records,
            COMPRESSED_TEXT_WRITE_OPTIONS | _NO_STATISTICS_OPTIONS,
            accepted=F.count("*") - F.count("reason"),
            rejected=F.count("reason"),
            first_offset=zeroifnull(F.min("msg_offset")),
            last_offset=zeroifnull(F.max("msg_offset")),
        )
        num_partitions = (
            1 + (metrics["accepted"] + metrics["rejected"]) // _MIN_TASK_ROWS
        )
        return cls(materialized.coalesce(num_partitions), **metrics)

    @classmethod
    def of_messages(
        cls, messages: DataFrame, tables: Sequence[StarTable] = STAR_TABLES
    ) -> "Batch":
        """Decode, validate and key messages for ``tables``. Only rejects keep their payload."""
        fields = list(
            dict.fromkeys(field for table in tables for field in table.message_fields)
        )
        keyed = with_keys(judged_messages(messages, [*fields, *IDENTITY_FIELDS]))
        key_cols = ["store_key", "supplier_key", "article"]
        position_cols = [
            column for column in _TOPIC_POSITION_COLUMNS if column in messages.columns
        ]
        return cls.of(
            keyed.select(*quarantine_columns(), *position_cols, *key_cols, *fields)
        )

    @property
    def sales(self) -> DataFrame:
        return self.records.where(isnull("reason"))

    @property
    def rejects(self) -> DataFrame:
        return self.records.where(isnotnull("reason"))

    def sales_before(self, offset: int) -> "Batch":
        earlier_sales = self.sales.where(col("msg_offset") < offset)
        return replace(
            self, records=earlier_sales, accepted=earlier_sales.count(), rejected=0
        )


class MergeResult(NamedTuple):
    """A merged batch and the rows written to each table."""

    batch: Batch
    written: dict[StarTable, DataFrame]


def quarantine_columns() -> list[Column | str]:
    """Return the quarantine table's columns, with a null payload for accepted messages."""
    payload = when(isnotnull("reason"), col("payload")).alias("payload")
    return ["msg_offset", "published_at", payload, "reason"]


def set_up_star(
    target: Target,
    source: Tables | None = None,
    tables: Sequence[StarTable] = STAR_TABLES,
    copy: bool = True,
) -> None:
    """Create the tables missing from ``target``, seeding them from ``source`` if provided.

    Existing tables keep their rows, so this is idempotent. If ``copy`` is false, plain Parquet
    tables are linked in place, and only changes from later loads are written to the target.
    """
    transaction = target.begin()
    missing_tables = [table for table in tables if table.name not in transaction]
    if not missing_tables and QUARANTINE_TABLE in transaction:
        return
    transaction.create(QUARANTINE_TABLE, QUARANTINE_SCHEMA, unique=["msg_offset"])
    for table in missing_tables:
        transaction.create(table.name, table.schema, unique=[table.id, table.key])

    def import_table(table: StarTable) -> None:
        path = source.plain_path(table.name)
        if copy or path is None:
            transaction.append(table.name, source.read(table.name))
        else:
            transaction.link(table.name, path)

    if source is not None:
        run_concurrently(
            target.spark, *(partial(import_table, table) for table in missing_tables)
        )
        transaction.state.pop(LAST_IDS, None)
        if DIM_CUSTOMER in missing_tables and MERGED_CUSTOMERS in source:
            transaction.create(MERGED_CUSTOMERS, MERGED_SCHEMA)
            transaction.append(MERGED_CUSTOMERS, source.read(MERGED_CUSTOMERS))
    elif len(missing_tables) == len(STAR_TABLES):
        transaction.state[LAST_IDS] = {table.name: 0 for table in STAR_TABLES}
        # Only declare constraints on a new star, as imported tables may have dangling foreign keys.
        if isinstance(transaction, DatabaseTransaction):
            transaction.declare(DECLARATIONS)
    transaction.commit()


def merge_messages(
    transaction: TargetTransaction,
    messages: DataFrame,
    tables: Sequence[StarTable] = STAR_TABLES,
) -> MergeResult:
    """Merge the accepted messages into ``tables`` and quarantine the rejected ones."""
    spark = transaction.spark
    batch, _ = run_concurrently(
        spark,
        lambda: Batch.of_messages(messages, tables),
        lambda: get_last_ids(transaction),
    )
    written, _ = run_concurrently(
        spark,
        lambda: merge_sales(transaction, batch, tables),
        lambda: quarantine_messages(transaction, batch),
    )
    if set(_TOPIC_POSITION_COLUMNS) <= set(messages.columns):
        _record_origins(transaction, batch, written.get(FACT_SALES))
    return MergeResult(batch, written)


def quarantine_messages(transaction: TargetTransaction, batch: Batch) -> None:
    """Store rejected messages unchanged, upserting on offset to deduplicate redeliveries."""
    if batch.rejected:
        transaction.upsert(
            QUARANTINE_TABLE, batch.rejects.select(quarantine_columns()), ["msg_offset"]
        )


def merge_sales(
    transaction: TargetTransaction,
    batch: Batch,
    tables: Sequence[StarTable] = STAR_TABLES,
    is_latest: dict[StarTable, Column] | None = None,
) -> dict[StarTable, DataFrame]:
    """Upsert the dimensions, supplier before product, then insert the new facts.

    Returns the rows written to each table. For batches with sales older than the stored data,
    ``is_latest`` maps each dimension to a predicate selecting the sales allowed to write to it.
    """
    if not batch.accepted:
        return {}
    sales, id_count = merge.assign_arrival_numbers(
        batch.sales, batch.accepted, batch.first_offset, batch.last_offset
    )
    if DIM_CUSTOMER in tables:
        sales = with_surviving_customers(transaction, sales)
    id_allocations = reserve_ids(transaction, tables, id_count)
    look_up = partial(transaction.look_up, key_count=batch.accepted)
    written, members = {}, {}

    def extract_updates(df: DataFrame, table: StarTable) -> DataFrame:
        if table is DIM_PRODUCT:
            return merge.extract_product_updates(df, members[DIM_SUPPLIER])
        return merge.extract_member_updates(df, table)

    def upsert_dimension(table: StarTable) -> None:
        incoming = extract_updates(sales, table)
        existing = look_up(
            table.name, incoming.select(table.key), table.id, "created_at"
        )
        updates = (
            extract_updates(sales.where(is_latest[table]), table)
            if is_latest
            else incoming
        )
        upsert_rows = merge.build_upsert_rows(
            updates, table, existing, id_allocations[table]
        )
        members[table] = written[table] = transaction.upsert(
            table.name, upsert_rows, key=[table.id], constant=[table.key, "created_at"]
        )
        if is_latest:
            rows_by_key = union_all([written[table], existing]).groupBy(table.key)
            members[table] = materialize(
                rows_by_key.agg(F.min(table.id).alias(table.id))
            )
        if table is DIM_SUPPLIER and DIM_PRODUCT in tables:
            upsert_dimension(DIM_PRODUCT)

    root_dims = [table for table in tables if table not in (DIM_PRODUCT, FACT_SALES)]
    run_concurrently(
        transaction.spark, *(partial(upsert_dimension, table) for table in root_dims)
    )
    if FACT_SALES in tables:
        event_ids = sales.select(FACT_SALES.key_field).toDF(FACT_SALES.key)
        existing = look_up(FACT_SALES.name, event_ids)
        new_facts = merge.build_new_facts(
            sales, members, existing, id_allocations[FACT_SALES]
        )
        written[FACT_SALES] = transaction.append(FACT_SALES.name, new_facts)
    return written


def with_surviving_customers(
    star: Tables | TargetTransaction, sales: DataFrame
) -> DataFrame:
    """Replace each merged customer's email in ``sales`` with the surviving customer's email."""
    if MERGED_CUSTOMERS not in star:
        return sales
    email_mapping = materialize(
        star.read(MERGED_CUSTOMERS).drop("customer_id").distinct()
    )
    email = ifnull("survivor_email", "customer_email")
    mapped = sales.join(email_mapping, "customer_email", "left").withColumn(
        "customer_email", email
    )
    return mapped.drop("survivor_email")


def reserve_ids(
    transaction: TargetTransaction, tables: Sequence[StarTable], count: int
) -> dict[StarTable, merge.IdAllocation]:
    """Reserve the next ``count`` surrogate ids per table for rows this transaction may insert."""
    last_ids = get_last_ids(transaction)
    now = datetime.now(timezone.utc)
    if max(last_ids[table.name] for table in tables) + count > _MAX_ID:
        hint = f"if the offsets have wide gaps, set {merge.NUMBERING_SETTING} to rank"
        raise OverflowError(f"there are no {count} more ids; {hint}")
    if isinstance(transaction, DatabaseTransaction):
        for table in tables:
            last_ids[table.name] = transaction.take_ids(
                table.name, table.id, last_ids[table.name], count
            )
    transaction.state[LAST_IDS] = last_ids | {
        table.name: last_ids[table.name] + count for table in tables
    }
    return {table: merge.IdAllocation(last_ids[table.name], now) for table in tables}


def get_last_ids(transaction: TargetTransaction) -> dict[str, int]:
    """Return the ``LAST_IDS`` state, computing it on the first load of an imported star."""
    if LAST_IDS not in transaction.state:
        existing_tables = [table for table in STAR_TABLES if table.name in transaction]
        transaction.state[LAST_IDS] = highest_ids(transaction, existing_tables)
    return transaction.state[LAST_IDS]


def highest_ids(
    star: Tables | TargetTransaction, tables: Sequence[StarTable]
) -> dict[str, int]:
    """Return each table's maximum id across its own rows and the foreign keys that reference it.

    Including foreign keys stops a new member from reusing a missing member's id and its facts.
    """
    id_columns = [(table, table.id, table) for table in STAR_TABLES] + list(
        FOREIGN_KEYS
    )

    def read_ids(table: StarTable) -> DataFrame:
        parents = {
            column: parent.name
            for child, column, parent in id_columns
            if child is table
        }
        return star.read(table.name).select(*parents).toDF(*parents.values())

    merged_customers = [star.read(MERGED_CUSTOMERS)] if MERGED_CUSTOMERS in star else []
    merged_ids = (
        df.select(DIM_CUSTOMER.id).toDF(DIM_CUSTOMER.name) for df in merged_customers
    )
    ids = union_all([*map(read_ids, tables), *merged_ids])
    max_ids = dict(zip(ids.columns, ids.agg(*map(F.max, ids.columns)).first()))
    return {table.name: max(max_ids.get(table.name) or 0, 0) for table in STAR_TABLES}


def _record_origins(
    transaction: TargetTransaction, batch: Batch, facts: DataFrame | None
) -> None:
    event_id = col(FACT_SALES.key_field).alias(FACT_SALES.key)
    positions = batch.records.select(
        "msg_offset", *_TOPIC_POSITION_COLUMNS, event_id, "reason"
    )
    origins = positions.where(isnotnull("reason"))
    if facts is not None:
        deduped = first_per_key(
            positions.where(isnull("reason")), [FACT_SALES.key], "msg_offset"
        )
        origins = origins.unionByName(deduped.join(facts, FACT_SALES.key, "left_semi"))
    transaction.create(ORIGINS_TABLE, ORIGINS_SCHEMA, unique=["msg_offset"])
    transaction.upsert(ORIGINS_TABLE, origins, ["msg_offset"])
