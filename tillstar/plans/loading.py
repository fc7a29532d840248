"""Batch jobs for the star schema: initialization, incremental load and CSV backfill."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, ifnull, lit, posexplode

from tillstar.operators.groups import union_all
from tillstar.operators.records import validate_csv_records, with_keys
from tillstar.operators.star_joins import get_loaded_sales
from tillstar.plans.star import Batch, merge_messages, merge_sales, set_up_star
from tillstar.quality.counts import facts_per_file, table_counts
from tillstar.schema import FACT_SALES, FOREIGN_KEYS, STAR_TABLES, StarTable
from tillstar.session import run_concurrently
from tillstar.sources.csv_folder import CsvFiles
from tillstar.sources.file_archive import restore_sales_folder
from tillstar.sources.tables import Tables
from tillstar.sources.targets import Target, TargetTransaction
from tillstar.sources.warehouse import get_output_warehouse
from tillstar.sources.workspace import temporary_tables

log = logging.getLogger(__name__)

REJECTED_RECORDS = "rejected_records"
ROWS_LOADED = "rows_loaded"
# State key for the table row counts after the last backfill.
TABLE_COUNTS = "table_counts"

_REJECTED_SCHEMA = "row_no bigint, source_file string, reason string, record string"


def init_star_schema(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Create the seven star schema tables if missing and copy any existing rows into them.

    Runs the setup twice to verify that it is idempotent. Returns a data dictionary with one row
    per column, listing its type, key role and non-null count.
    """
    source = Tables(spark, tables_dir)
    target = get_output_warehouse(spark, output)
    set_up_star(target, source)
    star = target.snapshot()
    set_up_star(target, source)
    if target.snapshot().version != star.version:
        raise RuntimeError("a repeated set-up changed the star")
    return union_all(
        _describe_table(table, star.read(table.name)) for table in STAR_TABLES
    )


def incremental_star_load(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Merge pending messages into a populated star schema in one commit.

    Existing ids and facts are preserved. Returns all facts after the load, with their dimension
    attributes and an ``is_new`` flag.
    """
    source = Tables(spark, tables_dir)
    target = get_output_warehouse(spark, output)
    set_up_star(target, source, copy=False)
    load_messages(source.messages(), target)
    max_existing_id = source.read(FACT_SALES.name).agg(F.max(FACT_SALES.id)).scalar()
    is_new = ifnull(col(FACT_SALES.id) > max_existing_id, lit(True))
    sales = get_loaded_sales(target.snapshot())
    return sales.select(
        "event_id", is_new.alias("is_new"), *sales.drop("event_id").columns
    )


def backfill_star_from_csv(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a new star schema directly from the archived CSV files, bypassing the topic.

    Returns all facts with their dimension attributes. For auditing, table row counts are logged
    and saved, and per-file fact counts are written to ``rows_loaded``.
    """
    target = get_output_warehouse(spark, output)
    load_csv_files(restore_sales_folder(spark, tables_dir), target)
    star = target.begin()
    counts, _ = run_concurrently(
        spark,
        table_counts(star).first,
        lambda: star.replace(ROWS_LOADED, facts_per_file(star)),
    )
    log.info("star after the backfill: %s", counts.asDict())
    star.state[TABLE_COUNTS] = counts.asDict()
    star.commit()
    return get_loaded_sales(star).drop(FACT_SALES.id)


def load_messages(messages: DataFrame, target: Target) -> int:
    """Load a batch of messages in one commit and return the number accepted."""
    set_up_star(target)
    transaction = target.begin()
    with temporary_tables(target.spark):
        batch, _ = merge_messages(transaction, messages)
        transaction.commit()
    return batch.accepted


def load_csv_files(files: CsvFiles, target: Target) -> int:
    """Load CSV files in one commit, with the same result as publishing and then streaming them.

    Invalid records are listed in ``rejected_records`` by file, row and reason. Returns the
    number of accepted records.
    """
    set_up_star(target)
    transaction = target.begin()
    with temporary_tables(files.spark):
        batch = build_file_batch(files)
        run_concurrently(
            files.spark,
            lambda: merge_sales(transaction, batch),
            lambda: quarantine_records(transaction, batch),
        )
        transaction.commit()
    return batch.accepted


def build_file_batch(files: CsvFiles) -> Batch:
    """Build a batch of validated CSV records with derived keys, using arrival order as offset."""
    records = with_keys(validate_csv_records(files.in_arrival_order(files.records())))
    return Batch.of(records.withColumnRenamed("seq", "msg_offset").drop("product_ref"))


def quarantine_records(transaction: TargetTransaction, batch: Batch) -> None:
    """Upsert the rejects from ``build_file_batch`` into ``rejected_records`` by file and row."""
    transaction.create(REJECTED_RECORDS, _REJECTED_SCHEMA, unique=["record"])
    record_key = concat_ws(":", "source_file", "row_no").alias("record")
    rejects = batch.rejects.select("row_no", "source_file", "reason", record_key)
    transaction.upsert(REJECTED_RECORDS, rejects, ["record"])


def _describe_table(table: StarTable, df: DataFrame) -> DataFrame:
    parent_tables = {
        key.column: key.parent.name for key in FOREIGN_KEYS if key.child is table
    }
    dtypes = dict(df.dtypes)
    position = col("place")
    column_name = lit(list(dtypes))[position]
    counts = df.agg(array(*map(count, dtypes)).alias("counts"))
    return counts.select(posexplode("counts").alias("place", "non_null_rows")).select(
        lit(table.name).alias("table_name"),
        column_name.alias("column_name"),
        (position + 1).alias("column_no"),
        lit(list(dtypes.values()))[position].alias("data_type"),
        column_name.isin(table.id, table.key).alias("is_key"),
        lit(list(map(parent_tables.get, dtypes)))[position]
        .cast("string")
        .alias("parent_table"),
        "non_null_rows",
    )
