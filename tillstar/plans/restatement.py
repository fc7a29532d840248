"""Reconcile the star schema with redelivered sales files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    min_by,
    nvl2,
    struct,
    when,
)

from tillstar.functions.measures import to_money
from tillstar.operators.star_joins import join_metrics
from tillstar.plans.loading import build_file_batch, quarantine_records
from tillstar.plans.star import Batch, get_last_ids, merge_sales, set_up_star
from tillstar.schema import FACT_SALES
from tillstar.sources.file_archive import restore_redelivered_files
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import Transaction, get_output_warehouse
from tillstar.sources.workspace import materialize

_MEASURE_COLUMNS = ["sale_quantity", "sale_total_price"]


def restate_redelivered_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Insert, update and delete facts to match the redelivered files, in one commit.

    Unlike a regular insert-only load, this also updates the quantity and total of changed sales and
    deletes sales missing from their file. A change is skipped and counted as ``held`` if the sale
    appears only in rejected records, or if a new sale's event id belongs to another fact. Returns
    the change counts per file, with fact counts and revenue before and after.
    """
    source = Tables(spark, tables_dir)
    target = get_output_warehouse(spark, output)
    set_up_star(target, source, copy=False)
    transaction = target.begin()
    facts_before = transaction.read(FACT_SALES.name)
    file_names, files = restore_redelivered_files(source, facts_before)
    batch = build_file_batch(files)
    diff = materialize(
        _diff_facts(facts_before.join(file_names, "source_file", "left_semi"), batch)
    )

    # Record the highest ids first so that the ids of deleted facts are never reused.
    get_last_ids(transaction)
    _apply_updates_and_deletes(transaction, diff)
    inserted = merge_sales(transaction, batch).get(FACT_SALES, facts_before.limit(0))
    quarantine_records(transaction, batch)
    transaction.commit()

    def aggregate_by_file(facts: DataFrame, suffix: str) -> DataFrame:
        grouped = facts.join(file_names, "source_file", "left_semi").groupBy(
            "source_file"
        )
        revenue = to_money(F.sum("sale_total_price")).alias(f"revenue_{suffix}")
        return grouped.agg(count("*").alias(f"facts_{suffix}"), revenue)

    action_counts = (
        count_if(col("action") == action).alias(action)
        for action in ("corrected", "deleted")
    )
    report = file_names
    for metrics in (
        inserted.groupBy("source_file").agg(count("*").alias("inserted")),
        diff.groupBy("source_file").agg(
            *action_counts, count("*").alias("differences")
        ),
        aggregate_by_file(facts_before, "before"),
        aggregate_by_file(transaction.read(FACT_SALES.name), "after"),
    ):
        report = join_metrics(report, metrics, "source_file")
    applied_columns = ["inserted", "corrected", "deleted"]
    held_count = (col("differences") - sum(map(col, applied_columns))).alias("held")
    total_columns = "facts_before", "facts_after", "revenue_before", "revenue_after"
    return report.select("source_file", *applied_columns, held_count, *total_columns)


def _diff_facts(facts: DataFrame, batch: Batch) -> DataFrame:
    """Return one row per difference, with ``action`` set only for updates and deletes."""
    valid_offset = when(isnull("reason"), col("msg_offset"))
    incoming = batch.records.groupBy(
        "source_file", col("_event_id").alias("event_id")
    ).agg(
        min_by(struct(*_MEASURE_COLUMNS), valid_offset).alias("new"),
        count("*").alias("records"),
    )
    existing = facts.select(
        "source_file", "event_id", "fact_id", struct(*_MEASURE_COLUMNS).alias("old")
    )
    action = when(isnull("records"), "deleted").when(
        isnotnull("old") & isnotnull("new"), "corrected"
    )
    return (
        existing.join(incoming, ["source_file", "event_id"], "full")
        .where(~equal_null("old", "new"))
        .select("source_file", "fact_id", "new", action.alias("action"))
    )


def _apply_updates_and_deletes(transaction: Transaction, diff: DataFrame) -> None:
    changes = materialize(diff.where(isnotnull("action")).drop("source_file"))
    if changes.isEmpty():
        return
    restated = (
        transaction.read(FACT_SALES.name)
        .join(changes, "fact_id", "left")
        .where(~col("action").eqNullSafe("deleted"))
        .withColumns(
            {name: nvl2("action", f"new.{name}", name) for name in _MEASURE_COLUMNS}
        )
    )
    transaction.replace(FACT_SALES.name, restated.select(FACT_SALES.columns))
