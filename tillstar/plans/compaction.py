"""Compaction of the small files that frequent appends leave in the fact table."""

from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, xxhash64, zeroifnull

from tillstar.functions.measures import (
    fact_count,
    month_label,
    sum_columns,
    total_revenue,
)
from tillstar.operators.star_joins import sales_with
from tillstar.plans.star import set_up_star
from tillstar.schema import DIM_DATE, FACT_SALES
from tillstar.session import run_concurrently
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import Warehouse, get_output_warehouse

_IMPORT_APPENDS = 3


class CompactionMismatchError(RuntimeError):
    """The compacted facts differ from the existing ones; nothing was committed."""


def compact_fact_sales(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the facts into a few files per sale month and return per-partition statistics.

    If ``output`` already has a fact table, it is compacted. Otherwise the facts in ``tables_dir``
    are first imported into ``output`` in several appends, simulating streaming writes.
    """
    target = get_output_warehouse(spark, output)
    if FACT_SALES.name not in target.snapshot():
        _import_in_appends(Tables(spark, tables_dir), target)
    file_stats_df = (
        compact_facts(target)
        .groupBy(
            "sale_month", "source_file", col("_metadata.file_name").alias("data_file")
        )
        .agg(
            fact_count(),
            F.min("fact_id").alias("min_fact_id"),
            F.max("fact_id").alias("max_fact_id"),
            total_revenue(),
        )
    )
    return file_stats_df.groupBy("sale_month").agg(
        *sum_columns("facts"),
        F.min("min_fact_id").alias("min_fact_id"),
        F.max("max_fact_id").alias("max_fact_id"),
        count_distinct("source_file").alias("source_files"),
        total_revenue("revenue"),
        count_distinct("data_file").alias("data_files"),
    )


def compact_facts(star: Warehouse) -> DataFrame:
    """Rewrite the fact table partitioned by month and return the compacted rows.

    The new layout is committed only if it holds the same rows. Until then readers see the old one.
    """
    transaction = star.begin()
    existing_df = transaction.read(FACT_SALES.name)
    with_month_df = sales_with(transaction, "sale_date").select(
        *FACT_SALES.columns, month_label("sale_date").alias("sale_month")
    )
    old_fingerprint, compacted_df = run_concurrently(
        star.spark,
        lambda: _compute_fingerprint(existing_df),
        lambda: transaction.replace(
            FACT_SALES.name, with_month_df, partition_by="sale_month"
        ),
    )
    new_fingerprint = _compute_fingerprint(compacted_df)
    if new_fingerprint != old_fingerprint:
        raise CompactionMismatchError(
            f"facts were {old_fingerprint} and would become {new_fingerprint}"
        )
    transaction.commit()
    return compacted_df


def _compute_fingerprint(facts_df: DataFrame) -> Row:
    """Return a row count and order-independent checksum, with null flags as hashing skips nulls."""
    row_hash = xxhash64(*FACT_SALES.columns, *map(isnull, FACT_SALES.columns))
    return facts_df.agg(
        fact_count(), F.sum(row_hash.cast("decimal(20,0)")).alias("checksum")
    ).first()


def _import_in_appends(source: Tables, target: Warehouse) -> None:
    """Import all facts by appending consecutive id ranges."""
    set_up_star(target, source, [DIM_DATE], copy=False)
    facts_df = source.read(FACT_SALES.name)
    min_id, max_id = facts_df.agg(
        zeroifnull(F.min("fact_id")), zeroifnull(F.max("fact_id"))
    ).first()
    id_span = max_id - min_id + 1
    boundaries = [
        min_id + id_span * index // _IMPORT_APPENDS
        for index in range(_IMPORT_APPENDS + 1)
    ]
    transaction = target.begin()
    for start, end in pairwise(boundaries):
        transaction.append(
            FACT_SALES.name, facts_df.where(col("fact_id").between(start, end - 1))
        )
    transaction.commit()
