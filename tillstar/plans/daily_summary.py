"""An incrementally maintained summary of sales per day and store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lit

from tillstar.functions.measures import MONEY_TYPE
from tillstar.operators.groups import anti_join_keys, union_all
from tillstar.operators.records import keyed_sales
from tillstar.operators.star_joins import join_dimensions
from tillstar.plans.running_totals import (
    add_to_totals,
    append_new_events,
    deduplicate_sales,
)
from tillstar.schema import FACT_SALES
from tillstar.session import run_concurrently
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import Transaction, get_output_warehouse
from tillstar.sources.workspace import materialize, temporary_tables

DAILY_SUMMARY = "daily_store_summary"
# Events counted from a message; ``replaced`` marks those since superseded by a loaded fact.
SUMMARIZED_SALES = "daily_store_summary_sales"

# State key for the high watermarks: the highest fact id and message offset read so far.
_WATERMARK_KEY = "daily_store_summary_read"
_KEY = ["sale_date", "store_key"]
_SCHEMA = (
    "sale_date date, store_key string, facts bigint, new_facts bigint, units bigint, "
    f"revenue {MONEY_TYPE}"
)


def refresh_daily_summary(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh ``daily_store_summary`` with the pending messages, including late-arriving sales.

    Each run reads only new facts and messages, and rewrites only the affected days and stores. A
    message counts toward ``new_facts`` until its event is loaded; then the fact supersedes it. The
    summary therefore always matches a full rebuild, as long as the fact table is append-only.
    """
    star = Tables(spark, tables_dir)
    transaction = get_output_warehouse(spark, output).begin()
    transaction.create(DAILY_SUMMARY, _SCHEMA)
    watermarks = transaction.state.setdefault(_WATERMARK_KEY, {})
    facts_df, messages_df = run_concurrently(
        spark,
        lambda: _read_incremental(
            star.read(FACT_SALES.name), FACT_SALES.id, watermarks
        ),
        lambda: _read_incremental(star.messages(), "msg_offset", watermarks),
    )
    with temporary_tables(spark):
        deltas = [
            _build_summary_deltas(
                join_dimensions(facts_df, star, *_KEY, how="inner"),
                sign=1,
                is_new=False,
            )
        ]
        if SUMMARIZED_SALES in transaction:
            deltas.append(
                _build_summary_deltas(
                    _mark_superseded_messages(facts_df, transaction),
                    sign=-1,
                    is_new=True,
                )
            )
        pending_df = append_new_events(
            transaction, SUMMARIZED_SALES, _get_unloaded_sales(messages_df, star)
        )
        deltas.append(_build_summary_deltas(pending_df, sign=1, is_new=True))
        add_to_totals(transaction, DAILY_SUMMARY, union_all(deltas), _KEY)
    transaction.commit()
    return transaction.read(DAILY_SUMMARY).where(col("facts") > 0)


def _read_incremental(df: DataFrame, watermark_col: str, watermarks: dict) -> DataFrame:
    """Return the rows above the saved high watermark and advance it in ``watermarks``."""
    watermark = watermarks.get(watermark_col)
    new_df = df if watermark is None else df.where(col(watermark_col) > watermark)
    [watermarks[watermark_col]] = new_df.agg(
        ifnull(F.max(watermark_col), lit(watermark))
    ).first()
    return new_df


def _get_unloaded_sales(messages_df: DataFrame, star: Tables) -> DataFrame:
    """Return the first valid sale of each event that is not yet in the fact table."""
    columns = "_event_id", "msg_offset", *_KEY, "sale_quantity", "sale_total_price"
    events_df = materialize(
        deduplicate_sales(keyed_sales(messages_df).select(*columns))
    )
    existing_df = star.read(FACT_SALES.name).select(col("event_id").alias("_event_id"))
    loaded_df = existing_df.join(events_df, "_event_id", "left_semi")
    return anti_join_keys(events_df, loaded_df).withColumn("replaced", lit(False))


def _mark_superseded_messages(
    facts_df: DataFrame, transaction: Transaction
) -> DataFrame:
    """Mark and return the summarized messages newly superseded by ``facts_df``."""
    events_df = facts_df.select(col("event_id").alias("_event_id"))
    summarized_df = transaction.read(SUMMARIZED_SALES, events_df).where(
        ~col("replaced")
    )
    superseded_df = summarized_df.join(events_df, "_event_id", "left_semi").withColumn(
        "replaced", lit(True)
    )
    return transaction.upsert(SUMMARIZED_SALES, superseded_df, ["_event_id"])


def _build_summary_deltas(sales_df: DataFrame, sign: int, is_new: bool) -> DataFrame:
    """Return each sale's delta to the summary; a ``sign`` of -1 retracts the sale."""
    return sales_df.select(
        *_KEY,
        lit(sign).alias("facts"),
        lit(sign * is_new).alias("new_facts"),
        (col("sale_quantity").cast("bigint") * sign).alias("units"),
        (col("sale_total_price") * sign).alias("revenue"),
    )
