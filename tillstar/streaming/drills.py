"""Recovery drills that use real messages to test the streaming load under restarts and replays."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, percentile_approx, zeroifnull

from tillstar.functions.measures import fact_count, total_revenue
from tillstar.functions.text import hash_key
from tillstar.operators.groups import union_all
from tillstar.operators.star_joins import StarSource, join_metrics, join_dimensions
from tillstar.plans.star import merge_messages, set_up_star
from tillstar.schema import (
    ARTICLE_IDENTITY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIMENSIONS,
    FACT_FOREIGN_KEYS,
    FACT_SALES,
    STAR_TABLES,
    StarTable,
)
from tillstar.sources.tables import Tables
from tillstar.sources.topics import FolderTopic, Source
from tillstar.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    get_output_warehouse,
)
from tillstar.sources.workspace import scratch_folder
from tillstar.streaming.ordering import commit_in_order
from tillstar.streaming.runner import Progress, fresh_progress
from tillstar.streaming.star_load import load_stream
from tillstar.streaming.stored_topic import stored_topic


class InjectedFailure(Exception):
    """A failure raised deliberately by a recovery drill."""


def stream_star_restart(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load the stored topic, recovering from a graceful stop and a mid-write crash.

    The load processes the first half of the topic and stops. It restarts once the rest has arrived,
    fails after writing only some of a batch's tables, and restarts again. Returns the fact count
    and revenue per dimension member, which must match those of an uninterrupted load.
    """
    messages_df = Tables(spark, tables_dir).messages()
    [median_offset] = messages_df.agg(percentile_approx("msg_offset", 0.5)).first()
    in_first_half = col("msg_offset") <= lit(median_offset)
    target = get_output_warehouse(spark, output)
    with scratch_folder(spark, "topic") as topic_dir, fresh_progress(spark) as progress:
        topic = FolderTopic(spark, topic_dir)
        topic.append(messages_df.where(in_first_half))
        load_stream(topic, target, progress)
        topic.append(messages_df.where(~in_first_half))
        crash_in_next_batch(topic, target, progress)
        load_stream(topic, target, progress)
    return compute_member_totals(target.snapshot())


def stream_star_replay(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored topic into the stored star schema, then replay it with a new checkpoint.

    Returns each table's row count before and after each pass, and how many rows each pass changed.
    The load must be idempotent: the replay must not add or change any rows.
    """
    source = Tables(spark, tables_dir)
    target = get_output_warehouse(spark, output)
    set_up_star(target, source, copy=False)
    snapshots = []
    # Use different batch boundaries for the replay, as a real replay would.
    for num_batches in (2, 1):
        with stored_topic(source, "replay") as (topic, progress):
            load_stream(topic, target, replace(progress, portions=num_batches))
        snapshots.append(target.snapshot())
    return union_all(
        _compare_load_passes(table, source, *snapshots) for table in STAR_TABLES
    )


def crash_in_next_batch(topic: Source, target: Warehouse, progress: Progress) -> None:
    """Resume the load and fail after writing the next batch's customer and store dimensions."""

    def write_partial_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        merge_messages(transaction, batch_df, [DIM_CUSTOMER, DIM_STORE])
        raise InjectedFailure("drill: stopping before the other tables are written")

    with suppress(InjectedFailure):
        commit_in_order(topic, target, progress, write_partial_batch)


def compute_member_totals(star: StarSource) -> DataFrame:
    """Return ``facts`` and ``revenue`` per dimension member, identified by natural key.

    Star schemas loaded from the same messages return the same rows regardless of surrogate IDs.
    """
    foreign_keys = [col(key.column).alias(key.parent.noun) for key in FACT_FOREIGN_KEYS]
    totals_df = (
        star.read(FACT_SALES.name)
        .unpivot("sale_total_price", foreign_keys, "dimension", "id")
        .groupBy("dimension", "id")
        .agg(fact_count(), total_revenue())
    )
    members_df = union_all(_get_member_names(star, table) for table in DIMENSIONS)
    return join_metrics(members_df, totals_df, "dimension", "id").drop("id")


def _get_member_names(star: StarSource, table: StarTable) -> DataFrame:
    df = star.read(table.name)
    natural_key = col(table.key).cast("string")
    if table is DIM_PRODUCT:
        df = join_dimensions(df.withColumnsRenamed(table.sources), star, "supplier_key")
        natural_key = hash_key([*ARTICLE_IDENTITY, "supplier_key"])
    return df.select(lit(table.noun), table.id, natural_key).toDF(
        "dimension", "id", "member"
    )


def _compare_load_passes(
    table: StarTable, baseline: Tables, first_pass: Snapshot, second_pass: Snapshot
) -> DataFrame:
    """Count each distinct row in the baseline and both passes, treating missing rows as changed.

    Files shared by several states are read once, and their rows count toward each of those states.
    """
    stars = {"stored": baseline, "first": first_pass, "second": second_pass}
    states = {state: star.parts(table.name) for state, star in stars.items()}
    unique_parts = {
        paths: df for parts in states.values() for paths, df in parts.items()
    }
    tagged_df = union_all(
        df.withColumns(
            {f"in_{state}": lit(paths in parts) for state, parts in states.items()}
        )
        for paths, df in unique_parts.items()
    )
    row_counts_df = tagged_df.groupBy(table.columns).agg(
        *(count_if(f"in_{state}").alias(f"in_{state}") for state in states)
    )
    return row_counts_df.agg(
        lit(table.name).alias("table_name"),
        *(zeroifnull(F.sum(f"in_{state}")).alias(f"rows_{state}") for state in states),
        count_if(col("in_stored") > col("in_first")).alias("changed_first"),
        count_if(col("in_first") > col("in_second")).alias("changed_second"),
    )
