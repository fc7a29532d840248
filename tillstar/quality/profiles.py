"""Data profiling for source files, messages and facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    arrays_zip,
    call_function,
    col,
    concat,
    count,
    hll_sketch_estimate,
    inline,
    isnotnull,
    length,
    lit,
    map_keys,
    map_values,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.functions import json_text
from tillstar.functions.measures import distinct_sketch, fact_count, sum_columns
from tillstar.operators.records import decode, keyed_sales
from tillstar.operators.value_counts import (
    compute_column_statistics,
    max_frequency_statistic,
    null_count_statistic,
)
from tillstar.schema import (
    DIM_DATE,
    DIM_PRODUCT,
    FACT_FOREIGN_KEYS,
    FACT_SALES,
    MESSAGE_FIELDS,
    RECORD_FIELDS,
    STAR_TABLES,
)
from tillstar.sources.file_archive import restore_sales_folder
from tillstar.sources.tables import FILE_ARCHIVE, Tables, read_messages

# Halfway between 1% of the facts, which must be reported, and 0.5%, which must not.
HOT_KEY_THRESHOLD = 0.0075
# Tracking this many ids keeps the sketch error below 0.1% of the row count.
_TRACKED_IDS = 3000
# Cap the number of scan tasks on large tables, since a single task merges all their sketches.
_SKETCHING_TASKS = 10_000


def csv_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each field of the archived CSV files: nulls, cardinality, lengths and top value."""
    records = restore_sales_folder(spark, tables_dir).records().select(*RECORD_FIELDS)
    frequency_sort_key = when(isnotnull("value"), struct(-col("copies"), "value"))
    profile = compute_column_statistics(
        {FILE_ARCHIVE: records},
        F.sum("copies").alias("records"),
        null_count_statistic().alias("nulls"),
        count("value").alias("distinct_values"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
        F.min(frequency_sort_key)["value"].alias("top_value"),
        max_frequency_statistic().alias("top_count"),
    )
    return profile.drop("table_name").withColumnRenamed("column_name", "field")


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the messages' top-level keys by JSON type, including unknown keys and missing fields.

    Messages are grouped by schema first, so only distinct schemas are exploded into keys.
    """
    known_fields = lit(list(MESSAGE_FIELDS))
    # Prepend each known field as "absent" by default; a key's last occurrence determines its type.
    key_types = arrays_zip(
        concat(known_fields, "names").alias("key_name"),
        concat(array_repeat(lit("absent"), size(known_fields)), "types").alias(
            "json_type"
        ),
    )
    stats_cols = ["messages", "first_offset", "last_offset"]
    return (
        _count_message_schemas(read_messages(spark, tables_dir))
        .select(*stats_cols, posexplode(key_types).alias("place", "mention"))
        .groupBy(*stats_cols, "mention.key_name")
        .agg(max_by("mention.json_type", "place").alias("json_type"))
        .groupBy("key_name", "json_type")
        .agg(
            array_contains(known_fields, col("key_name")).alias("known"),
            *sum_columns("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
    )


def approx_dimension_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate in one pass each table's row count after loading the topic into an empty star."""
    keys = {table: table.key_field for table in STAR_TABLES} | {
        DIM_PRODUCT: "product_ref"
    }
    # Hash the keys first because the HLL sketch ignores the empty string, which is a valid key.
    estimates = (
        hll_sketch_estimate(distinct_sketch(xxhash64(key))).alias(table.name)
        for table, key in keys.items()
    )
    return (
        keyed_sales(read_messages(spark, tables_dir))
        .coalesce(_SKETCHING_TASKS)
        .agg(count("*").alias("messages"), *estimates)
        .unpivot("messages", None, "table_name", "approx_rows")
        .select("table_name", "messages", "approx_rows")
    )


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find foreign key values in about 1% or more of the facts, using one sketch per column.

    Only fixed-size frequent-item sketches are shuffled, not the ids themselves.
    """
    top_k_args = lit(int(2 / HOT_KEY_THRESHOLD)), lit(_TRACKED_IDS)
    sketches = (
        call_function("approx_top_k", col(fk.column), *top_k_args).alias(fk.column)
        for fk in FACT_FOREIGN_KEYS
        if fk.parent is not DIM_DATE
    )
    return (
        Tables(spark, tables_dir)
        .read(FACT_SALES.name)
        .coalesce(_SKETCHING_TASKS)
        .agg(fact_count(), *sketches)
        .unpivot("facts", None, "column_name", "frequent")
        .select(
            "facts",
            "column_name",
            inline("frequent").alias("member_id", "approx_facts"),
        )
        .where(
            isnotnull("member_id")
            & (col("approx_facts") >= col("facts") * HOT_KEY_THRESHOLD)
        )
        .drop("facts")
    )


def _count_message_schemas(messages: DataFrame) -> DataFrame:
    """Count messages per distinct schema: the list of key ``names`` and their JSON ``types``."""
    return (
        decode(messages, fields=[])
        .where("decoded")
        .select(
            "msg_offset", json_text.parse_tagged_members("payload").alias("members")
        )
        .groupBy(
            map_keys("members").alias("marked_names"),
            transform(map_values("members"), json_text.json_type).alias("types"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .withColumn("names", transform("marked_names", json_text.unmarked))
    )
