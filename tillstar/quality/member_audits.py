"""Audits of dimension members that the load silently merges, duplicates or overwrites with null."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    equal_null,
    ifnull,
    isnotnull,
    lit,
    md5,
    nullif,
    struct,
    when,
)

from tillstar.functions.measures import fact_count, sum_columns
from tillstar.functions.text import KEY_SEPARATOR, normalize_contact, natural_key_parts
from tillstar.operators.groups import first_per_key, with_group_aggregates
from tillstar.operators.records import extract_valid_members, keyed_sales
from tillstar.operators.star_joins import join_metrics
from tillstar.schema import (
    ARTICLE_IDENTITY,
    DIM_CUSTOMER,
    FACT_SALES,
    STORE_IDENTITY,
    SUPPLIER_IDENTITY,
)
from tillstar.sources.tables import Tables, read_messages
from tillstar.sources.workspace import materialize

_KEY_FIELDS = {
    "store": STORE_IDENTITY,
    "supplier": SUPPLIER_IDENTITY,
    "product": (*ARTICLE_IDENTITY, "supplier_key"),
}
# Prefix of the separator's JSON Unicode escape, for producers that escape it.
_ESCAPED_SEPARATOR = "\\u007"


def hash_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hash keys shared by different members because a field contains the separator ``|``.

    Equal concatenated keys have the same number of separators, so every colliding list of key parts
    has a separator inside a part. Only the few messages that contain one need to be decoded.
    """
    payload = col("payload")
    candidates = read_messages(spark, tables_dir).where(
        payload.contains(KEY_SEPARATOR) | payload.contains(_ESCAPED_SEPARATOR)
    )
    key_parts = [
        natural_key_parts(fields).alias(name) for name, fields in _KEY_FIELDS.items()
    ]
    variants = (
        keyed_sales(candidates)
        .select("msg_offset", *key_parts)
        .unpivot("msg_offset", None, "dimension", "pieces")
        .where(array_join("pieces", "").contains(KEY_SEPARATOR))
        .groupBy("dimension", "pieces")
        .agg(count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
        .withColumn("joined_text", array_join("pieces", KEY_SEPARATOR))
    )
    # Each window partition has one row per key variant, regardless of the key's message count.
    min_offset = F.min("first_offset").over(
        Window.partitionBy("dimension", "joined_text")
    )
    return (
        variants.withColumn("conflict_offset", nullif("first_offset", min_offset))
        .groupBy("dimension", "joined_text")
        .agg(
            md5("joined_text").alias("hash_key"),
            count("*").alias("variants"),
            *sum_columns("messages"),
            F.min("conflict_offset").alias("first_conflict_offset"),
        )
        .where(col("variants") > 1)
        .select(
            "dimension",
            "hash_key",
            "variants",
            "messages",
            "joined_text",
            "first_conflict_offset",
        )
    )


def null_overwrite_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List customer attributes that a load would leave null despite an earlier non-null value.

    ``value_offset`` is the offset of the last message with the value, or null if it comes from the
    stored row. ``erased_offset`` is the offset of the customer's next message.
    """
    tables = Tables(spark, tables_dir)
    updates = materialize(extract_valid_members(tables.messages(), DIM_CUSTOMER))
    lost_values = materialize(
        _find_lost_values(updates, tables.read(DIM_CUSTOMER.name))
    )
    overwrite_offsets = (
        updates.join(lost_values, "customer_email")
        .where(col("msg_offset") > col("value_offset"))
        .groupBy("value_offset")
        .agg(F.min("msg_offset").alias("next_offset"))
    )
    return lost_values.join(overwrite_offsets, "value_offset", "left").select(
        "customer_email",
        "attribute",
        "lost_value",
        "value_offset",
        ifnull("next_offset", "first_offset").alias("erased_offset"),
    )


def customer_email_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate customers whose emails differ only in case or surrounding whitespace."""
    star = Tables(spark, tables_dir)
    customers = star.read(DIM_CUSTOMER.name).select(
        "customer_id",
        "customer_email",
        normalize_contact("customer_email").alias("normal_email"),
    )
    fact_counts = star.read(FACT_SALES.name).groupBy("customer_id").agg(fact_count())
    grouped = with_group_aggregates(
        join_metrics(customers.dropna(), fact_counts, "customer_id"),
        "normal_email",
        F.min("customer_id").alias("keep_id"),
        count("*").alias("variants"),
        F.sum("facts").alias("group_facts"),
    )
    return grouped.where(col("variants") > 1).select(
        *customers.columns, "keep_id", "variants", "facts", "group_facts"
    )


def _find_lost_values(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the last non-null value per customer and ``attribute`` where the latest is null."""

    def build_value_struct(offset: Column, attribute: str) -> Column:
        value = col(attribute).cast("string")
        value_struct = struct(offset.alias("value_offset"), value.alias("lost_value"))
        return when(value.isNotNull(), value_struct)

    attributes = DIM_CUSTOMER.attributes
    latest_updates = updates.groupBy("customer_email").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        *(
            F.max(build_value_struct(col("msg_offset"), name)).alias(f"sent_{name}")
            for name in attributes
        ),
    )
    null_offset = lit(None).cast("bigint")
    last_values = (
        ifnull(f"sent_{name}", build_value_struct(null_offset, name)).alias(name)
        for name in attributes
    )
    id_cols = ["customer_email", "first_offset", "last_offset"]
    deduped_customers = first_per_key(existing, ["customer_email"], "customer_id")
    return (
        latest_updates.join(deduped_customers, "customer_email", "left")
        .select(*id_cols, *last_values)
        .unpivot(id_cols, None, "attribute", "known")
        .select(*id_cols, "attribute", "known.*")
        .where(isnotnull("lost_value") & ~equal_null("value_offset", "last_offset"))
    )
