"""Key constraint checks for the star schema, since Parquet does not enforce constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    get,
    isnotnull,
    lit,
    posexplode,
)

from tillstar.operators.groups import union_all
from tillstar.operators.records import REQUIRED_FIELDS, decode
from tillstar.operators.star_joins import StarSource
from tillstar.operators.value_counts import (
    compute_column_statistics,
    max_frequency_statistic,
    null_count_statistic,
)
from tillstar.schema import (
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_SALES,
    FOREIGN_KEYS,
    STAR_TABLES,
    StarTable,
)
from tillstar.sources.tables import STORED_TOPIC, Tables

_MEMBER_KEY = ["table_name", "member_id"]


def key_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count nulls and duplicates in each surrogate id, natural key and incoming key field."""
    tables = Tables(spark, tables_dir)
    keys = {
        table.name: tables.read(table.name).select(table.id, table.key)
        for table in STAR_TABLES
    }
    incoming = decode(tables.messages(), REQUIRED_FIELDS).where("decoded")
    return compute_column_statistics(
        keys | {STORED_TOPIC: incoming.select(*REQUIRED_FIELDS)},
        F.sum("copies").alias("rows_checked"),
        null_count_statistic().alias("null_rows"),
        count("value").alias("distinct_values"),
        count_if(isnotnull("value") & (col("copies") > 1)).alias("repeated_values"),
        max_frequency_statistic().alias("max_copies"),
    ).withColumn("passed", col("null_rows") + col("repeated_values") == 0)


def fk_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List ids in the star's seven foreign keys that match no dimension row. Nulls are allowed."""
    return dangling_references(Tables(spark, tables_dir)).select(
        "child_table",
        "child_column",
        col("member_id").alias("missing_id"),
        "child_rows",
        "first_child_id",
    )


def orphan_dim_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List dimension members that no fact references, e.g. those seen only in duplicate events.

    ``still_referenced`` flags the suppliers among them that are referenced by a product.
    """
    star = Tables(spark, tables_dir)
    referenced_by_facts = F.max(col("child_table") == FACT_SALES.name).alias("by_facts")
    references = (
        _count_all_references(star).groupBy(_MEMBER_KEY).agg(referenced_by_facts)
    )
    # Avoid an anti join: Spark would push it down to each dimension and scan the facts six times.
    return (
        _read_member_keys(star)
        .join(references, _MEMBER_KEY, "left")
        .where(~equal_null("by_facts", lit(True)))
        .select(
            *_MEMBER_KEY, "natural_key", isnotnull("by_facts").alias("still_referenced")
        )
    )


def dangling_references(star: StarSource) -> DataFrame:
    """Return, per foreign key, each ``member_id`` missing from the dimension ``table_name``."""
    return _count_all_references(star).join(
        _read_member_keys(star), _MEMBER_KEY, "left_anti"
    )


def _count_all_references(star: StarSource) -> DataFrame:
    return union_all(
        _count_references(star, child) for child in (DIM_PRODUCT, FACT_SALES)
    )


def _count_references(star: StarSource, child: StarTable) -> DataFrame:
    """Count the rows of ``child`` per foreign key column and referenced id.

    The table is scanned once, and hot keys are aggregated to one row before any join to avoid skew.
    """
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child is child]
    fk_cols = [fk.column for fk in foreign_keys]
    return (
        star.read(child.name)
        .select(child.id, posexplode(array(*fk_cols)).alias("key_no", "member_id"))
        .where(isnotnull("member_id"))
        .groupBy("key_no", "member_id")
        .agg(
            lit(child.name).alias("child_table"),
            get(lit(fk_cols), "key_no").alias("child_column"),
            get(lit([fk.parent.name for fk in foreign_keys]), "key_no").alias(
                "table_name"
            ),
            count("*").alias("child_rows"),
            F.min(child.id).alias("first_child_id"),
        )
    )


def _read_member_keys(star: StarSource) -> DataFrame:
    return union_all(
        star.read(table.name)
        .select(lit(table.name), table.id, col(table.key).cast("string"))
        .toDF(*_MEMBER_KEY, "natural_key")
        for table in DIMENSIONS
    )
