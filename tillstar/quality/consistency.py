"""Consistency checks between derived columns and their source columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    struct,
    when,
)

from tillstar.functions.csv_text import event_id
from tillstar.functions.text import hash_key
from tillstar.functions.typed import calendar_parts
from tillstar.operators.groups import union_all
from tillstar.schema import (
    ARTICLE_IDENTITY,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    STORE_IDENTITY,
    SUPPLIER_IDENTITY,
    StarTable,
)
from tillstar.sources.tables import Tables


def star_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows whose derived columns no longer match their inputs, e.g. after a manual edit.

    A member with a stale hash key is never matched again, so the next load inserts a duplicate. The
    other rules cover the calendar attributes, the event id, and the supplier of a fact's product.
    """
    star = Tables(spark, tables_dir)
    expected_keys = {
        DIM_STORE: hash_key(STORE_IDENTITY),
        DIM_SUPPLIER: hash_key(SUPPLIER_IDENTITY),
        DIM_PRODUCT: hash_key([*ARTICLE_IDENTITY, col("supplier_id").cast("string")]),
    }
    checks = []
    for table, expected_key in expected_keys.items():
        members = star.read(table.name).withColumnsRenamed(table.sources)
        checks.append(
            _evaluate_rules(table, members, hash_key=col(table.key) == expected_key)
        )

    matches = (
        equal_null(name, part) for name, part in calendar_parts(DIM_DATE.key).items()
    )
    checks.append(
        _evaluate_rules(
            DIM_DATE, star.read(DIM_DATE.name), calendar=reduce(and_, matches)
        )
    )

    products = star.read(DIM_PRODUCT.name).select(
        "product_id", col("supplier_id").alias("maker")
    )
    checks.append(
        _evaluate_rules(
            FACT_SALES,
            star.read(FACT_SALES.name).join(products, "product_id", "left"),
            event_id=col("event_id") == event_id("source_file", "source_row_id"),
            product_supplier=col("supplier_id") == col("maker"),
        )
    )
    return union_all(checks)


def _evaluate_rules(table: StarTable, df: DataFrame, **rules: Column) -> DataFrame:
    """Evaluate all rules in one pass, returning one row per rule. Null results are not counted."""
    rule_results = (
        struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("rule"),
            count(predicate).alias("rows_checked"),
            count_if(~predicate).alias("violations"),
            F.min(when(~predicate, col(table.id))).alias("first_violating_id"),
        )
        for name, predicate in rules.items()
    )
    return df.agg(array(*rule_results).alias("outcomes")).select(inline("outcomes"))
