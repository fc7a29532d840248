"""Restore referential integrity in a star schema whose tables were copied at different times."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, collect_set, ifnull, when

from tillstar.operators.groups import union_all
from tillstar.quality.constraints import dangling_references
from tillstar.schema import DIM_PRODUCT, FACT_SALES, FOREIGN_KEYS, StarTable
from tillstar.session import run_concurrently
from tillstar.sources.targets import begin_repair
from tillstar.sources.workspace import materialize

CLEARED_REFERENCES = "cleared_references"


def clear_dangling_references(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Set dangling references to null so that foreign key constraints can be enforced.

    Commits the repaired products and facts together with ``cleared_references``, an audit table
    of every removed id. Returns those audit records.
    """
    star, transaction = begin_repair(spark, tables_dir, output)
    dangling = materialize(dangling_references(star))
    child_tables = (DIM_PRODUCT, FACT_SALES)
    violations = union_all(
        _find_dangling_references(dangling, child, star.read(child.name))
        for child in child_tables
    )
    key_columns = ["child_table", "child_id", "child_column"]
    cleared = transaction.upsert(CLEARED_REFERENCES, violations, key_columns)

    def repair_table(child: StarTable) -> None:
        transaction.replace(
            child.name, _nullify_references(cleared, child, star.read(child.name))
        )

    run_concurrently(spark, *(partial(repair_table, child) for child in child_tables))
    transaction.commit()
    return cleared


def _find_dangling_references(
    dangling: DataFrame, child: StarTable, df: DataFrame
) -> DataFrame:
    """Return the row id and column of each reference to a ``dangling`` id in the child table."""
    fk_columns = [key.column for key in FOREIGN_KEYS if key.child is child]
    return (
        df.unpivot(child.id, fk_columns, "child_column", "member_id")
        .join(
            dangling.where(col("child_table") == child.name),
            ["child_column", "member_id"],
        )
        .select("child_table", child.id, "child_column", "member_id")
        .withColumnsRenamed({child.id: "child_id", "member_id": "missing_id"})
    )


def _nullify_references(
    cleared: DataFrame, child: StarTable, df: DataFrame
) -> DataFrame:
    """Set the foreign keys listed in ``cleared`` to null, using one join on the primary key."""
    violations_by_row = (
        cleared.where(col("child_table") == child.name)
        .groupBy(col("child_id").alias(child.id))
        .agg(collect_set("child_column").alias("broken"))
    )
    invalid_columns = ifnull("broken", array())
    updates = {
        key.column: when(~array_contains(invalid_columns, key.column), col(key.column))
        for key in FOREIGN_KEYS
        if key.child is child
    }
    return (
        df.join(violations_by_row, child.id, "left").withColumns(updates).drop("broken")
    )
