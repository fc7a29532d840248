"""Export the star schema as CSV files and SQL scripts for a multi-writer PostgreSQL database."""

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when, zeroifnull
from pyspark.sql.types import StructType

from tillstar.operators.star_joins import StarSource
from tillstar.operators.value_counts import (
    compute_column_statistics,
    null_count_statistic,
)
from tillstar.plans.star import highest_ids
from tillstar.quality.constraints import dangling_references
from tillstar.schema import STAR_TABLES, StarTable
from tillstar.session import run_concurrently
from tillstar.sources.declarations import (
    DECLARATIONS,
    Declaration,
    get_declarations,
    take_ids,
)
from tillstar.sources.dialects import Dialect
from tillstar.sources.files import Location
from tillstar.sources.tables import Tables
from tillstar.sources.workspace import new_work_dir

FRESH_SCRIPT = "fresh_star.sql"
TAKE_OVER_SCRIPT = "take_over.sql"

# Match COPY's CSV format: nulls are empty, empty strings are quoted, and whitespace is preserved.
LOAD_FORMAT = {
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_REPORT_SCHEMA = (
    "table_name string, column_name string, kind string, parent_table string, "
    "violating_rows bigint, on_takeover boolean, next_id bigint, statement string"
)


def export_database_bundle(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema as CSV files and SQL scripts, and report violations per constraint.

    ``fresh_star.sql`` creates missing tables with all constraints. ``take_over.sql``, run by
    ``psql`` inside ``output``, loads all rows, adds the constraints that no row violates, and
    advances each id sequence past all used or referenced ids. No database connection is made.
    """
    star = Tables(spark, tables_dir)
    bundle = Location(spark, output or new_work_dir(spark, "bundle"))

    def write_csv(table: StarTable) -> None:
        star.read(table.name).write.options(**LOAD_FORMAT).csv(
            (bundle / table.name).path
        )

    key_violations, foreign_key_violations, last_ids, *_ = run_concurrently(
        spark,
        partial(_count_key_violations, star),
        partial(_count_foreign_key_violations, star),
        partial(highest_ids, star, STAR_TABLES),
        *(partial(write_csv, table) for table in STAR_TABLES),
    )
    violations = key_violations | foreign_key_violations
    violation_counts = {
        d: violations.get((d.table.name, d.column, d.kind), 0) for d in DECLARATIONS
    }
    satisfied_constraints = [
        constraint for constraint, count in violation_counts.items() if not count
    ]
    (bundle / FRESH_SCRIPT).write_text(
        _build_transaction_script(map(_build_create_if_absent_sql, STAR_TABLES))
    )
    (bundle / TAKE_OVER_SCRIPT).write_text(
        _build_transaction_script(
            _build_takeover_statements(satisfied_constraints, last_ids)
        )
    )

    def build_report_row(constraint: Declaration) -> tuple:
        table, column, kind, parent = constraint
        next_id = last_ids[table.name] + 1 if kind == "sequence" else None
        count = violation_counts[constraint]
        constraint_fields = table.name, column, kind, parent and parent.name
        return *constraint_fields, count, not count, next_id, constraint.statement

    schema = StructType.fromDDL(_REPORT_SCHEMA)
    columns = map(list, zip(*map(build_report_row, DECLARATIONS)))
    return spark.createDataFrame(pa.table(list(columns), schema.names), schema)


def _count_key_violations(star: StarSource) -> dict[tuple[str, str, str], int]:
    key_dfs = {
        table.name: star.read(table.name).select(table.id, table.key)
        for table in STAR_TABLES
    }
    duplicate_count = when(isnotnull("value") & (col("copies") > 1), col("copies"))
    counts = compute_column_statistics(
        key_dfs, zeroifnull(F.sum(duplicate_count)), null_count_statistic()
    ).collect()
    return {
        (table, column, kind): count
        for table, column, duplicates, nulls in counts
        for kind, count in dict(
            primary_key=duplicates + nulls, unique=duplicates, not_null=nulls
        ).items()
    }


def _count_foreign_key_violations(star: StarSource) -> dict[tuple[str, str, str], int]:
    counts_df = (
        dangling_references(star)
        .groupBy("child_table", "child_column")
        .sum("child_rows")
    )
    return {
        (table, column, "foreign_key"): count
        for table, column, count in counts_df.collect()
    }


def _build_create_table_sql(table: StarTable) -> str:
    [statement] = Dialect().creation(table.name, StructType.fromDDL(table.schema))
    return statement


def _build_create_if_absent_sql(table: StarTable) -> str:
    statements = [
        _build_create_table_sql(table),
        *(constraint.statement for constraint in get_declarations(table)),
    ]
    body = "".join(f"    {statement};\n" for statement in statements)
    return (
        f"DO $$ BEGIN IF to_regclass('{table.name}') IS NULL THEN\n{body}END IF; END $$"
    )


def _build_takeover_statements(
    satisfied_constraints: list[Declaration], last_ids: dict[str, int]
) -> list[str]:
    return [
        *map(_build_create_table_sql, STAR_TABLES),
        *(
            f"\\copy {t.name} FROM PROGRAM 'cat {t.name}/part-*.csv' (FORMAT csv)"
            for t in STAR_TABLES
        ),
        *(constraint.statement for constraint in satisfied_constraints),
        *(
            take_ids(table.name, table.id, last_ids[table.name])
            for table in STAR_TABLES
        ),
    ]


def _build_transaction_script(statements: Iterable[str]) -> str:
    return "".join(f"{statement};\n" for statement in ["BEGIN", *statements, "COMMIT"])
