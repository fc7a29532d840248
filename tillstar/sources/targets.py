"""Storage targets for the star schema: a Parquet warehouse or a relational database."""

from pyspark.sql import SparkSession

from tillstar.sources.database import Database, DatabaseTransaction
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import Transaction, Warehouse, get_output_warehouse

Target = Warehouse | Database
TargetTransaction = Transaction | DatabaseTransaction

# Spark config keys with this prefix become JDBC options, which keeps passwords out of URLs.
JDBC_SETTINGS_PREFIX = "spark.tillstar.jdbc."


def open_target(spark: SparkSession, path_or_url: str) -> Target:
    """Open the database at a ``jdbc:`` URL, or the warehouse at any other path."""
    if not path_or_url.startswith("jdbc:"):
        return Warehouse(spark, path_or_url)
    options = {
        key.removeprefix(JDBC_SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_SETTINGS_PREFIX)
    }
    return Database(spark, path_or_url, **options)


def open_star(spark: SparkSession, source: str) -> Database | Tables:
    """Open a star schema for reading from a JDBC URL, warehouse or plain Parquet folder."""
    return (
        open_target(spark, source)
        if source.startswith("jdbc:")
        else Tables(spark, source)
    )


def begin_repair(
    spark: SparkSession, tables_dir: str, output_dir: str | None
) -> tuple[Tables, Transaction]:
    """Return the tables to repair and a transaction on ``output_dir``, which may be ``tables_dir``.

    The transaction begins before the tables are read, so if a load commits concurrently, the repair
    fails instead of overwriting the newly loaded data.
    """
    transaction = get_output_warehouse(spark, output_dir).begin()
    return Tables(spark, tables_dir), transaction
