"""Helpers for order-insensitive result comparison and for querying Parquet tables with DuckDB."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillstar.sources.tables import SCHEMAS


def create_duckdb_connection(tables_dir: Path) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list:
    non_float_values = (value for value in row if not isinstance(value, float))
    return [
        (type(value).__name__, value if value is not None else 0)
        for value in non_float_values
    ]


def _same(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
