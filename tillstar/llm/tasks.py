"""Helpers for running vectorized code on executors in size-bounded batches."""

import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from io import BytesIO
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.arrays import TextBatch, run_start_mask
from tillstar.sources.files import Location
from tillstar.sources.workspace import temporary_tables, new_work_dir, create_writer

CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_BINS_PER_SLICE = 4096
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_applications_with_package: set[str] = set()


def split_batches(batches: Batches, column: str, limit: int = CHUNK_BYTES) -> Batches:
    """Split batches on row boundaries so each holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // limit))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch[start:end]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield the columns of ``schema``, in order."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_texts(
    func: Callable[..., Columns],
    schema: str,
    *extra_columns: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column in batches and return a struct column of ``schema``.

    ``func`` receives a ``TextBatch`` and one array per extra column. Other columns stay in the JVM.
    """
    _ship_package(SparkSession.active())
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            map(pa.RecordBatch.from_struct_array, arrays), "text", limit
        ):
            strings, *extra_arrays = chunk.columns
            yield _to_record_batch(
                func(TextBatch(strings), *extra_arrays), arrow_schema
            ).to_struct_array()

    return arrow_udf(process_texts, schema)(struct("text", *extra_columns))


def map_column(
    func: Callable[[pa.Array], pa.Array], column: str, result_type: str
) -> Column:
    """Apply ``func`` to ``column`` as a vectorized Arrow UDF."""
    _ship_package(SparkSession.active())
    return arrow_udf(func, result_type)(column)


def distributed_bincount(
    df: DataFrame,
    get_bin_indices: Callable[[Batches], Iterable[np.ndarray]],
    num_bins: int,
) -> np.ndarray:
    """Count occurrences of each index in ``[0, num_bins)`` yielded by ``get_bin_indices``.

    Each task builds a partial histogram, and the histograms are summed slice by slice across the
    cluster. Memory usage and the size of the collected result depend only on ``num_bins``.
    """

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros((-(-num_bins // _BINS_PER_SLICE), _BINS_PER_SLICE), np.uint64)
        for bin_indices in get_bin_indices(batches):
            np.add.at(counts.ravel(), bin_indices.astype(np.intp), np.uint64(1))
        yield _pack_counts(
            {index: counts[index] for index in np.flatnonzero(counts.any(axis=1))}
        )

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for index, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                sums[index] = sums.get(index, 0) + _unpack_counts(counts.as_py())
        yield _pack_counts(sums)

    schema = "slice int, counts binary"
    partial_counts = map_batches(df, count_partition, schema).repartition("slice")
    totals = np.zeros(num_bins + _BINS_PER_SLICE, np.int64)
    for index, counts in map_batches(partial_counts, merge_counts, schema).collect():
        totals[index * _BINS_PER_SLICE :][:_BINS_PER_SLICE] = _unpack_counts(counts)
    return totals[:num_bins]


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Clean up intermediate data so disk usage does not accumulate across steps.

    Shuffle files are deleted as soon as their downstream table is written. Materialized tables
    are deleted when the context exits.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        with temporary_tables(spark):
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to run in a ``working_space`` and keep only its result on disk."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_work_dir(spark, "result")
        with working_space(spark):
            result = step(df, *args, **kwargs)
            create_writer(result).parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def _pack_counts(slices: dict[int, np.ndarray]) -> Columns:
    downcast = (
        counts.astype(np.min_scalar_type(counts.max())) for counts in slices.values()
    )
    return list(slices), [counts.tobytes() for counts in downcast]


def _unpack_counts(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, f"u{len(counts) // _BINS_PER_SLICE}").astype(np.uint64)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so it need not be installed there."""
    app_id = spark.sparkContext.applicationId
    if app_id in _applications_with_package:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = BytesIO()
    # If the package is not a directory, it was loaded from an archive that Spark already shipped.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_location = Location(spark, f"{new_work_dir(spark, 'package')}.zip")
        zip_location.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.uri())
    _applications_with_package.add(app_id)
