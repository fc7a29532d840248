"""Working folders under the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so they outlive any executor. Each application
works in a folder of its own making, which is removed when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from tillstar.sources.files import Location

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Parquet options for megabyte-sized rows, which readers would otherwise buffer by the hundreds.
WIDE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Parquet options for raw messages: zstd compresses their text about twice as well as the default.
COMPRESSED_TEXT_WRITE_OPTIONS = {"compression": "zstd"}

_application_dirs: dict[tuple[str, str], str] = {}
_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique working path that is cleaned up when the application ends."""
    app_id = spark.sparkContext.applicationId
    shared_dir = get_shared_dir(spark)
    if (app_id, shared_dir) not in _application_dirs:
        app_dir = Location(spark, shared_dir) / f"tillstar-{uuid4().hex}"
        app_dir.make_folder()
        app_dir.remove_when_application_ends()
        _application_dirs[app_id, shared_dir] = app_dir.path
    return f"{_application_dirs[app_id, shared_dir]}/{label}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique temporary path and delete its contents on exit."""
    scratch_dir = Location(spark, new_work_dir(spark, label))
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit, so a stream does not fill the disk."""
    with scratch_folder(spark, "batch") as batch_dir:
        token = _temp_dir.set(batch_dir)
        try:
            yield
        finally:
            _temp_dir.reset(token)


def materialize(df: DataFrame, options: dict | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    This truncates the lineage and gives the planner size statistics. Dictionary encoding is
    disabled because it slows the write and makes the planner underestimate broadcast size.
    """
    spark, temp_dir = df.sparkSession, _temp_dir.get()
    path = f"{temp_dir}/{uuid4().hex}" if temp_dir else new_work_dir(spark, "table")
    create_writer(df).options(
        **{"parquet.enable.dictionary": False} | (options or {})
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, options: dict | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return (
        materialize(df.observe(observation, *metric_columns), options),
        observation.get,
    )


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that skips ``_SUCCESS``, which a new, private directory does not need."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
