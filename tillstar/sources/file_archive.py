"""Restore files to a folder from ``drop_files``, the archive table with one row per file."""

from collections.abc import Iterator
from uuid import uuid4

from pyarrow import RecordBatch
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.sources.csv_folder import (
    COLON_PLACEHOLDER,
    FILE_PATTERN,
    CsvFiles,
    read_csv_folder,
)
from tillstar.sources.files import Location
from tillstar.sources.tables import FILE_ARCHIVE, Tables
from tillstar.sources.workspace import materialize, new_work_dir


def filter_sales_files(archive_df: DataFrame) -> DataFrame:
    """Return the archived files whose names match ``FILE_PATTERN``."""
    prefix, suffix = FILE_PATTERN.split("*")
    file_name = col("file_name")
    return archive_df.where(file_name.startswith(prefix) & file_name.endswith(suffix))


def restore_files(archive_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``folder`` under its ``file_name``, on the executors.

    Spark's writers generate their own file names, so this uses Arrow's file system API. Each file
    is written to a hidden temporary path and then renamed, so task retries expose no partial files.
    """
    target = Location(archive_df.sparkSession, folder)
    target.make_folder()
    target_uri = target.uri().replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        file_system, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not a file name")
                temp_path = f"{root}/.draft-{uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(
                    temp_path, f"{root}/{name.replace(':', COLON_PLACEHOLDER)}"
                )
            yield batch.select(["file_name"])

    names_df = archive_df.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    )
    names_df.write.format("noop").mode("append").save()


def restore_sales_folder(spark: SparkSession, tables_dir: str) -> CsvFiles:
    """Restore the sales files archived in ``tables_dir`` to a work directory and read them."""
    work_dir = new_work_dir(spark, "csv")
    restore_files(
        filter_sales_files(Tables(spark, tables_dir).read(FILE_ARCHIVE)), work_dir
    )
    return read_csv_folder(spark, work_dir)


def restore_redelivered_files(
    tables: Tables, facts_df: DataFrame
) -> tuple[DataFrame, CsvFiles]:
    """Restore archived sales files referenced by a fact row; return their names and contents."""
    archive_df = filter_sales_files(tables.read(FILE_ARCHIVE))
    loaded_df = facts_df.select(col("source_file").alias("file_name")).distinct()
    names_df = materialize(
        archive_df.select("file_name").join(loaded_df, "file_name", "left_semi")
    )
    work_dir = new_work_dir(tables.spark, "csv")
    restore_files(archive_df.join(names_df, "file_name", "left_semi"), work_dir)
    return names_df.toDF("source_file"), read_csv_folder(
        tables.spark, work_dir, may_be_empty=True
    )
