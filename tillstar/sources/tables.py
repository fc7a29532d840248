"""Read a job's input tables from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillstar.schema import FILE_ARCHIVE_SCHEMA, STAR_TABLES, TOPIC_SCHEMA
from tillstar.sources.files import Location
from tillstar.sources.warehouse import Warehouse

STORED_TOPIC = "topic_messages"
FILE_ARCHIVE = "drop_files"

SCHEMAS = {
    STORED_TOPIC: TOPIC_SCHEMA,
    FILE_ARCHIVE: FILE_ARCHIVE_SCHEMA,
    **{table.name: table.schema for table in STAR_TABLES},
}

# Spark does not split a scan below _MIN_SPLIT_BYTES or within a Parquet row group (typically up to
# _ROW_GROUP_BYTES). Either may decompress to far more text than one task should parse.
_MIN_SPLIT_BYTES = 4 << 20
_ROW_GROUP_BYTES = 128 << 20


class Tables:
    """Reads a folder's committed warehouse tables, falling back to ``NAME.parquet``.

    All warehouse tables are read from the same snapshot, even during a concurrent load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Location(spark, folder)
        self._committed = Warehouse(spark, folder).snapshot()
        self._cores = spark.sparkContext.defaultParallelism

    def __contains__(self, name: str) -> bool:
        return name in self._committed or self._plain_location(name).exists()

    def plain_path(self, name: str) -> str | None:
        """Return the path of a plain Parquet table, or ``None`` for a warehouse table."""
        return None if name in self._committed else self._plain_location(name).path

    def read(self, name: str) -> DataFrame:
        if name in self._committed:
            return self._committed.read(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.plain_path(name))

    def parts(self, name: str) -> dict[tuple[str, ...], DataFrame]:
        """Return a table's parts as in ``Snapshot.parts``. Plain Parquet is a single part."""
        if name in self._committed:
            return self._committed.parts(name)
        return {(self._plain_location(name).qualified(),): self.read(name)}

    def messages(self) -> DataFrame:
        """Read the stored sales topic, repartitioning if needed to decode it in parallel."""
        return self._spread(self.read(STORED_TOPIC))

    def unordered_message_stream(self) -> DataFrame:
        """Read ``messages`` as a file stream, for jobs that do not depend on offset order."""
        reader = self.spark.readStream.schema(TOPIC_SCHEMA)
        limited_reader = reader.option(
            "maxBytesPerTrigger", self._cores * _ROW_GROUP_BYTES
        )
        # The table may be a single file, which the file stream source accepts only through a glob.
        return self._spread(
            limited_reader.parquet(
                f"{self._folder.as_glob()}/{{{STORED_TOPIC}}}.parquet"
            )
        )

    def _plain_location(self, name: str) -> Location:
        return self._folder / f"{name}.parquet"

    def _spread(self, messages_df: DataFrame) -> DataFrame:
        if self._scan_idles_cores(STORED_TOPIC):
            return messages_df.repartition(self._cores, "msg_offset")
        return messages_df

    def _scan_idles_cores(self, name: str) -> bool:
        if name in self._committed:
            return False
        bytes_per_core = self._plain_location(name).size() / self._cores
        if not _MIN_SPLIT_BYTES <= bytes_per_core <= _ROW_GROUP_BYTES:
            return bytes_per_core < _MIN_SPLIT_BYTES
        num_nonempty_partitions = (
            self.read(name).select(spark_partition_id()).distinct().count()
        )
        return 2 * num_nonempty_partitions <= self._cores


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Shortcut for ``Tables.messages``, for jobs that read no other tables."""
    return Tables(spark, folder).messages()
