"""Read a folder of sales CSV files as string records, with file lineage and arrival order.

Spark's ``csv`` source maps columns by position for a whole folder, cannot split files with
multiline cells, and silently accepts unclosed quotes. Each input file has its own header and
may be very large, so files are read as text and parsed with built-in functions. All fields are
strings: there is no schema inference, and leading zeros are preserved.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    concat,
    count,
    explode_outer,
    format_string,
    get,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    replace,
    size,
    transform,
    try_element_at,
    url_decode,
    when,
)

from tillstar.functions import csv_text
from tillstar.operators.csv_lines import SplitFiles
from tillstar.operators.ordered import range_sort, sum_before
from tillstar.schema import LINEAGE_FIELDS, RECORD_SCHEMA
from tillstar.sources.files import Location
from tillstar.sources.workspace import materialize

FILE_PATTERN = "MOCK_DATA (*.csv"
# Bounds on the target input size per task. A file that fits in one task is read whole, with no
# shuffle; larger files are split across tasks.
MIN_TASK_BYTES = 4 << 20
MAX_TASK_BYTES = 32 << 20

# Hadoop does not support colons in file names, so use the same substitute character as Cygwin.
COLON_PLACEHOLDER = chr(0xF03A)

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class CsvFiles:
    """A set of sales CSV files. Extra cells and unclosed quotes fail the job that parses them.

    ``small_files`` has one row per file, with ``source_file`` and ``content``. ``large_files``, if
    provided, holds the lines of the large files in the format ``SplitFiles`` expects.
    """

    def __init__(self, small_files: DataFrame, large_files: DataFrame | None):
        self.spark = small_files.sparkSession
        self._whole_files = _with_record_texts(small_files)
        self._split_files = None if large_files is None else SplitFiles(large_files)

    def records(self) -> DataFrame:
        """Return each record's ``source_file``, 1-based ``row_no`` and ``RECORD_SCHEMA`` fields.

        Columns are matched by header name. Unknown columns are dropped and missing ones are null.
        """
        names = RECORD_SCHEMA.fieldNames()
        rows = self._cells(slots=_slots(lit(names)))
        fields = (f"get(cells, slots[{i}]) AS {name}" for i, name in enumerate(names))
        return rows.selectExpr("source_file", "row_no", *fields)

    def messages(self) -> DataFrame:
        """Return each record's ``source_file``, ``row_no`` and message fields (``members``).

        ``members`` maps every header column, including unknown ones, and the two lineage fields
        to their string values.
        """
        lineage = lit(list(LINEAGE_FIELDS))
        data_columns = array_except("header", lineage)
        rows = self._cells(
            names=concat(data_columns, lineage),
            slots=_slots(data_columns),
            id_slot=_slots(lit(["id"]))[0],
        )
        event_id = csv_text.event_id("source_file", get("cells", "id_slot"))
        values = transform("slots", lambda index: get("cells", index))
        payload = map_from_arrays(
            "names", concat(values, array(event_id, "source_file"))
        )
        return rows.select("source_file", "row_no", payload.alias("members"))

    def record_counts(self) -> DataFrame:
        """Return the number of ``records`` in each non-empty ``source_file``."""
        rows = self._checked_runs().select(
            "source_file", explode_outer("texts").alias("text")
        )
        return _exclude_header_from_counts(
            rows.groupBy("source_file").agg(count("text").alias("rows"))
        )

    @cached_property
    def index(self) -> DataFrame:
        """Materialized, unvalidated record counts with each file's start offset in ``earlier``."""
        counts = self._whole_files.select(
            "source_file", size("texts").cast("bigint").alias("rows")
        )
        if self._split_files is not None:
            counts = counts.union(self._split_files.record_counts())
        sorted_counts = range_sort(
            materialize(_exclude_header_from_counts(counts)), "source_file"
        )
        offsets = sum_before(sorted_counts, [], "earlier", col("records"))
        return offsets.select("source_file", "records", "earlier")

    def in_arrival_order(self, df: DataFrame) -> DataFrame:
        """Prepend a 1-based ``seq`` to ``records`` or ``messages``, by file name and then row."""
        seq = col("earlier") + col("row_no")
        numbered = df.join(self.index, "source_file").select(seq.alias("seq"), "*")
        return numbered.drop("records", "earlier")

    def _cells(self, **header_exprs: Column) -> DataFrame:
        """Parse records into ``cells``, adding ``header_exprs`` precomputed from the ``header``."""
        chunks = self._checked_runs().withColumns(header_exprs)
        row_no = (col("first_row") + col("pos")).alias("row_no")
        cells = transform(csv_text.split_cells(col("col")), csv_text.null_if_missing)
        return (
            chunks.select(
                "source_file", "first_row", *header_exprs, posexplode_outer("texts")
            )
            .where(row_no > 0)
            .select("source_file", row_no, *header_exprs, cells.alias("cells"))
        )

    def _checked_runs(self) -> DataFrame:
        """Return chunks of consecutive record ``texts`` with ``first_row`` and parsed ``header``.

        The extra-cell check is part of the ``texts`` expression, so column pruning cannot skip it.
        """
        chunk_columns = {"first_row": lit(0).cast("bigint"), "header": get("texts", 0)}
        chunks = self._whole_files.withColumns(chunk_columns)
        if self._split_files is not None:
            split_files = self._split_files
            chunks = chunks.unionByName(
                split_files.runs().join(split_files.headers, "source_file")
            )

        def validate_record(text: Column, offset: Column) -> Column:
            location = "source_file", col("first_row") + offset
            error = raise_error(
                format_string("%s: record %d has surplus cells", *location)
            )
            return when(
                csv_text.has_extra_cells(text, size("header")), error
            ).otherwise(text)

        with_header = chunks.withColumn("header", csv_text.split_cells(col("header")))
        return with_header.withColumn("texts", transform("texts", validate_record))


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    may_be_empty: bool = False,
    task_bytes: int | None = None,
) -> CsvFiles:
    """Read files matching ``FILE_PATTERN``. Raise if none match, unless ``may_be_empty`` is set.

    ``task_bytes`` defaults to the folder size per core, so a large file does not cause stragglers.
    """
    location = Location(spark, folder)
    cores = spark.sparkContext.defaultParallelism
    if not may_be_empty and location.last_child(FILE_PATTERN) is None:
        raise FileNotFoundError(f"no file in {folder} matches {FILE_PATTERN}")
    total_bytes = location.size()
    task_bytes = task_bytes or min(
        max(total_bytes // cores, MIN_TASK_BYTES), MAX_TASK_BYTES
    )
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter=FILE_PATTERN)
    is_large = col("_metadata.file_size") > task_bytes
    # Coalesce to reduce parser setup overhead: Spark assigns few files per task, even tiny ones.
    small_files = _select_contents(files.where(~is_large)).coalesce(
        max(total_bytes // task_bytes, cores)
    )
    has_large_files = not files.where(is_large).isEmpty()
    return CsvFiles(
        small_files, _lines(spark, folder, is_large) if has_large_files else None
    )


def read_file_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    task_bytes: int = MIN_TASK_BYTES,
) -> DataFrame:
    """Stream each new matching ``source_file`` with its ``content`` (null for large files)."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("pathGlobFilter", FILE_PATTERN)
        .option("maxFilesPerTrigger", files_per_batch)
        # By default Spark skips a file that is copied in with a week-old modification time.
        .option("maxFileAge", "36500d")
        .load(folder)
    )
    is_large = col("length") > task_bytes
    large_file_names = files.where(is_large).select(_source_file())
    return _select_contents(files.where(~is_large)).unionByName(
        large_file_names, allowMissingColumns=True
    )


def read_micro_batch(batch: DataFrame, folder: str) -> CsvFiles:
    """Read a ``read_file_stream`` micro-batch. Its size bounds the file names collected here."""
    spark = batch.sparkSession
    is_large = isnull("content")
    files = batch.coalesce(spark.sparkContext.defaultParallelism)
    file_counts = files.groupBy("source_file", is_large.alias("is_large")).count()
    large_or_duplicate = file_counts.where(
        col("is_large") | (col("count") > 1)
    ).collect()
    # Deduplicate: Spark lists a batch's files again for each file name that looks like a glob.
    if any(file["count"] > 1 for file in large_or_duplicate):
        files = files.dropDuplicates(["source_file"])
    large_files = [file.source_file for file in large_or_duplicate if file.is_large]
    lines = (
        _lines(spark, folder, _source_file().isin(large_files)) if large_files else None
    )
    return CsvFiles(files.where(~is_large), lines)


def _exclude_header_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "source_file", greatest(col("rows") - 1, lit(0)).alias("records")
    )


def _select_contents(files: DataFrame) -> DataFrame:
    return files.select(_source_file(), col("content").cast("string"))


def _lines(spark: SparkSession, folder: str, file_filter: Column) -> DataFrame:
    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter=FILE_PATTERN)
    return lines.where(file_filter).select(
        _source_file(),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("text"),
    )


def _with_record_texts(files: DataFrame) -> DataFrame:
    """Split each ``source_file`` into the raw ``texts`` of its header and records."""
    split_df = files.withColumn("found", csv_text.split_records(col("content")))
    is_unclosed = csv_text.ends_in_quotes(try_element_at("found", lit(-1)))
    texts = when(is_unclosed, csv_text.unclosed_quote_error("source_file")).otherwise(
        col("found")
    )
    return split_df.select("source_file", texts.alias("texts"))


def _source_file() -> Column:
    """Decode Spark's URI-encoded file name, escaping ``+`` so it is not decoded as a space."""
    encoded = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return replace(url_decode(encoded), lit(COLON_PLACEHOLDER), lit(":")).alias(
        "source_file"
    )


def _slots(names: Column) -> Column:
    """Return the 0-based index of each name's first occurrence in ``header``, or -1 if missing."""
    return transform(names, lambda name: array_position("header", name).cast("int") - 1)
