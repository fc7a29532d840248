"""Look up a batch's keys in a large table without a full scan.

A copy sorted by key and written with small pages lets Parquet skip every page outside a pushed-down
key filter. The filter is a bounded number of ranges covering the lookup keys. Event ids from the
same file differ only in their numeric suffix, so a single range covers a whole file.
"""

from contextlib import suppress
from functools import reduce
from itertools import pairwise
from operator import or_
from os.path import commonprefix
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace

from tillstar.sources.files import Location
from tillstar.sources.workspace import create_writer

MAX_RANGES = 256
# Above this many prefix groups, keys are too scattered for range filters to skip any pages.
_MAX_GROUPS = 20 * MAX_RANGES
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 1000,
    "parquet.columnindex.truncate.length": 256,
}


def build_key_range_filter(keys_df: DataFrame) -> Column | None:
    """Build a range filter covering the first column's keys, or ``None`` if too scattered."""
    key = col(keys_df.columns[0])
    key_prefix = regexp_replace(key.cast("string"), "(?<![0-9])[0-9]++$", "")
    bounds_df = (
        keys_df.where(key.isNotNull()).groupBy(key_prefix).agg(F.min(key), F.max(key))
    )
    bounds = sorted(row[1:] for row in bounds_df.take(_MAX_GROUPS + 1))
    if len(bounds) > _MAX_GROUPS:
        return None

    def common_prefix_length(index: int) -> int:
        return len(commonprefix([str(bounds[index - 1][1]), str(bounds[index][0])]))

    split_points = sorted(
        sorted(range(1, len(bounds)), key=common_prefix_length)[: MAX_RANGES - 1]
    )
    chunks = (
        bounds[start:end] for start, end in pairwise([0, *split_points, len(bounds)])
    )
    filters = [
        key.between(chunk[0][0], max(high for _, high in chunk))
        for chunk in chunks
        if chunk
    ]
    # Combine the filters pairwise into a balanced tree, as a long OR chain would nest too deeply.
    while len(filters) > 1:
        filters = [
            reduce(or_, filters[start : start + 2])
            for start in range(0, len(filters), 2)
        ]
    return filters[0] if filters else lit(False)


def get_or_create_sorted_copy(df: DataFrame, key: str, folder: Location) -> DataFrame:
    """Return a copy of ``df`` sorted by ``key``, writing it to ``folder`` on first use.

    The copy is never refreshed, so the source data must be immutable.
    """
    if not folder.exists():
        temp_dir = Location(folder.spark, f"{folder.path}-draft-{uuid4().hex}")
        sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
        create_writer(sorted_df).options(**_SMALL_PAGE_OPTIONS).parquet(temp_dir.path)
        with suppress(FileExistsError):
            temp_dir.move_to(folder)
    return folder.spark.read.schema(df.schema).parquet(folder.path)
