"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.tasks import CHUNK_BYTES
from tillstar.sources.files import Location

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a single file that would otherwise run as one task."""
    docs = read_table(spark, tables_dir, "documents")
    location = Location(spark, f"{tables_dir}/documents.parquet")
    if location.is_file() and 4 * CHUNK_BYTES < location.size() < _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
