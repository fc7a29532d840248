"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the full output of the previous one. All stages except the last preserve the
schema of ``documents``. Run it with ``python corpus_pipeline.py TABLES_DIR OUTPUT_DIR``.

Every stage processes texts without truncation, passes other columns through regardless of their
names or null values, and returns an empty result for empty input. A null ``doc_id`` sorts last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillstar.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    line_dedup,
    quality_rules,
)
from tillstar.llm.inputs import read_documents, read_table
from tillstar.session import build_session
from tillstar.sources.workspace import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or atypical for their language.

    Null and empty texts are dropped, a null ``lang`` falls back to the closest language, and
    duplicate rows are kept or dropped together. A text exactly at a threshold is kept.
    """
    return quality_rules.filter_by_quality_rules(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines at least 80% similar to an earlier line, and drop documents left empty.

    Texts that had no words are kept. Rows with the same id and text count as one document and are
    kept or dropped together. ``n_chars`` is recomputed.
    """
    return line_dedup.filter_unique_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates.

    Documents match when the Jaccard similarity of their five-word shingles is at least 80%. Texts
    without words never match, and duplicate rows are reduced to one.
    """
    return jaccard_join.deduplicate_by_component(docs, width=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 20% of a ``benchmark`` item, or eight consecutive words.

    An item's first or last line also counts if it has at least five words, because line
    deduplication may remove the rest. Null and empty texts are kept, duplicate rows are kept or
    dropped together, and null items never match.
    """
    return decontamination.filter_uncontaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE token ids and a ``lossless`` round-trip flag.

    Null and empty texts produce no tokens. Existing ``token_ids``, ``n_tokens`` or ``lossless``
    columns are overwritten.
    """
    return byte_bpe.encode_documents(docs, byte_bpe.multilingual_vocabulary()).drop(
        "text"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to ``output_dir/NAME`` and reading it back."""
    base_dir = output_dir or new_work_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets a Parquet folder for each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables_dir, arguments.output_dir)
