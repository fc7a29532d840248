"""On-disk storage for token ids, compressed with a single corpus-wide Huffman code.

A store is a directory with two entries:

* ``code_lengths.bin`` holds one code-length byte per token id, which defines the canonical code.
* ``blocks`` holds one Parquet row per block of whole documents, in ``shard=N`` partitions ordered
  by ``doc_id``. Each block has its corpus offset (``first_token``), ``doc_ids``, ``n_tokens``, the
  encoded ``payload``, and ``checkpoints``, the bit offset of every ``IDS_PER_CHECKPOINT``-th id.

Each block can be decoded independently, starting at any checkpoint. Spark's writer commits the
files, so failed or duplicate task attempts leave no orphaned output.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, explode, from_json, get, lit, xxhash64

from tillstar.llm.arrays import Ragged, TextBatch, sizes_to_offsets
from tillstar.llm.huffman import HuffmanCode, compute_code_lengths
from tillstar.llm.inputs import read_table, tokenizer_path
from tillstar.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    split_batches,
    distributed_bincount,
    map_batches,
    working_space,
)
from tillstar.llm.word_tokenizer import ChunkTokenizer
from tillstar.sources.files import Location
from tillstar.sources.workspace import WIDE_ROW_WRITE_OPTIONS, materialize, new_work_dir

WORD_TOKENIZER = "word_bpe_49k.json"

_BLOCK_METADATA_SCHEMA = (
    "shard int, first_token long, doc_ids array<long>, n_tokens array<long>"
)
_BLOCK_SCHEMA = f"{_BLOCK_METADATA_SCHEMA}, checkpoints array<long>, payload binary"
_CODE_FILE = "code_lengths.bin"


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer: ChunkTokenizer,
    end_id: int,
    max_code_bits: int = 18,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order.

    A null or empty text is stored as just ``end_id``. Null document ids sort first, and rows with
    duplicate ids are all stored, ordered by text hash. Empty input produces an empty store. Other
    columns are ignored. An existing store is never overwritten.
    """
    if not 0 <= end_id < tokenizer.id_count:
        raise ValueError(f"end_id {end_id} is not an id of the tokenizer")
    spark = docs.sparkSession
    with working_space(spark):
        raw_blocks = materialize(
            _tokenize_to_blocks(docs, tokenizer, end_id), WIDE_ROW_WRITE_OPTIONS
        )
        code_lengths = compute_code_lengths(
            _count_ids(raw_blocks, tokenizer), max_code_bits
        )
        blocks = _encode_blocks(
            _add_shard_offsets(raw_blocks), HuffmanCode(code_lengths), tokenizer.id_type
        )
        writer = blocks.sortWithinPartitions("shard", "first_token").write.partitionBy(
            "shard"
        )
        writer.options(**WIDE_ROW_WRITE_OPTIONS).parquet(f"{store_dir}/blocks")
    # Write the code lengths last so that a partially written store cannot be read.
    (Location(spark, store_dir) / _CODE_FILE).write_bytes(code_lengths.tobytes())


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids`` per document."""
    return _read_documents(spark, store_dir, Ragged.to_lists, "token_ids array<int>")


def read_checksums(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the store with ``ids_crc32`` (over little-endian uint32 ids) replacing ``token_ids``."""

    def compute_checksums(ids: Ragged) -> list[int]:
        return [crc32(row.astype("<u4", copy=False)) for row in ids]

    return _read_documents(spark, store_dir, compute_checksums, "ids_crc32 long")


def read_token_range(
    spark: SparkSession, store_dir: str, start: int, end: int
) -> DataFrame:
    """Read the tokens at offsets ``[start, end)``, as ``start`` and ``token_ids`` per block."""
    broadcast_code = _load_huffman_code(spark, store_dir)

    def decode(batches: Batches) -> Iterator[Columns]:
        for block in _iter_blocks(batches):
            offset = block["first_token"]
            low = max(start - offset, 0)
            high = min(end - offset, block["n_tokens"].sum().as_py())
            if low < high:
                checkpoints = block["checkpoints"].to_numpy()
                ids = broadcast_code.value.decode(
                    block["payload"], checkpoints, low, high
                )
                yield [offset + low], [ids.astype(np.int32)]

    block_size = aggregate("n_tokens", lit(0).cast("long"), lambda acc, x: acc + x)
    overlaps = (col("first_token") < end) & (col("first_token") + block_size > start)
    blocks = _read_blocks(spark, store_dir).where(overlaps)
    return map_batches(blocks, decode, "start long, token_ids array<int>")


def token_store_round_trip(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store at ``output`` and read back offsets and checksums."""
    store_dir = output or new_work_dir(spark, "tokens")
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, tables_dir, "documents")
    write_token_store(
        docs, store_dir, ChunkTokenizer(path, drops_white_space=True), end_id=1
    )
    return read_checksums(spark, store_dir)


def _tokenize_to_blocks(
    docs: DataFrame, tokenizer: ChunkTokenizer, end_id: int
) -> DataFrame:
    """Tokenize documents into uncompressed blocks, with ``first_token`` relative to the shard."""
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def tokenize(batches: Batches) -> Iterator[Columns]:
        shard, offset = TaskContext.get().partitionId(), 0
        for chunk in split_batches(batches, "text", 2 * CHUNK_BYTES):
            ids = broadcast_tokenizer.value.encode(TextBatch(chunk["text"]))
            terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
            yield [shard], [offset], [chunk["doc_id"].to_pylist()], [ids.sizes + 1], [
                terminated_ids.tobytes()
            ]
            offset += len(terminated_ids)

    num_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("tie"), "text"
    )
    sort_keys = "doc_id", "tie"
    sorted_texts = texts.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_batches(sorted_texts, tokenize, f"{_BLOCK_METADATA_SCHEMA}, ids binary")


def _count_ids(raw_blocks: DataFrame, tokenizer: ChunkTokenizer) -> np.ndarray:
    id_type = tokenizer.id_type

    def iter_token_ids(batches: Batches) -> Iterator[np.ndarray]:
        return (np.frombuffer(block["ids"], id_type) for block in _iter_blocks(batches))

    return distributed_bincount(
        raw_blocks.select("ids"), iter_token_ids, tokenizer.id_count
    )


def _add_shard_offsets(raw_blocks: DataFrame) -> DataFrame:
    """Convert ``first_token`` to a corpus offset. Collects one count per shard to the driver."""
    doc_sizes = raw_blocks.select("shard", explode("n_tokens").alias("size"))
    sizes = dict(doc_sizes.groupBy("shard").sum("size").collect())
    offsets = accumulate(
        (sizes.get(shard, 0) for shard in range(max(sizes, default=0))), initial=0
    )
    offsets_array = from_json(lit(str(list(offsets))), "array<long>")
    return raw_blocks.withColumn(
        "first_token", col("first_token") + get(offsets_array, "shard")
    )


def _encode_blocks(
    raw_blocks: DataFrame, code: HuffmanCode, id_type: np.dtype
) -> DataFrame:
    broadcast_code = raw_blocks.sparkSession.sparkContext.broadcast(code)

    def encode(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches, "ids"):
            encoded = map(
                broadcast_code.value.encode, Ragged.from_binary(chunk["ids"], id_type)
            )
            payloads, checkpoints = zip(*encoded)
            yield *chunk.columns[:-1], checkpoints, payloads

    return map_batches(raw_blocks, encode, _BLOCK_SCHEMA)


def _read_documents(
    spark: SparkSession,
    store_dir: str,
    convert_ids: Callable[[Ragged], object],
    column_ddl: str,
) -> DataFrame:
    broadcast_code = _load_huffman_code(spark, store_dir)

    def decode(batches: Batches) -> Iterator[Columns]:
        for block in _iter_blocks(batches):
            offsets = sizes_to_offsets(block["n_tokens"].to_numpy())
            checkpoints = block["checkpoints"].to_numpy()
            ids = Ragged(
                broadcast_code.value.decode(
                    block["payload"], checkpoints, 0, offsets[-1]
                ),
                offsets,
            )
            yield block["doc_ids"], block["first_token"] + offsets[
                :-1
            ], ids.sizes, convert_ids(ids)

    schema = f"doc_id long, start long, n_tokens long, {column_ddl}"
    return map_batches(_read_blocks(spark, store_dir), decode, schema)


def _read_blocks(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{store_dir}/blocks")


def _load_huffman_code(spark: SparkSession, store_dir: str) -> Broadcast:
    code_lengths = (Location(spark, store_dir) / _CODE_FILE).read_bytes()
    return spark.sparkContext.broadcast(
        HuffmanCode(np.frombuffer(code_lengths, np.uint8))
    )


def _iter_blocks(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict, keeping list values as Arrow arrays."""
    for batch in batches:
        for row in zip(*batch.columns):
            values = (
                cell.values if hasattr(cell, "values") else cell.as_py() for cell in row
            )
            yield dict(zip(batch.column_names, values))
