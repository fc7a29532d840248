"""Byte-level BPE: perfect hash lookup for whole pre-tokens, with heap-based merging as fallback."""

from array import array
from base64 import b64decode
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.arrays import Ragged, TextBatch, sizes_to_offsets, find_in_sorted
from tillstar.llm.inputs import read_documents, tokenizer_path
from tillstar.llm.keys import with_struct_fields
from tillstar.llm.perfect_hash import PerfectHash
from tillstar.llm.piece_cache import PieceCache, interleave, join_pieces
from tillstar.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from tillstar.llm.tasks import CHUNK_BYTES, Columns, map_texts, map_column

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


class ByteBpe:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens = sorted(ranks, key=ranks.get)
        self._ranks = ranks
        self._ids = np.array([ranks[token] for token in tokens], np.uint32)
        self._tokens = pa.array(tokens, pa.large_binary())
        self._whole = PerfectHash(tokens)
        self._pre_tokenizer = PreTokenizer(pattern)
        self._merged = PieceCache()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2]))), pattern
        )

    def encode(self, texts: TextBatch) -> Ragged:
        """Encode each text as token ids. Special token strings are treated as ordinary text."""
        pieces, offsets = self._pre_tokenizer.split(texts)
        dict_encoded = pieces.dictionary_encode()
        positions = self._whole.find(dict_encoded.dictionary)
        in_vocab = positions >= 0
        direct_ids = Ragged(
            self._ids[positions[in_vocab]], np.arange(in_vocab.sum() + 1)
        ).to_binary()
        merged_ids = self._merged.packed_ids(
            dict_encoded.dictionary.filter(~in_vocab), self._merge_each
        )
        packed_ids = interleave(in_vocab, direct_ids, merged_ids)
        return join_pieces(packed_ids, dict_encoded.indices, offsets, np.uint32)

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes. Out-of-vocabulary ids raise ``ValueError``."""
        positions = ids.values
        if self._ids[-1] != len(self._ids) - 1:
            positions = find_in_sorted(self._ids, ids.values)
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(
            self._ids
        ):
            raise ValueError("an id is not in the vocabulary")
        return join_pieces(self._tokens, positions, ids.bounds, np.uint8)

    def _merge_each(self, pieces: list[bytes]) -> Iterator[bytes]:
        return (
            array("I", merge_bytes(piece, self._ranks)).tobytes() for piece in pieces
        )


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no merges remain.

    Tokens form a linked list indexed by start offset. Candidate merges are kept in a min-heap and
    stale entries are discarded lazily, so a piece of n bytes takes O(n log n) time.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heappop(merge_heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_start[start], start, end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(merge_heap, (rank, start, end, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def encode_documents(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each full ``text`` and add ``token_ids`` and ``n_tokens``, without a shuffle.

    Also add ``lossless``, which is true if decoding the ids reproduces the exact input bytes, as it
    does for all valid UTF-8.

    Null and empty texts produce no ids, duplicate rows get identical ids, and empty input returns
    an empty DataFrame. Existing columns with the same names as the outputs are overwritten.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: TextBatch) -> Columns:
        ids = broadcast_tokenizer.value.encode(texts)
        decoded = broadcast_tokenizer.value.decode(ids).to_binary()
        return (
            ids.to_lists(),
            ids.sizes,
            pc.equal(decoded, texts.strings.cast(decoded.type)),
        )

    schema = "token_ids array<int>, n_tokens long, lossless boolean"
    return with_struct_fields(
        docs_df, map_texts(encode_batch, schema, limit=2 * CHUNK_BYTES)
    )


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null arrays decode to empty bytes."""
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return broadcast_tokenizer.value.decode(
            Ragged(id_lists.flatten().to_numpy(), offsets)
        ).to_binary()

    return encoded_df.withColumn(
        "decoded", map_column(decode_batch, "token_ids", "binary")
    )


def round_trip_documents(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens`` and SHA-256 digests of the ids and bytes.

    Ids are hashed as little-endian 32-bit integers. Edge cases behave as in ``encode_documents``.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(texts: TextBatch) -> Columns:
        ids = broadcast_tokenizer.value.encode(texts)
        return (
            ids.sizes,
            [sha256(row.astype("<u4", copy=False)).hexdigest() for row in ids],
            [sha256(row).hexdigest() for row in broadcast_tokenizer.value.decode(ids)],
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_struct_fields(
        docs_df, map_texts(round_trip_batch, schema, limit=2 * CHUNK_BYTES)
    )


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    return ByteBpe.from_file(tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both results."""
    docs_df = read_documents(spark, tables_dir).select("doc_id", "text")
    return round_trip_documents(docs_df, multilingual_vocabulary(tokenizer_dir)).drop(
        "text"
    )
