from itertools import accumulate, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tillstar.llm import token_store
from tillstar.llm.arrays import TextBatch
from tillstar.llm.huffman import HuffmanCode, compute_code_lengths
from tillstar.llm.inputs import read_documents, tokenizer_path
from tillstar.llm.word_tokenizer import ChunkTokenizer


def load_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library():
    return load_reference_encoder(token_store.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def by_word():
    return ChunkTokenizer(
        tokenizer_path(token_store.WORD_TOKENIZER), drops_white_space=True
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_huffman_codes_are_optimal(counts, max_length):
    lengths = compute_code_lengths(np.array([0, *counts]), max_length)
    candidates = product(range(1, max_length + 1), repeat=len(counts))
    valid_lengths = [
        candidate
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in valid_lengths
    assert np.dot(lengths[1:], counts) == min(
        np.dot(candidate, counts) for candidate in valid_lengths
    )


def test_codes_are_canonical_and_written_msb_first():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8))
    assert code.codes.tolist() == [0b110, 0b0, 0, 0b111, 0b10]
    assert code.encode(np.array([0, 1, 3, 4, 4]))[0] == bytes([0b11001111, 0b01000000])
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([2]))


@pytest.mark.parametrize(
    "size, limit", [(1, 1), (240, 8), (241, 11), (50_000, 13), (300_000, 24)]
)
def test_blocks_support_random_access_decoding(size, limit):
    token_ids = np.random.default_rng(size).zipf(1.2, size) % (1 << min(limit, 17))
    code = HuffmanCode(compute_code_lengths(np.bincount(token_ids), limit))
    payload, checkpoints = code.encode(token_ids)
    for start, end in (0, size), (size // 3, size // 2), (size - 1, size):
        assert np.array_equal(
            code.decode(payload, checkpoints, start, end), token_ids[start:end]
        )


@settings(deadline=None, max_examples=300)
@given(
    st.text() | st.text("aAΣ's1.\x01\u030c \n\x1c\u00a0"),
    st.sampled_from(["", "<|endoftext|>"]),
)
def test_per_word_tokenization_matches_full_text_tokenization(
    by_word, library, text, special_token
):
    full_text = text + special_token + text
    assert by_word.encode(TextBatch(pa.array([full_text]))).values.tolist() == library(
        full_text
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encoded = ChunkTokenizer(tokenizer_path("byte_bpe_50k.json")).encode(
        TextBatch(pa.array(EDGE_CASE_TEXTS))
    )
    expected = map(load_reference_encoder("byte_bpe_50k.json"), EDGE_CASE_TEXTS)
    assert encoded.to_lists().to_pylist() == list(expected)


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, by_word, library):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        prose(1, 400_000),
        *map(prose, range(30)),
        "same",
        "same",
    ]
    doc_ids = [None, *range(len(texts) - 3), 99, 99]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts[::-1], doc_ids[::-1]), "tie"
    )
    store_dir = str(tmp_path)
    token_store.write_token_store(docs_df, store_dir, by_word, end_id=1)

    expected = [[*library(text), 1] for text in texts]
    offsets = accumulate(map(len, expected), initial=0)
    stored_rows = collect_sorted_by_id(
        token_store.read_token_store(spark, store_dir), "start"
    )
    assert stored_rows == list(zip(doc_ids, offsets, map(len, expected), expected))

    all_tokens = [token for doc_tokens in expected for token in doc_tokens]
    start = len(all_tokens) - 12_345
    end = len(all_tokens) - 7
    chunks = sorted(
        token_store.read_token_range(spark, store_dir, start, end).collect()
    )
    assert len(chunks) > 1 and chunks[0].start == start
    assert [token for chunk in chunks for token in chunk.token_ids] == all_tokens[
        start:end
    ]
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < len(
        all_tokens
    )
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_token_store(docs_df.limit(1), store_dir, by_word, end_id=1)


def test_empty_input_writes_empty_store(spark, tmp_path, by_word):
    token_store.write_token_store(
        create_documents_df(spark, []), str(tmp_path), by_word, end_id=1
    )
    assert token_store.read_token_store(spark, str(tmp_path)).collect() == []


def test_sample_document_checksums_match_reference(spark, data_dir, library):
    input_dir = str(data_dir / "sf0.001")
    expected = []
    offset = 0
    for row in collect_sorted_by_id(read_documents(spark, input_dir)):
        token_ids = np.array([*library(row.text), 1], "<u4")
        expected.append((row.doc_id, offset, len(token_ids), crc32(token_ids)))
        offset += len(token_ids)
    assert (
        collect_sorted_by_id(token_store.token_store_round_trip(spark, input_dir))
        == expected
    )
