from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tillstar.llm import byte_bpe
from tillstar.llm.arrays import Ragged, TextBatch
from tillstar.llm.inputs import read_documents, tokenizer_path
from tillstar.llm.perfect_hash import PerfectHash
from tillstar.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *"'' aSelrv1²é.😀\t\n\x1c\x85\u00a0\u2003",
    *"'s 't 're 've 'm 'll 'd".split(),
    "  ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.multilingual_vocabulary()


@pytest.fixture(scope="module")
def library():
    lines = Path(tokenizer_path(byte_bpe.MULTILINGUAL_RANKS)).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding_kwargs = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **encoding_kwargs).encode_ordinary


@pytest.fixture(scope="module")
def splits():
    """Return a function that computes pre-tokens and offsets by character class and by regex."""
    pre_tokenizers = PreTokenizer(SPLIT_PATTERN), PreTokenizer(f"(?:{SPLIT_PATTERN})")

    def split(texts: list) -> list[tuple]:
        results = (
            tokenizer.split(TextBatch(pa.array(texts, pa.string())))
            for tokenizer in pre_tokenizers
        )
        return [(pieces.to_pylist(), offsets.tolist()) for pieces, offsets in results]

    return split


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=3), min_size=1, unique=True),
    st.lists(st.binary(max_size=3)),
)
def test_perfect_hash_finds_only_indexed_keys(keys, probe_keys):
    indices = PerfectHash(keys).find(pa.array(keys + probe_keys, pa.binary()))
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("aes'l1 \n\x1c\x85\u00a0")
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, text):
    ids = vocabulary.encode(TextBatch(pa.array([text])))
    assert ids.values.tolist() == library(text)
    assert vocabulary.decode(ids).values.tobytes() == text.encode()


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_character_class_split_matches_regex(splits, texts):
    char_class_result, regex_result = splits(texts)
    assert char_class_result == regex_result


def test_character_class_split_matches_regex_for_all_code_points(splits):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    char_class_result, regex_result = splits([all_chars])
    assert char_class_result == regex_result


def test_character_classes_match_tiktoken_for_all_code_points():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    encoding_kwargs = {"mergeable_ranks": SINGLE_BYTES, "special_tokens": {}}
    for pattern in r"\p{L}", r"\p{N}", r"\s":
        reference_encode = tiktoken.Encoding(
            "bytes", pat_str=pattern, **encoding_kwargs
        ).encode_ordinary
        ids = byte_bpe.ByteBpe(SINGLE_BYTES, pattern).encode(
            TextBatch(pa.array([all_chars]))
        )
        assert np.array_equal(ids.values, reference_encode(all_chars))


def test_encoding_matches_tiktoken_for_recent_unicode_letters_and_digits(
    vocabulary, library
):
    texts = [
        f"a{char}'s {char}1 日{char}本" for char in "\u0c5c\ua7ce\U00011de0\U000323b0"
    ] + ["a's"]
    ids = vocabulary.encode(TextBatch(pa.array(texts)))
    assert ids.to_lists().to_pylist() == list(map(library, texts))


def test_rejects_pattern_with_capturing_group():
    with pytest.raises(ValueError, match="capturing group"):
        byte_bpe.ByteBpe(SINGLE_BYTES, "'(s|t)|.")


def test_full_cache_does_not_affect_encoding(library, monkeypatch):
    monkeypatch.setattr("tillstar.llm.piece_cache._ENTRIES", 200)
    vocabulary = byte_bpe.multilingual_vocabulary()
    for text in [prose(seed // 2) for seed in range(20)] + [prose(0, 2000)] * 2:
        assert vocabulary.encode(
            TextBatch(pa.array([text]))
        ).values.tolist() == library(text)


def test_allows_sparse_ranks_and_rejects_unknown_ids():
    sparse_vocabulary = byte_bpe.ByteBpe(SINGLE_BYTES | {b"aa": 300})
    ids = sparse_vocabulary.encode(TextBatch(pa.array(["aaa"])))
    assert (
        ids.values.tolist() == [300, 97]
        and sparse_vocabulary.decode(ids).values.tobytes() == b"aaa"
    )
    with pytest.raises(ValueError, match="not in the vocabulary"):
        sparse_vocabulary.decode(Ragged(np.array([256]), np.array([0, 1])))


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 10_000,
        prose(1, 400_000),
        "same",
        "same",
    ]
    docs = create_documents_df(spark, texts, [*range(len(texts) - 2), None, None])
    encoded_df = byte_bpe.encode_documents(
        with_conflicting_columns(docs, "token_ids"), vocabulary
    )
    rows = collect_sorted_by_id(byte_bpe.decode_documents(encoded_df, vocabulary))
    assert [row.token_ids for row in rows] == [library(text or "") for text in texts]
    assert [bytes(row.decoded).decode() for row in rows] == [
        text or "" for text in texts
    ]
    assert all(row.lossless for row in rows) and preserves_conflicting_columns(rows)
    assert (
        byte_bpe.encode_documents(create_documents_df(spark, []), vocabulary).collect()
        == []
    )


def test_sample_document_digests_match_reference(spark, data_dir, library):
    def compute_digests(row) -> tuple:
        ids = np.array(library(row.text), "<u4")
        return (
            row.doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(row.text.encode()).hexdigest(),
        )

    sf_dir = str(data_dir / "sf0.001")
    expected = list(
        map(compute_digests, collect_sorted_by_id(read_documents(spark, sf_dir)))
    )
    assert collect_sorted_by_id(byte_bpe.bpe_round_trip(spark, sf_dir)) == expected
