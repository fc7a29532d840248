"""Batch text tokenization using the ``tokenizers`` library."""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillstar.llm.arrays import Ragged, TextBatch
from tillstar.llm.piece_cache import PieceCache, join_pieces

_WORDS_PER_CALL = 200
_SEPARATOR = b" \x01 "


class ChunkTokenizer:
    """A broadcastable tokenizer loaded from a file. No special tokens are added.

    Set ``drops_white_space`` if the tokenizer splits on whitespace and discards it. Each
    distinct word is then tokenized once, which produces the same ids about ten times faster.
    """

    def __init__(self, path: str, drops_white_space: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._drops_white_space = drops_white_space
        self._words = PieceCache()
        self.id_count = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.id_type = np.min_scalar_type(self.id_count - 1)

    def encode(self, texts: TextBatch) -> Ragged:
        if not self._drops_white_space:
            raw_texts = texts.strings.cast(pa.binary()).to_pylist()
            packed = [self._ids(text).tobytes() for text in raw_texts]
            return Ragged.from_binary(pa.array(packed, pa.binary()), self.id_type)
        dict_encoded = texts.words.to_binary().dictionary_encode()
        packed = self._words.packed_ids(dict_encoded.dictionary, self._encode_words)
        return join_pieces(
            packed, dict_encoded.indices, texts.words.bounds, self.id_type
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: bytes) -> np.ndarray:
        # Unlike ``encode``, this call does not track offsets. A single-item batch uses one thread.
        texts = [text.decode(errors="replace")]
        [encoding] = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, self.id_type)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield packed ids per word, joining words with a separator to amortize call overhead."""
        sep_ids = self._ids(_SEPARATOR)
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            ids = self._ids(_SEPARATOR.join([*batch, b""]))
            ends = (
                (np.flatnonzero(ids == sep_ids) * ids.itemsize).tolist()
                if len(sep_ids) == 1
                else []
            )
            if len(ends) == len(batch):
                packed, starts = ids.tobytes(), [
                    0,
                    *(end + ids.itemsize for end in ends),
                ]
                yield from [packed[start:end] for start, end in zip(starts, ends)]
            else:
                yield from (self._ids(word).tobytes() for word in batch)
