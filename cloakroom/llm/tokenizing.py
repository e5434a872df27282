"""Encoding of texts as token IDs with a pretrained tokenizer."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cloakroom.llm.support.words import lengths_to_offsets, split_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_REMEMBERED_BYTES = 64 * 1024 * 1024
_WORDS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a `tokenizers` JSON file, defaulting to the word vocabulary in `TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Path(path).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts exactly as a `tokenizers` definition does, without adding special tokens.

    If the tokenizer ignores whitespace, a text's token IDs are the concatenated IDs of its words.
    In that case each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, or an empty list for a null text."""
        if not self._ignores_white_space:
            return pa.array(
                [self._ids_of(text or "") for text in texts.to_pylist()],
                _TOKEN_IDS_TYPE,
            )
        words = split_words(texts)
        ids_by_word = self._encode_vocabulary(words.vocabulary).take(words.codes)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.bounds), ids_by_word.values
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_white_space(self) -> bool:
        sample_text = " One two,\t, 3\r\n4  's \x0b\x0c"
        concatenated_ids = [
            token for word in sample_text.split() for token in self._ids_of(word)
        ]
        return self._ids_of(sample_text) == concatenated_ids

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _encode_vocabulary(self, vocabulary: pa.BinaryArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))

        new_words = [
            word.decode(errors="replace")
            for word in uncached.to_numpy(zero_copy_only=False)
        ]
        new_ids = [
            self._encode_words(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoded.ids, np.int32)
        )
