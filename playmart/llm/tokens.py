"""Encode texts as token ids with a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playmart.llm.batches import Texts

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_WORD_CACHE_SIZE = 400_000
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"
_PROBE_TEXT = " It's  TWO\twords,\n\n12 more: Déjà vu?! "


def default_tokenizer_file() -> str:
    """Return the default vocabulary's path, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Encode each text as the bytes of an ``id_type`` array of token ids, without special tokens.

    The file is read at construction and serialised with the encoder. A probe text detects
    tokenizers that ignore case and whitespace and split letters from punctuation. For those, each
    distinct word is encoded only once per task, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str, id_type: np.dtype):
        self._id_type = id_type
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def __call__(self, texts: Texts) -> list[bytes]:
        return (
            self._word_by_word(texts)
            if self._goes_by_words
            else list(map(self._whole, texts))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_words(self) -> bool:
        has_pre_tokenizer = self._tokenizer.pre_tokenizer is not None
        return has_pre_tokenizer and self._word_by_word([_PROBE_TEXT]) == [
            self._whole(_PROBE_TEXT)
        ]

    @cached_property
    def _ids_of_letters(self) -> Callable[[str], bytes]:
        """A cached encoder for lowercase Latin words, which need no normalising or splitting."""
        model = self._tokenizer.model
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        alphabet = {
            point: pre_tokenize(chr(point))[0][0]
            for point in range(256)
            if chr(point).islower()
        }

        def encode(letters: str) -> bytes:
            ids = [token.id for token in model.tokenize(letters.translate(alphabet))]
            return np.array(ids, self._id_type).tobytes()

        return lru_cache(_WORD_CACHE_SIZE)(encode)

    @cached_property
    def _ids_of_word(self) -> Callable[[str], bytes]:
        return lru_cache(_WORD_CACHE_SIZE)(self._whole)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self._id_type).tobytes()

    def _word_by_word(self, texts: Texts) -> list[bytes]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        encoded = words.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(
            encoded.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        letter_ids = _encode_words(
            pc.utf8_lower(letters).fill_null(""), self._ids_of_letters
        )
        remainder_ids = _encode_words(
            pc.coalesce(punctuation, encoded.dictionary), self._ids_of_word
        )
        ids = pc.binary_join_element_wise(letter_ids, remainder_ids, b"").take(
            encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()


def _encode_words(words: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return pa.array(list(map(encode, distinct_words)), pa.binary()).take(
        encoded.indices
    )
