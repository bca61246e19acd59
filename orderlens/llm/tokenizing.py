"""Batch tokenization of texts inside a Spark task."""

import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderlens.errors import ConfigurationError
from orderlens.llm.text_arrays import counts_to_offsets

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_ID_LISTS = pa.list_(pa.uint32())
_TEXTS_PER_CALL = 256
_MAX_REMEMBERED_WORDS = 3 << 19

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?")*#$%&'
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE = f" One twoFold,\tthree's\n\n4 5  é. Straße?! {_LATIN_LETTERS}{_PUNCTUATION} "


def read_tokenizer(path: str | None = None) -> str:
    """Read the tokenizer's JSON definition from ``path``, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The definition is read on the driver and sent to the executors, so they need no copy of the file.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "give the path of a tokenizer, or set TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Encodes full texts as token ids, without adding special tokens.

    A tokenizer that drops whitespace encodes each word independently. In that case token ids are cached per word
    and only cache misses are tokenized. If word-level encoding produces different ids for a probe text, the encoder
    falls back to tokenizing full texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._tokenize = self.tokenizer.model.tokenize
        self._spellings = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LATIN_LETTERS
        }
        self._ids_of_ending = lru_cache(maxsize=1024)(self._ids_of_text)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LISTS)
        self.works_by_word = self._ids_of_text(_PROBE) == list(
            chain(*map(self._ids_of_word, _PROBE.split()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset. The last offset is the total token count."""
        if not self.works_by_word:
            id_lists = _encode_id_lists(self._ids_of_text, texts)
            return id_lists.flatten().to_numpy(), counts_to_offsets(
                id_lists.value_lengths().to_numpy()
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = words.flatten().dictionary_encode()
        id_lists = self._remembered_ids(encoded.dictionary).take(encoded.indices)
        word_offsets = counts_to_offsets(words.value_lengths().to_numpy())
        return (
            id_lists.flatten().to_numpy(),
            counts_to_offsets(id_lists.value_lengths().to_numpy())[word_offsets],
        )

    def _ids_of_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _ids_of_word(self, word: str) -> list[int]:
        """Encode a word. Plain words bypass the normalizer and pre-tokenizer, which cost more than the model itself."""
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._ids_of_text(word)
        letters, suffix = match.groups()
        return [
            token.id for token in self._tokenize(letters.translate(self._spellings))
        ] + self._ids_of_ending(suffix)

    def _remembered_ids(self, words: pa.Array) -> pa.Array:
        """Return token ids for the distinct ``words`` via the cache. On overflow, evict all other words."""
        indices = pc.index_in(self._words, words)
        hit_indices = indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices] = False
        new_ids = _encode_id_lists(self._ids_of_word, new_words := words.filter(is_new))
        combined_ids = pa.concat_arrays(
            [self._word_ids.filter(indices.is_valid()), new_ids]
        )
        ids = combined_ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)]))
        )

        if len(self._words) + len(new_words) > _MAX_REMEMBERED_WORDS:
            self._words, self._word_ids = words, ids
        else:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return ids


def _encode_id_lists(encode: Callable[[str], list[int]], texts: pa.Array) -> pa.Array:
    """Return the token ids of each text, encoding in chunks to limit the Python lists held in memory."""
    chunks = (
        texts.slice(start, _TEXTS_PER_CALL)
        for start in range(0, len(texts) + 1, _TEXTS_PER_CALL)
    )
    return pa.concat_arrays(
        [pa.array(list(map(encode, chunk.to_pylist())), _ID_LISTS) for chunk in chunks]
    )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that its tasks share the word cache."""
    return Encoder(definition)
