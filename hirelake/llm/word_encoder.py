"""Batch-encode texts to a tokenizer's exact token IDs, tokenizing each distinct word only once."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hirelake.llm.batches import to_list_array

_PROBE_TEXT = " \tWord  by\nWORD, \v\f1 2. it's Café?!#$%&*.,:;\r\n"
_PUNCTUATION_PATTERN = "[!#$%&*,.:;?]"
_SEPARATOR = "~"
_WORDS_PER_CALL = 256

# Maximum size of the word cache. It keeps the first words seen, which tend to be the most common.
REMEMBERED_WORDS = 400_000


class WordEncoder:
    """Encodes word by word if a probe shows that the tokenizer ignores whitespace and case."""

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator = self._ids(_SEPARATOR)
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))
        self.by_word = len(self.separator) == 1 and np.array_equal(
            next(self._word_by_word(pa.array([_PROBE_TEXT]))), self._ids(_PROBE_TEXT)
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return an iterator over each text's token IDs, as little-endian uint32 arrays."""
        if self.by_word:
            return self._word_by_word(texts)
        return (self._ids(text.as_py()) for text in texts)

    def _word_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, word_indices = _dictionary_encode_words(texts)
        parts, part_indices = _dictionary_encode_words(_normalize_words(words))
        ids = _expand_to_token_ids(
            word_indices, _expand_to_token_ids(part_indices, self._looked_up(parts))
        )
        return iter(np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1]))

    def _looked_up(self, words: pa.Array) -> pa.ListArray:
        """Look up the token IDs of distinct words, encoding only the cache misses."""
        encoded = pa.concat_arrays([self.known, words]).dictionary_encode()
        batch_starts = range(len(self.known), len(encoded.dictionary), _WORDS_PER_CALL)
        new_ids = (
            self._each(encoded.dictionary.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        )
        ids = pa.concat_arrays([self.known_ids, *new_ids])
        indices = encoded.indices[len(self.known) :]
        self.known, self.known_ids = (
            encoded.dictionary[:REMEMBERED_WORDS],
            ids[:REMEMBERED_WORDS],
        )
        return ids.take(indices)

    def _each(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token IDs, using a single tokenizer call for speed.

        Falls back to one call per word if any word contains the separator.
        """
        words = words.to_numpy(zero_copy_only=False)
        joined_ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        word_ends = np.flatnonzero(joined_ids == self.separator)
        if len(word_ends) == len(words):
            return to_list_array(
                np.delete(joined_ids, word_ends), np.diff(word_ends, prepend=-1) - 1
            )
        ids_per_word = [self._ids(word) for word in words]
        return to_list_array(
            np.concatenate(ids_per_word), [len(ids) for ids in ids_per_word]
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, "<u4")


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Split on whitespace and return the distinct words and each text's dictionary indices."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    return encoded.dictionary, pa.ListArray.from_arrays(words.offsets, encoded.indices)


def _expand_to_token_ids(
    indices: pa.ListArray, token_ids: pa.ListArray
) -> pa.ListArray:
    """Map each list of dictionary indices to the concatenated token IDs of those entries."""
    gathered = token_ids.take(indices.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.values
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase simple words and split off trailing punctuation, e.g. "Word," to "word ,".

    Other words are passed to the tokenizer unchanged.
    """
    is_simple = pc.match_substring_regex(
        words, rf"^[\p{{Ll}}A-Z]+{_PUNCTUATION_PATTERN}*$"
    )
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words), f"{_PUNCTUATION_PATTERN}+", r" \0"
    )
    return pc.if_else(is_simple, normalized, words)
