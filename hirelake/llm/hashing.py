"""Vectorized word splitting and 64-bit hashing. Hashes are deterministic across machines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values to decorrelate similar inputs."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with another hash or a counter. The result is order-sensitive."""
    return mix64(
        (hashes + np.uint64(1)) * GOLDEN_GAMMA + values.astype(np.uint64, copy=False)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string, using dictionary encoding to hash each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase and split texts on whitespace, returning all words and their source row indices."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    row_indices = pc.list_parent_indices(word_lists)
    is_nonempty = pc.not_equal(words, "")
    return words.filter(is_nonempty), row_indices.filter(is_nonempty).to_numpy()
