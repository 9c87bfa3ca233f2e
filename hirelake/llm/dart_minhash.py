"""Weighted word shingle sets, DartMinHash signatures and exact weighted Jaccard similarity.

Each element has a weight-by-time plane divided into unit regions. Each region contains a
Poisson-distributed number of darts, whose positions and signature coordinates are derived from a
hash of the element and region. A dart hits a set if it lies below the element's weight in that set,
and each coordinate keeps its earliest hit. The probability that two signatures match at a
coordinate equals the weighted Jaccard similarity of their sets.

Darts are generated only until every coordinate is hit, so k coordinates for n words cost about
O(k log k + n) instead of O(kn). Weights are at least 1, so a single region size is sufficient.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hirelake.llm.batches import explode_indices
from hirelake.llm.hashing import (
    GOLDEN_GAMMA,
    combine_hashes,
    hash_strings,
    mix64,
    split_words,
)

# Inverse CDF of Poisson(1): maps 16 random bits to the number of darts in a region.
_DART_COUNT_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(n) for n in range(12)]),
    (np.arange(65536) + 0.5) / 65536,
).astype(np.int8)

_LOW_16_BITS_MASK = np.uint64(0xFFFF)


class WeightedSet(NamedTuple):
    """Distinct hashed `elements` in ascending order, and their `weights`."""

    elements: np.ndarray
    weights: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> list[WeightedSet]:
    """Build a weighted set of `width`-word shingles for each text.

    A shingle that occurs n times has weight 1 + ln n, which keeps frequently repeated lines from
    dominating. A text with fewer than `width` words, even an empty one, yields a single shingle.
    """
    words, row_indices = split_words(texts)
    boundaries = np.searchsorted(row_indices, np.arange(1, len(texts)))
    shingle_sets = []
    for hashes in np.split(hash_strings(words), boundaries):
        n_shingles = max(len(hashes) - width + 1, 1)
        shingles = np.zeros(n_shingles, np.uint64)
        for offset in range(min(width, len(hashes))):
            shingles = shingles * GOLDEN_GAMMA + hashes[offset : offset + n_shingles]
        elements, counts = np.unique(mix64(shingles), return_counts=True)
        shingle_sets.append(WeightedSet(elements, 1 + np.log(counts)))
    return shingle_sets


def similarity(one: WeightedSet, other: WeightedSet) -> float:
    """Compute weighted Jaccard similarity: sum of minimum weights over sum of maximum weights."""
    indices = np.searchsorted(other.elements, one.elements) % len(other.elements)
    is_shared = other.elements[indices] == one.elements
    overlap = np.minimum(
        one.weights[is_shared], other.weights[indices[is_shared]]
    ).sum()
    return float(overlap / (one.weights.sum() + other.weights.sum() - overlap))


def compute_signature(shingles: WeightedSet, size: int) -> np.ndarray:
    """Return the hash of the earliest dart that hits the set for each of `size` coordinates."""
    # This limit fills all coordinates for about 90% of sets. The rest retry with it doubled.
    time_limit = size * (math.log(size) + 2.3) / shingles.weights.sum()
    while True:
        darts, times = _find_dart_hits(shingles, time_limit)
        coordinates = (
            (darts & _LOW_16_BITS_MASK) * np.uint64(size) >> np.uint64(16)
        ).view(np.int64)
        min_times = np.full(size, np.inf)
        np.minimum.at(min_times, coordinates, times)
        if min_times.max() < np.inf:
            is_earliest = times == min_times[coordinates]
            signature = np.empty(size, np.uint64)
            signature[coordinates[is_earliest]] = darts[is_earliest]
            return signature
        time_limit *= 2


def compute_band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one hash per LSH band for each row of `signatures`."""
    return mix64(signatures.reshape(len(signatures), n_bands, -1).sum(axis=2)).view(
        np.int64
    )


def _find_dart_hits(
    shingles: WeightedSet, time_limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and times of all darts that hit the set before `time_limit`."""
    element_idx, level = explode_indices(np.ceil(shingles.weights).astype(np.int64))
    n_periods = math.ceil(time_limit)
    strips = combine_hashes(shingles.elements[element_idx], level)
    regions = combine_hashes(strips[:, None], np.arange(n_periods)).ravel()
    region_idx, dart_idx = explode_indices(
        _DART_COUNT_TABLE[(regions & _LOW_16_BITS_MASK).view(np.int64)]
    )
    darts = combine_hashes(regions[region_idx], dart_idx)

    strip_idx, period = np.divmod(region_idx, n_periods)
    times = period + (darts >> np.uint64(32)) / 2**32
    heights = (darts >> np.uint64(16) & _LOW_16_BITS_MASK) / 2**16
    is_hit = (times < time_limit) & (
        heights < (shingles.weights[element_idx] - level)[strip_idx]
    )
    return darts[is_hit], times[is_hit]
