"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best fit decreasing.

Items of equal length are interchangeable, so a packing is a list of patterns, each with a bin
count. Time and memory depend only on the capacity, not on the number of items.

See Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of `bins` identical bins whose `contents` are (length, item count) pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int
    fixed: bool = False


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly the given number of items of each length.

    Fixing a dominant set exhausts a length, and best fit adds at most two patterns per length, so
    the number of patterns is bounded by a small multiple of the capacity.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Fix bins guaranteed to be in some optimal packing, and return them with the remaining counts.

    `counts` is indexed by length, from 0 to the capacity. A dominant set stays dominant as other
    items are removed, so it is fixed as many times as possible. This can make other sets dominant.
    """
    counts, fixed_patterns, previous_count = counts.copy(), [], None
    while len(fixed_patterns) != previous_count:
        previous_count = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                dominant_set := _find_dominant_set(length, counts)
            ):
                contents = tuple(sorted(Counter(dominant_set).items(), reverse=True))
                num_bins = int(min(counts[size] // copies for size, copies in contents))
                for size, copies in contents:
                    counts[size] -= num_bins * copies
                fixed_patterns.append(BinPattern(contents, num_bins, fixed=True))
    return fixed_patterns, counts


def _find_dominant_set(length: int, counts: np.ndarray) -> tuple[int, ...] | None:
    """Return a dominant feasible set of this item and up to two others, or None if none is found."""
    residual = len(counts) - 1 - length
    available_counts = counts[: residual + 1] - (np.arange(residual + 1) == length)
    # No dominance check uses more than three other items, so three copies per length are enough.
    candidates = np.repeat(np.arange(residual + 1), available_counts.clip(0, 3))
    if not len(candidates):
        return (length,)

    longest = int(candidates[-1])
    rest = candidates[:-1]
    if longest == residual or not len(rest) or candidates[:2].sum() > residual:
        return length, longest
    if len(candidates) > 2 and candidates[:3].sum() <= residual:
        return None

    # Two more items can fit, but never three.
    fits_with_longest = rest[rest <= residual - longest]
    if not len(fits_with_longest):
        return (
            (length, longest)
            if _max_pair_sum(candidates, residual) <= longest
            else None
        )
    second = int(fits_with_longest[-1])
    longer = candidates[candidates > second]
    return (
        (length, longest, second)
        if len(longer) < 2 or longer[:2].sum() > residual
        else None
    )


def _max_pair_sum(sorted_lengths: np.ndarray, limit: int) -> int:
    upper_bounds = np.searchsorted(sorted_lengths, limit - sorted_lengths, "right")
    pair_indices = np.minimum(upper_bounds, np.arange(len(sorted_lengths))) - 1
    return (sorted_lengths + sorted_lengths[pair_indices])[pair_indices >= 0].max()


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Pack each item, longest first, into the fullest bin it fits in, grouping identical bins."""
    capacity = len(counts) - 1
    groups = [
        (capacity, (), int(counts.sum()))
    ]  # Sorted (residual capacity, contents, bin count)

    def add_group(
        residual: int, contents: tuple, num_bins: int, length: int, copies: int
    ) -> None:
        if num_bins:
            added = ((length, copies),) if copies else ()
            insort(groups, (residual - length * copies, contents + added, num_bins))

    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            residual, contents, num_bins = groups.pop(bisect_left(groups, (length,)))
            # The selected bin remains the best fit for items of this length until no more fit.
            items_per_bin = residual // length
            filled_bins = min(num_bins, remaining // items_per_bin)
            partial_bin_items = (
                remaining - filled_bins * items_per_bin if filled_bins < num_bins else 0
            )
            add_group(residual, contents, filled_bins, length, items_per_bin)
            add_group(
                residual,
                contents,
                int(partial_bin_items > 0),
                length,
                partial_bin_items,
            )
            add_group(
                residual,
                contents,
                num_bins - filled_bins - (partial_bin_items > 0),
                length,
                0,
            )
            remaining -= filled_bins * items_per_bin + partial_bin_items
    return [
        BinPattern(contents, num_bins) for _, contents, num_bins in groups if contents
    ]
