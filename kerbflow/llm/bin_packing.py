"""Bin packing using the Martello and Toth (1990) reduction, followed by best-fit decreasing.

One item set *dominates* another if the latter can be partitioned into subsets that are each no
larger than a distinct item of the former. A set that dominates all others containing a given item
is part of an optimal packing, so its bin can be fixed. Items of equal size are interchangeable, so
the algorithms operate on counts per size.
"""

from collections import Counter
from itertools import chain

import numpy as np

from kerbflow.llm.support import arrays

Bin = tuple[int, ...]


def assign_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within the bin. Equal sizes keep their order."""
    if len(sizes) and not 1 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"Every size must be from 1 to {capacity}.")
    fixed_bins, remaining_counts = reduce_by_dominance(
        np.bincount(sizes, minlength=capacity + 1)
    )
    bins = fixed_bins + best_fit_decreasing(remaining_counts)

    bin_offsets = arrays.lengths_to_offsets(np.fromiter(map(len, bins), np.int64))
    slot_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_bins = arrays.offsets_to_parent_indices(bin_offsets)
    slot_offsets = arrays.lengths_to_offsets(slot_sizes)
    slots = np.empty(len(sizes), np.int64)
    slots[np.argsort(sizes, kind="stable")] = np.argsort(slot_sizes, kind="stable")
    return (
        slot_bins[slots],
        (slot_offsets[:-1] - slot_offsets[bin_offsets[slot_bins]])[slots],
    )


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[Bin], np.ndarray]:
    """Return the dominating bins of up to three items and the counts of the remaining items.

    ``counts[size]`` is the number of items of that size, for sizes from 0 to the bin capacity.
    """
    counts = counts.copy()
    capacity = len(counts) - 1
    fixed_bins = []
    for size in np.flatnonzero(counts)[::-1].tolist():
        while counts[size]:
            counts[size] -= 1
            dominating_items = _find_dominating_items(counts, capacity - size)
            counts[size] += 1
            if dominating_items is None:
                break
            # Removing items only eliminates candidates, so the set dominates until it is exhausted.
            required = Counter((size, *dominating_items))
            n_bins = int(
                min(counts[item_size] // count for item_size, count in required.items())
            )
            for item_size, count in required.items():
                counts[item_size] -= n_bins * count
            fixed_bins += [(size, *dominating_items)] * n_bins
    return fixed_bins, counts


def _find_dominating_items(counts: np.ndarray, free_space: int) -> Bin | None:
    """Return up to two unassigned items dominating every set that fits ``free_space``, or None."""
    sizes = np.flatnonzero(counts[: free_space + 1])
    if not len(sizes):
        return ()
    largest = int(sizes[-1])
    if largest == free_space:
        return (largest,)
    items = np.repeat(sizes, np.minimum(counts[sizes], 3))
    if len(items) >= 3 and items[:3].sum() <= free_space:
        return None

    # At most two items fit. Pair each item with the largest equal or smaller item that also fits.
    smaller = (
        np.minimum(
            items.searchsorted(free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    larger = items[smaller >= 0]
    smaller = items[smaller[smaller >= 0]]
    exceeds_largest = larger + smaller > largest
    if not exceeds_largest.any():
        return (largest,)
    if larger[-1] == largest and smaller[exceeds_largest].max() == smaller[-1]:
        return (largest, int(smaller[-1]))
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[Bin]:
    """Assign each item, in decreasing size order, to the fullest bin that can hold it."""
    capacity = len(counts) - 1
    bins: list[list[int]] = []
    bins_by_free_space: list[list[list[int]]] = [[] for _ in counts]
    # Bit r is set while at least one bin has exactly r units of free space.
    free_space_mask = 0
    for size in np.repeat(np.arange(len(counts)), counts)[::-1].tolist():
        if feasible_mask := free_space_mask >> size:
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << (free_space - size)
    return list(map(tuple, bins))
