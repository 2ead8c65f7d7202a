"""Bin packing within a single task: best-fit decreasing and a lower bound on the number of bins."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

from homeworth.llm.arrays import lengths_to_offsets

_STAIRCASES = 32


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin it fits in, and return the zero-based bin ids."""
    bin_ids = np.empty(len(lengths), np.int64)
    n_bins = 0
    free_capacities = []
    bins_by_free_capacity = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect_left(free_capacities, length)
        if index == len(free_capacities):
            bin_id = n_bins
            free_capacity = capacity
            n_bins = n_bins + 1
        else:
            free_capacity = free_capacities[index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[index]
        bin_ids[item] = bin_id
        if not bins_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual-feasible functions (Fekete and Schepers, 2001).

    These functions transform lengths so that items that fit in a bin together still do, so the transformed total also
    gives a bound. Two families are composed: for each threshold, items below it count as zero and items that leave
    less free capacity than it count as a full bin; the rest are unchanged or rounded down by a k-step function.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = sizes[: capacity // 2 + 1]
    n_full_bins = len(lengths) - lengths_to_offsets(counts)[capacity - thresholds + 1]
    transforms = [(sizes, capacity)]
    for k in range(1, _STAIRCASES + 1):
        steps, remainders = np.divmod((k + 1) * sizes, capacity)
        transforms.append(
            (np.where(remainders == 0, k * sizes, steps * capacity), k * capacity)
        )

    def compute_bound(transformed_sizes: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = lengths_to_offsets(counts * transformed_sizes)
        return int(
            (
                n_full_bins
                - (prefix_sums[thresholds] - prefix_sums[capacity - thresholds + 1])
                // scaled_capacity
            ).max()
        )

    return max(compute_bound(*transform) for transform in transforms)


def repack_unfilled(
    lengths: np.ndarray, bin_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Repack the items in partially filled bins, unless doing so would use more bins.

    The returned bin ids are renumbered from fullest to emptiest.
    """
    loads = np.bincount(bin_ids, lengths)
    in_unfilled_bin = loads[bin_ids] < capacity
    repacked_ids = best_fit_decreasing(lengths[in_unfilled_bin], capacity)
    if len(np.unique(repacked_ids)) <= len(np.unique(bin_ids[in_unfilled_bin])):
        bin_ids = bin_ids.copy()
        bin_ids[in_unfilled_bin] = len(loads) + repacked_ids
    return np.argsort(np.argsort(-np.bincount(bin_ids, lengths), kind="stable"))[
        bin_ids
    ]


def offsets_in_bins(lengths: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    """Return each item's start offset within its bin, with items laid out contiguously from 0, longest first."""
    order = np.lexsort([-lengths, bin_ids])
    global_offsets = lengths_to_offsets(lengths[order])[:-1]
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = (
        global_offsets - global_offsets[np.searchsorted(bin_ids[order], bin_ids[order])]
    )
    return offsets
