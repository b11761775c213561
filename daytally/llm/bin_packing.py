"""Best-fit decreasing bin packing for a single partition, and a lower bound on the number of bins required."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin index, placing items longest first into the fullest bin they fit in."""
    bin_ids = np.zeros(len(lengths), np.int64)
    num_bins = 0
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while at least one bin has a remaining capacity of exactly r.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        bin_ids[item] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the best bound from the dual-feasible functions of Fekete and Schepers (Math. Programming 91, 2001).

    A dual-feasible function maps lengths so that items that fit in a bin still fit, so the mapped total gives a
    lower bound. One family maps items below a threshold to zero and items above `capacity - threshold` to a full
    bin. The other rounds down to multiples of 1/k of a bin. Every composition of the two is evaluated.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    k = np.arange(1, _ROUNDING_STEPS + 1)[:, None]
    rounded = np.where(
        sizes * (k + 1) % capacity == 0,
        sizes * k,
        sizes * (k + 1) // capacity * capacity,
    )
    mapped_sizes = np.vstack([sizes, rounded])
    mapped_capacity = np.vstack([[capacity], k * capacity])

    threshold = np.arange(1, (capacity + 1) // 2 + 1)
    prefix_sums = np.cumsum(mapped_sizes * counts, axis=1)
    num_large_items = len(lengths) - np.cumsum(counts)[capacity - threshold]
    medium_item_total = (
        prefix_sums[:, capacity - threshold] - prefix_sums[:, threshold - 1]
    )
    return int((num_large_items - (-medium_item_total // mapped_capacity)).max())
