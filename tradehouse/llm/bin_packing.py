"""Per-partition bin packing: best-fit decreasing and a lower bound that can prove it optimal."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tradehouse.llm.batches import sizes_to_offsets

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, assigning items longest first to the fullest bin they fit in."""
    bin_ids = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = num_bins = (
        0  # Bit r of the mask is set if some bin has exactly r units free
    )
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        bin_ids[item_index] = bin_id
    return bin_ids


def bin_count_lower_bound(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the number of bins, given ascending lengths and their counts.

    A dual feasible function maps lengths so that any items that fit in a bin still fit. The mapped
    total divided by the capacity is then a lower bound. This uses the functions of Fekete and
    Schepers (2001): for each threshold, shorter items count as zero, items that leave less free
    space than the threshold count as a full bin, and the rest are either unchanged or rounded by
    a staircase function with k steps.
    """
    thresholds = np.append(lengths[2 * lengths <= capacity], 0)
    low = np.searchsorted(lengths, thresholds)
    high = np.searchsorted(lengths, capacity - thresholds, "right")
    full_bins = counts.sum() - sizes_to_offsets(counts)[high]

    def compute_bound(mapped_lengths: np.ndarray, mapped_capacity: int) -> int:
        prefix_sums = sizes_to_offsets(mapped_lengths * counts)
        return int(
            (
                full_bins - (prefix_sums[low] - prefix_sums[high]) // mapped_capacity
            ).max()
        )

    def round_to_steps(k: int) -> np.ndarray:
        steps, remainder = np.divmod(lengths * (k + 1), capacity)
        return steps * np.where(remainder == 0, k, k + 1)

    step_bounds = (
        compute_bound(round_to_steps(k), k * (k + 1))
        for k in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1)
    )
    return max(compute_bound(lengths, capacity), *step_bounds)
