"""Suffix array and longest common prefix (LCP) array construction for one shard's text."""

import numpy as np

from tallyhouse.llm.arrays import run_start_mask, find_runs, sort_with_indices
from tallyhouse.llm.texts import sliding_uint64


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix start positions, sorted by their first ``depth`` symbols, then by position.

    Uses prefix doubling as in Larsson and Sadakane (Faster Suffix Sorting, 2007). Each pass doubles
    the sorted depth by ordering tied suffixes by the ranks that follow their common prefix, and
    skips singleton groups. All unresolved groups are handled in a single sort.
    """
    size = len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    sorted_depth = max(1, min(depth, (63 - size.bit_length()) // symbol_bits))
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(sorted_depth, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(sorted_depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.min_scalar_type(size + 1))
    slots = suffixes = np.arange(size)
    while len(slots):
        keys, order = sort_with_indices(keys)
        suffix_array[slots] = suffixes = suffixes[order]
        if sorted_depth >= depth:
            break
        is_run_start = run_start_mask(keys)
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start) + 1
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        slots = slots[tied]
        suffixes = suffixes[tied]
        step = min(sorted_depth, depth - sorted_depth)
        keys = np.cumsum(is_run_start[tied]) * (size + 1) + ranks.take(
            suffixes + step, mode="clip"
        )
        sorted_depth += step
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the array, capped at ``depth`` bytes.

    As in Kasai et al. (Linear-Time Longest-Common-Prefix Computation, 2001), suffixes are visited
    in text order and reuse the previous LCP minus one. That value is exact when the predecessor
    also advances by one byte, so only the remaining suffixes are compared directly.
    """
    size = len(suffix_array)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessor) == 1) & (
        data == data.take(predecessor, mode="clip")
    )[:-1]
    run_starts, run_lengths = find_runs(~is_reducible)
    lcp = _match_lengths(data, run_starts, predecessor[run_starts], run_lengths + depth)
    return np.minimum(
        np.repeat(run_starts + lcp, run_lengths)[suffix_array] - suffix_array, depth
    )


def _match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing 8 bytes first and doubling each step."""
    blocks = sliding_uint64(data).copy()
    max_lengths = np.minimum(max_lengths, len(data) - np.maximum(left, right))
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths)
    n_compared = 0
    while len(active):
        offsets = np.arange(n_compared, 2 * n_compared + 8, 8)
        diff = blocks.take(left[active, None] + offsets, mode="clip")
        diff ^= blocks.take(right[active, None] + offsets, mode="clip")
        mismatches = diff.view(np.uint8) != 0
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lengths[active] = n_compared + np.where(
            has_mismatch, first_mismatch, mismatches.shape[1]
        )
        n_compared += mismatches.shape[1]
        active = active[~has_mismatch & (n_compared < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
