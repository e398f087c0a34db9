"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, ..., start + size - 1`` of every range."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment as int64. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by ``is_run_start``."""
    starts = np.flatnonzero(is_run_start)
    return (
        starts,
        np.concatenate([starts[1:], [len(is_run_start)]])[: len(starts)] - starts,
    )


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mark which of ``size`` positions are covered by an interval. Intervals may overlap."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def valid_window_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the start positions whose window fits within a single segment."""
    starts = offsets[:-1]
    return interval_mask(
        starts, np.maximum(starts, offsets[1:] - window + 1), offsets[-1]
    )


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative keys and return them with their original indices.

    Sorting keys with their index packed into the low bits is several times faster than ``argsort``.
    """
    keys, index_bits = keys.astype(np.int64, copy=False), len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64) + GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def ngram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of the ``size``-gram at each position, zero-padding the end."""
    padded = np.zeros(len(symbols) + size - 1, np.uint64)
    padded[: len(symbols)] = symbols
    hashes, length = padded, 1
    for bit in f"{size:b}"[1:]:
        hashes = hashes[:-length] * pow(GOLDEN, length, 2**64) + hashes[length:]
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN + padded[length:]
            length += 1
    return hashes
