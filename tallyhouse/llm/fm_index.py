"""A compressed FM-index over the words of one shard, with vectorized multi-pattern search.

The wavelet trees are stored level by level, as in Claude, Navarro and Ordóñez, The Wavelet Matrix,
2015. Intervals are two-row arrays of start and end positions.
"""

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets
from tallyhouse.llm.suffix_array import build_suffix_array

SEPARATOR = 0

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class _RankBitVector:
    """A packed bit vector with one bit per symbol and cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones = sizes_to_offsets(np.bitwise_count(self.words)).astype(np.int32)
        self.zeros = len(bits) - int(self.ones[-1])

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions to the next level, for the 0 branch and the 1 branch."""
        word_idx = positions >> 6
        rank1 = self.ones.take(word_idx)
        rank1 += np.bitwise_count(
            self.words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return positions - rank1, self.zeros + rank1


class WaveletTree:
    """Counts occurrences of a symbol in any prefix of a sequence. Frequent symbols get short codes.

    Shannon code lengths keep the average bits per symbol below the entropy plus one.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        _, code_lengths = np.frexp((len(symbols) - 1) // np.maximum(counts, 1))
        self.lengths = (np.maximum(code_lengths, 1) * (counts > 0)).astype(np.int8)
        self.codes = np.zeros(len(counts), np.uint32)
        self.levels = []
        nodes = np.zeros(1, np.uint32)
        for depth in range(self.lengths.max()):
            # Assign leaves to the last nodes of a level so the next level can simply be truncated.
            nodes = np.concatenate([nodes, nodes | (1 << depth)])
            leaves = np.flatnonzero(self.lengths == depth + 1)
            nodes, self.codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
        for depth in range(self.lengths.max()):
            bits = self.codes[symbols] & (1 << depth) != 0
            self.levels.append(_RankBitVector(bits))
            symbols = symbols[np.argsort(bits, kind="stable")]
            symbols = symbols[: counts[self.lengths > depth + 1].sum()]
        root_positions = np.zeros((1, len(counts)), np.int64)
        self.leaf_starts = self._descend(np.arange(len(counts)), root_positions)[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of ``symbols[i]`` before each position in ``positions[:, i]``.

        Each queried symbol must occur in the indexed sequence.
        """
        return self._descend(symbols, positions) - self.leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        order = np.argsort(self.lengths[symbols], kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        codes = self.codes[symbols]
        code_lengths = self.lengths[symbols]
        for depth, level in enumerate(self.levels):
            first_active = np.searchsorted(code_lengths, np.int8(depth), side="right")
            left, right = level.children(positions[:, first_active:])
            positions[:, first_active:] = np.where(
                codes[first_active:] & (1 << depth), right, left
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=1)


class RangeMinimum:
    """A balanced wavelet tree over integers that answers range minimum queries."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for depth in reversed(range(int(values.max()).bit_length())):
            bits = values & (1 << depth) != 0
            self.levels.append(_RankBitVector(bits))
            values = values[np.argsort(bits, kind="stable")]

    def within(self, intervals: np.ndarray) -> np.ndarray:
        min_values = np.zeros(intervals.shape[1], np.int64)
        for level in self.levels:
            left, right = level.children(intervals)
            is_left_empty = left[0] == left[1]
            intervals = np.where(is_left_empty, right, left)
            min_values = 2 * min_values + is_left_empty
        return min_values


class FMIndex:
    """Finds patterns of up to ``depth`` symbols, and the ordinal of their earliest occurrence.

    Neither the text nor its suffix array is stored. The input is a sequence of passages, each
    terminated by ``SEPARATOR``, with an ordinal for every position (smaller means earlier).
    """

    def __init__(self, symbols: np.ndarray, ordinals: np.ndarray, depth: int):
        order = build_suffix_array(symbols, depth)
        self.smaller = sizes_to_offsets(np.bincount(symbols))
        self.preceding = WaveletTree(symbols[order - 1])
        self.oldest = RangeMinimum(ordinals[order])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        ordinals: np.ndarray,
        ends: np.ndarray,
        max_length: int,
    ) -> np.ndarray:
        """Return the length of the longest match ending at each of ``ends``, up to ``max_length``.

        A match counts only if it occurs in the index at an earlier ordinal. ``symbols`` and
        ``ordinals`` describe the streamed passages, encoded in the index's alphabet. Backward search
        is vectorized over all end positions, and each is dropped once its match cannot be extended.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self.smaller[-1]]], len(ends), axis=1)
        for length in range(1, max_length + 1):
            if not len(active):
                break
            starts = ends[active] - length
            prepended = symbols[starts]
            intervals = self.smaller[prepended] + self.preceding.rank(
                prepended, intervals
            )
            matches = (prepended != SEPARATOR) & (intervals[0] < intervals[1])
            matches &= self.oldest.within(intervals) < ordinals[starts]
            active = active[matches]
            intervals = intervals.compress(matches, axis=1)
            lengths[active] = length
        return lengths
