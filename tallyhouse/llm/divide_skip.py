"""T-occurrence search with DivideSkip.

Li, Lu and Lu, Efficient Merging and Filtering Algorithms for Approximate String Searches, 2008.
"""

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from math import log2

import numpy as np

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    expand_ranges,
    find_runs,
    segment_sums,
)

# The paper's coefficient: the cost of a binary search probe relative to a heap operation.
_PROBE_COST = 0.002


class InvertedIndex:
    """Maps each token in a block of sets to a sorted posting list of set indices."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        self.size = len(offsets) - 1
        self.holders = np.repeat(np.arange(self.size), np.diff(offsets))[order]
        self.starts, self.lengths = find_runs(run_start_mask(tokens[order]))
        self.tokens = tokens[order[self.starts]]
        # Encode all posting lists as one sorted array so a single call can probe many of them.
        self.entries = np.repeat(self.starts, self.lengths) * self.size + self.holders

    def search(self, query: np.ndarray, required_overlap: np.ndarray) -> np.ndarray:
        """Return each set index ``i`` whose set has at least ``required_overlap[i]`` query tokens."""
        list_ids = np.searchsorted(self.tokens, query)
        list_ids = list_ids[self.tokens.take(list_ids, mode="clip") == query]
        is_eligible = required_overlap <= len(list_ids)
        if not is_eligible.any():
            return np.zeros(0, np.int64)
        list_ids = list_ids[np.argsort(self.lengths[list_ids])]
        min_overlap = int(required_overlap[is_eligible].min())
        num_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * log2(self.lengths[list_ids[-1]]) + 1)),
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - num_long])

        postings = self.holders[
            expand_ranges(self.starts[short_lists], self.lengths[short_lists])
        ]
        offsets = sizes_to_offsets(
            segment_sums(
                is_eligible[postings], sizes_to_offsets(self.lengths[short_lists])
            )
        ).tolist()
        postings = postings[is_eligible[postings]].tolist()
        merged = merge_skip(
            [postings[start:end] for start, end in pairwise(offsets)],
            min_overlap - num_long,
        )
        candidates, counts = np.array(list(merged), np.int64).reshape(-1, 2).T

        probes = self.starts[long_lists, None] * self.size + candidates
        hits = (
            self.entries.take(np.searchsorted(self.entries, probes), mode="clip")
            == probes
        )
        return candidates[counts + hits.sum(axis=0) >= required_overlap[candidates]]


def merge_skip(lists: list[list[int]], min_count: int) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value found in at least ``min_count`` sorted lists.

    When the smallest value occurs too few times, ``min_count - 1`` lists skip ahead to the next
    value on the heap.
    """
    num_lists = len(lists)
    heap = [
        values[0] * num_lists + list_id
        for list_id, values in enumerate(lists)
        if values
    ]
    heapify(heap)
    while len(heap) >= min_count:
        smallest, popped = heap[0] // num_lists, []
        while heap and heap[0] // num_lists == smallest:
            popped.append(heappop(heap) % num_lists)
        if len(popped) >= min_count:
            yield smallest, len(popped)
            target = smallest + 1
        else:
            popped += [
                heappop(heap) % num_lists for _ in range(min_count - 1 - len(popped))
            ]
            target = heap[0] // num_lists
        for list_id in popped:
            values = lists[list_id]
            if values[-1] >= target:
                heappush(
                    heap, values[bisect_left(values, target)] * num_lists + list_id
                )
