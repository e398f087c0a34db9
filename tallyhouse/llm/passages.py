"""Co-locate identical text windows without an all-pairs comparison of shards.

A window is a fixed number of bytes or words. Its anchor is the half-window inside it with the
smallest hash (Schleimer et al., Winnowing, 2003), so identical windows have identical anchors. A
cross-shard aggregation finds anchors that occur more than once and assigns each a bucket. Only
windows with those anchors can be duplicates, and all copies of a window go to the same bucket.
This step only generates candidates, with no false negatives; the text indexes built from these
windows confirm the actual duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    GOLDEN,
    ngram_hashes,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    expand_ranges,
    find_runs,
    valid_window_mask,
)
from tallyhouse.llm.shards import Shard, Shards, KeyStats, decode_key_results

# A run of ``count`` consecutive duplicate windows at offset ``start`` in a shard's bytes or words.
REPEATS_SCHEMA = "shard long, start long, count long"
SPANS_TYPE = "array<struct<start: long, end: long>>"
# An anchor is a hot key if it occurs in more than this many contexts, excluding one per shard (e.g.
# a boilerplate line followed by varying text). Its windows are then bucketed individually.
HOT_CONTEXTS = 4096
LOCAL_BUCKET = 0

_BY_WINDOW, _FIRST_PLACE = 1, 2
_FEW_SHARDS_THRESHOLD = 8
_MIN_BUCKETS = 256
# Anchors are selected in chunks small enough to fit in the CPU cache and use 16-bit positions.
_CHUNK_SIZE = 1 << 15

# A shard's bytes or word hashes, and the start offset of each document.
Symbols = tuple[np.ndarray, np.ndarray]


class _Anchors(NamedTuple):
    """Runs of windows sharing an anchor, with the anchor hash and a context hash of the run's ends."""

    starts: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    contexts: np.ndarray


@dataclass(frozen=True)
class Passages:
    """Runs of consecutive windows. When concatenated, passage ``i`` starts at ``offsets[i]``."""

    firsts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, window_starts: np.ndarray, window: int, buckets: np.ndarray | None = None
    ) -> Self:
        """Merge consecutive windows in the same bucket into passages."""
        is_run_start = run_start_mask(window_starts - np.arange(len(window_starts)))
        run_starts, counts = find_runs(
            is_run_start if buckets is None else is_run_start | run_start_mask(buckets)
        )
        return cls(
            run_starts,
            window_starts[run_starts],
            counts,
            sizes_to_offsets(counts + window - 1),
        )

    def positions(self) -> np.ndarray:
        """Return the position in the shard of every symbol in the passages."""
        return expand_ranges(self.starts, np.diff(self.offsets))

    def window_offsets(self) -> np.ndarray:
        """Return each window's start offset in the concatenated passages."""
        return expand_ranges(self.offsets[:-1], self.counts)


def assign_anchor_buckets(
    shards: Shards,
    get_symbols: Callable[[Shard], Symbols],
    window: int,
    hot_key_threshold: int,
) -> DataFrame:
    """Aggregate anchors across shards and return the bucket for each shard's anchors.

    Anchors found in the same small set of shards share a bucket, so duplicated text is shuffled as
    one passage. Anchors found in many shards are distributed across all buckets, as are the
    individual windows of a hot anchor.
    """
    if not 2 <= window <= _CHUNK_SIZE:
        raise ValueError(
            f"a window takes 2 to {_CHUNK_SIZE} bytes or words, not {window}"
        )
    num_buckets = max(shards.count, _MIN_BUCKETS)

    def count_extra_contexts(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        anchors = _find_anchors(*get_symbols(shard), window)
        keys, key_idx = np.unique(
            shard.census_keys(anchors.hashes), return_inverse=True
        )
        key_contexts = np.sort(
            key_idx << 32 | (mix64(anchors.contexts) >> 32).view(np.int64)
        )
        return keys, np.bincount(key_contexts[run_start_mask(key_contexts)] >> 32) - 1

    def assign_buckets(stats: KeyStats) -> np.ndarray:
        shard_set_buckets = (stats.signatures >> 33).view(np.int64)
        buckets = (
            np.where(
                stats.holders > _FEW_SHARDS_THRESHOLD,
                stats.keys % num_buckets,
                shard_set_buckets,
            )
            + _FIRST_PLACE
        )
        buckets[stats.weights > hot_key_threshold] = _BY_WINDOW
        buckets[stats.holders == 1] = LOCAL_BUCKET
        return buckets.astype(np.uint32)

    return shards.census(count_extra_contexts, assign_buckets)


def find_candidate_windows(
    shard: Shard, symbols: Symbols, anchor_buckets: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start offsets of a shard's candidate duplicate windows, and their buckets.

    The bucket is ``LOCAL_BUCKET`` if all other occurrences must be in this shard.
    """
    starts, counts, anchor_hashes, _ = _find_anchors(*symbols, window)
    _, key_idx, key_counts = np.unique(
        shard.census_keys(anchor_hashes), return_inverse=True, return_counts=True
    )
    buckets = decode_key_results(anchor_buckets, np.uint32)[key_idx].astype(np.int64)
    is_candidate = (buckets != LOCAL_BUCKET) | (key_counts[key_idx] > 1)
    window_starts = expand_ranges(starts[is_candidate], counts[is_candidate])
    buckets = np.repeat(buckets[is_candidate], counts[is_candidate])
    is_hot = buckets == _BY_WINDOW
    passages = Passages.of(window_starts[is_hot], window)
    hashes = ngram_hashes(symbols[0][passages.positions()], window)[
        passages.window_offsets()
    ]
    buckets[is_hot] = mix64(hashes) % max(shard.count, _MIN_BUCKETS) + _FIRST_PLACE
    return window_starts, buckets


def rewrite(
    docs: DataFrame,
    shards: Shards,
    duplicates_df: DataFrame,
    rewrite_func: Callable[[Shard, np.ndarray, np.ndarray], dict],
    extra_schema: str,
) -> DataFrame:
    """Apply ``rewrite_func`` per shard to replace ``text`` and add the ``extra_schema`` columns."""
    passthrough_cols = ["doc_id", "row_key", *shards.carried.values()]
    result_schema = StructType.fromDDL(f"text binary, {extra_schema}")

    def rewrite_shard(shard: Shard, duplicates: pa.Table) -> pa.Table:
        results = rewrite_func(
            shard, duplicates["start"].to_numpy(), duplicates["count"].to_numpy()
        )
        return pa.table({name: shard.rows[name] for name in passthrough_cols} | results)

    result_df = shards.meet(
        duplicates_df,
        rewrite_shard,
        StructType([*shards.rows.select(passthrough_cols).schema, *result_schema]),
    )
    result_df = shards.for_all_rows(result_df).withColumn(
        "text", F.col("text").cast("string")
    )
    extra_cols = result_schema.names[1:]
    retained_cols = [name for name in docs.columns if name.lower() not in extra_cols]
    return result_df.select(
        *[F.col(shards.carried.get(name, name)).alias(name) for name in retained_cols],
        *extra_cols,
    )


def _find_anchors(symbols: np.ndarray, offsets: np.ndarray, window: int) -> _Anchors:
    valid_mask = valid_window_mask(offsets, window)
    ngrams_per_window = window - window // 2 + 1
    results = [(*np.zeros((2, 0), np.int64), *np.zeros((2, 0), np.uint64))]
    for chunk_start in range(0, len(symbols) - window + 1, _CHUNK_SIZE):
        chunk = symbols[chunk_start : chunk_start + _CHUNK_SIZE + window - 1]
        hashes = ngram_hashes(chunk, window // 2)
        sort_keys = ((hashes * GOLDEN) >> 48).astype(np.uint32) << 16
        sort_keys |= np.arange(len(chunk), dtype=np.uint32)
        minimizers = _sliding_minimum(sort_keys, ngrams_per_window)[
            : len(chunk) - window + 1
        ]
        is_valid = valid_mask[chunk_start : chunk_start + len(minimizers)]
        starts, counts = find_runs(
            run_start_mask(minimizers) | run_start_mask(is_valid)
        )
        starts, counts = starts[is_valid[starts]], counts[is_valid[starts]]
        contexts = (
            hashes[starts] * GOLDEN + hashes[starts + counts + ngrams_per_window - 2]
        )
        results.append(
            (
                chunk_start + starts,
                counts,
                hashes[minimizers[starts] & 0xFFFF],
                contexts,
            )
        )
    return _Anchors(*map(np.concatenate, zip(*results)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
