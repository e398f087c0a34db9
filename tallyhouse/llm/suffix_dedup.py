"""Byte-level exact substring deduplication across documents using suffix arrays.

Each shard builds a suffix array of its candidate passages and finds local duplicates from the LCP
array. The remaining suffixes are split into one sorted run per bucket, and each bucket merges the
runs from different shards by binary search. Matches are decided on bytes, never on hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    interval_mask,
    sizes_to_offsets,
    run_start_mask,
    find_runs,
    sort_with_indices,
    segment_sums,
)
from tallyhouse.llm.columns import to_struct_array
from tallyhouse.llm.passages import (
    HOT_CONTEXTS,
    LOCAL_BUCKET,
    REPEATS_SCHEMA,
    SPANS_TYPE,
    Passages,
    Symbols,
    assign_anchor_buckets,
    rewrite,
    find_candidate_windows,
)
from tallyhouse.llm.shards import SHARD_BYTES, Shard, Shards
from tallyhouse.llm.suffix_array import build_lcp_array, build_suffix_array
from tallyhouse.llm.texts import Texts, to_list_array

# One shard's passages for one bucket, with their window offsets into ``text`` in suffix order.
# Rows with null text only forward duplicates already found within the shard.
_RUNS_SCHEMA = (
    "place long, shard long, starts array<long>, counts array<long>, "
    "ids array<long>, text binary, suffixes binary"
)
_ADDED_COLUMNS_SCHEMA = (
    f"kept_bytes binary, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}"
)
# An address packs the shard number in its high bits and the position in this many low bits.
_POSITION_BITS = 34
_REPEATS_PER_BATCH = 1 << 20


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = SHARD_BYTES,
    hot_contexts: int = HOT_CONTEXTS,
) -> DataFrame:
    """Remove every byte in a ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Substrings are matched against the original input and never span documents. Every input row is
    returned, with:

    * ``kept_bytes``, the exact remaining UTF-8 bytes, and ``text``, the same bytes excluding any
      partially removed characters;
    * ``n_bytes``, ``n_removed`` and ``removed_spans``, the maximal ranges of removed bytes.

    Null text is treated and returned as empty. Rows with the same id, including duplicate rows, are
    not deduplicated against each other, and null ids sort last. Other columns are preserved unless
    they clash with an output column. Empty input gives empty output. Task memory is proportional to
    ``shard_bytes`` plus the task's longest text. Neither ``shard_bytes`` nor ``hot_contexts``
    affects the result.
    """
    shards = Shards.of(docs, shard_bytes)
    buckets = assign_anchor_buckets(shards, _get_byte_symbols, window, hot_contexts)
    duplicates = (
        shards.meet(buckets, partial(_sort_shard, window=window), _RUNS_SCHEMA)
        .repartition("place")
        .sortWithinPartitions("place")
        .mapInArrow(partial(_merge_shards, window=window), REPEATS_SCHEMA)
    )
    return rewrite(
        docs,
        shards,
        duplicates,
        partial(_remove_duplicate_spans, window=window),
        _ADDED_COLUMNS_SCHEMA,
    )


def _get_byte_symbols(shard: Shard) -> Symbols:
    return shard.texts.data, shard.texts.offsets


def _sort_shard(shard: Shard, answers: pa.Table, window: int) -> pa.Table:
    windows, buckets = find_candidate_windows(
        shard, _get_byte_symbols(shard), answers, window
    )
    order, is_duplicate = _rank_windows(shard, Passages.of(windows, window), window)
    duplicates = Passages.of(np.sort(windows[order[is_duplicate]]), window)
    local_row = {"place": [-shard.number], "shard": [shard.number]}
    local_row |= {"starts": [duplicates.starts], "counts": [duplicates.counts]}
    order = order[~is_duplicate & (buckets[order] != LOCAL_BUCKET)]
    windows, buckets = windows[order], buckets[order]
    sorted_runs = _build_sorted_runs(shard, windows, buckets, window)
    return pa.concat_tables(
        [sorted_runs, pa.table(local_row)], promote_options="default"
    )


def _rank_windows(
    shard: Shard, passages: Passages, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window indices in lexicographic order, and whether each occurs under a smaller id."""
    text = shard.texts.data[passages.positions()]
    suffix_array = build_suffix_array(text, window)
    group_ids = np.cumsum(
        build_lcp_array(text, suffix_array, window) < window, dtype=np.int32
    )
    window_at = np.full(len(text), -1, np.int32)
    window_at[passages.window_offsets()] = np.arange(passages.counts.sum())
    order = window_at[suffix_array]
    order, group_ids = order[order >= 0], group_ids[order >= 0]
    doc_ids = np.repeat(_doc_ids_at(shard, passages.starts), passages.counts)
    return order, _has_smaller_id(doc_ids[order], run_start_mask(group_ids))


def _doc_ids_at(shard: Shard, positions: np.ndarray) -> np.ndarray:
    return shard.ids[np.searchsorted(shard.texts.offsets, positions, side="right") - 1]


def _has_smaller_id(doc_ids: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that exceed the minimum id in their run of equal windows."""
    run_starts, run_lengths = find_runs(is_run_start)
    return doc_ids > np.minimum.reduceat(doc_ids, run_starts).repeat(run_lengths)


def _build_sorted_runs(
    shard: Shard, windows: np.ndarray, buckets: np.ndarray, window: int
) -> pa.Table:
    """Partition suffix-sorted windows into one row per bucket, holding its text and suffix order."""
    buckets, by_bucket = sort_with_indices(buckets)
    windows = windows[by_bucket]
    is_bucket_start = run_start_mask(buckets)
    _, by_position = sort_with_indices(
        np.cumsum(is_bucket_start) * len(shard.texts.data) + windows
    )
    passages = Passages.of(windows[by_position], window, buckets)
    suffixes = np.empty(len(windows), np.int64)
    suffixes[by_position] = passages.window_offsets()

    window_bounds = np.append(np.flatnonzero(is_bucket_start), len(windows))
    passage_bounds = np.searchsorted(passages.firsts, window_bounds)
    texts = Texts(
        shard.texts.data[passages.positions()], passages.offsets[passage_bounds]
    )
    packed_suffixes = [
        (suffixes[first:last] - begin).astype(np.min_scalar_type(end - begin)).tobytes()
        for (first, last), (begin, end) in zip(
            pairwise(window_bounds), pairwise(texts.offsets)
        )
    ]
    return pa.table(
        {
            "place": buckets[is_bucket_start],
            "shard": np.full(len(texts), shard.number),
            "starts": to_list_array(passages.starts, passage_bounds),
            "counts": to_list_array(passages.counts, passage_bounds),
            "ids": to_list_array(_doc_ids_at(shard, passages.starts), passage_bounds),
            "text": texts.to_arrow(),
            "suffixes": pa.array(packed_suffixes, pa.binary()),
        }
    )


class _SortedRun(NamedTuple):
    """Lexicographically sorted windows with their document ids and addresses."""

    strings: np.ndarray
    ids: np.ndarray
    addresses: np.ndarray


def _merge_shards(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    buffer, buffer_size = [], 0
    for _, bucket_rows in groupby(rows, itemgetter("place")):
        for duplicate_addresses in _merge_bucket_runs(bucket_rows, window):
            buffer.append(duplicate_addresses)
            buffer_size += len(duplicate_addresses) + 16
            if buffer_size >= _REPEATS_PER_BATCH:
                yield _build_repeats_batch(buffer)
                buffer, buffer_size = [], 0
    if buffer:
        yield _build_repeats_batch(buffer)


def _merge_bucket_runs(rows: Iterable[dict], window: int) -> Iterator[np.ndarray]:
    """Merge similarly sized runs as they arrive, yielding the addresses of duplicate windows."""
    stack = []
    for row in rows:
        base, starts = row["shard"] << _POSITION_BITS, np.array(row["starts"], np.int64)
        if row["text"] is None:
            yield from (
                base + start + np.arange(n) for start, n in zip(starts, row["counts"])
            )
            continue
        text = row["text"]
        sizes = np.array(row["counts"]) + (window - 1)
        suffixes = np.frombuffer(row["suffixes"], np.min_scalar_type(len(text))).astype(
            np.int64
        )
        strings = np.ndarray(len(text) - window + 1, f"S{window}", text, strides=(1,))[
            suffixes
        ]
        shifts = (base + starts - sizes_to_offsets(sizes)[:-1]).repeat(sizes)[suffixes]
        stack.append(
            _SortedRun(
                strings, np.repeat(row["ids"], sizes)[suffixes], shifts + suffixes
            )
        )
        while len(stack) > 1 and len(stack[-2].ids) <= 2 * len(stack[-1].ids):
            yield _merge_last_two_runs(stack)
    while len(stack) > 1:
        yield _merge_last_two_runs(stack)


def _merge_last_two_runs(stack: list[_SortedRun]) -> np.ndarray:
    """Merge the top two runs, drop windows also seen under a smaller id, and return their addresses."""
    right, left = stack.pop(), stack.pop()
    from_right = np.zeros(len(left.ids) + len(right.ids), bool)
    from_right[left.strings.searchsorted(right.strings) + np.arange(len(right.ids))] = (
        True
    )
    order = np.empty(len(from_right), np.int64)
    order[from_right.argsort(kind="stable")] = np.arange(len(order))
    merged = _SortedRun(
        *(np.concatenate(pair).take(order) for pair in zip(left, right))
    )
    is_duplicate = _has_smaller_id(merged.ids, run_start_mask(merged.strings))
    stack.append(_SortedRun(*(column.compress(~is_duplicate) for column in merged)))
    return merged.addresses[is_duplicate]


def _build_repeats_batch(addresses: list[np.ndarray]) -> pa.RecordBatch:
    duplicates = Passages.of(np.sort(np.concatenate(addresses)), window=1)
    shard_ids, starts = np.divmod(duplicates.starts, 1 << _POSITION_BITS)
    return pa.record_batch(
        {"shard": shard_ids, "start": starts, "count": duplicates.counts}
    )


def _remove_duplicate_spans(
    shard: Shard, starts: np.ndarray, counts: np.ndarray, window: int
) -> dict:
    texts = shard.texts
    removed = interval_mask(starts, starts + counts + window - 1, len(texts.data))
    spans = texts.pieces(removed)
    doc_starts = np.repeat(texts.offsets[:-1], np.diff(spans.offsets))

    is_char_boundary = np.append(texts.opens_character(), True)
    is_char_boundary[texts.offsets] = True
    low, high = spans.starts, spans.ends
    for _ in range(3):
        low = low - ~is_char_boundary[low]
        high = high + ~is_char_boundary[high]
    return {
        "text": texts.keep(~interval_mask(low, high, len(texts.data))).to_arrow(),
        "kept_bytes": texts.keep(~removed).to_arrow(),
        "n_bytes": np.diff(texts.offsets),
        "n_removed": segment_sums(spans.ends - spans.starts, spans.offsets),
        "removed_spans": to_list_array(
            to_struct_array(
                start=spans.starts - doc_starts, end=spans.ends - doc_starts
            ),
            spans.offsets,
        ),
    }
