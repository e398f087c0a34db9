"""Word-level exact substring deduplication using FM-indexes.

Each shard indexes its candidate passages and queries them against that index. A match of at least
the window length in the matching statistics marks a duplicate. Each shard's first occurrences are
then shuffled to their buckets, where they are indexed and queried again with those of other shards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    interval_mask,
    sizes_to_offsets,
    expand_ranges,
    segment_sums,
)
from tallyhouse.llm.columns import to_struct_array
from tallyhouse.llm.fm_index import SEPARATOR, FMIndex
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
from tallyhouse.llm.texts import TextSpans, Texts, to_list_array

# ``offset`` is the index of a passage's first word in its document. Rows with null text only
# forward duplicates already found within the shard.
_PASSAGES_SCHEMA = (
    f"{REPEATS_SCHEMA}, doc_id long, offset long, text binary, place long"
)
_ADDED_COLUMNS_SCHEMA = f"n_words long, n_removed long, removed_spans {SPANS_TYPE}"
_SEARCH_BATCH_SIZE = 1 << 14


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    shard_bytes: int = SHARD_BYTES,
    hot_contexts: int = HOT_CONTEXTS,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or the same id and a smaller word
    offset. Words are split on ASCII whitespace and compared exactly, and windows are matched
    against the original input. Every input row is returned, with:

    * ``text``, excluding the removed words and their trailing whitespace;
    * ``n_words``, ``n_removed`` and ``removed_spans``, the maximal ranges of removed words.

    Null text is treated and returned as empty. Duplicate rows each get the result a single row
    would, and null ids sort last. Other columns are preserved unless they clash with an output
    column. Empty input gives empty output. Task memory is proportional to ``shard_bytes`` plus the
    task's longest text. Neither ``shard_bytes`` nor ``hot_contexts`` affects the result.
    """

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(batches, window, room=2 * shard_bytes)

    shards = Shards.of(docs, shard_bytes)
    buckets = assign_anchor_buckets(
        shards, lambda shard: _hash_words(shard.texts.words()), window, hot_contexts
    )
    passages = shards.meet(
        buckets, partial(_find_shard_duplicates, window=window), _PASSAGES_SCHEMA
    )
    duplicates = passages.groupBy("place").applyInArrow(process_bucket, REPEATS_SCHEMA)
    return rewrite(
        docs,
        shards,
        duplicates,
        partial(_remove_duplicate_spans, window=window),
        _ADDED_COLUMNS_SCHEMA,
    )


def _hash_words(words: TextSpans) -> Symbols:
    return words.hashes(), words.offsets


def _find_shard_duplicates(shard: Shard, answers: pa.Table, window: int) -> pa.Table:
    words = shard.texts.words()
    windows, buckets = find_candidate_windows(
        shard, _hash_words(words), answers, window
    )
    is_duplicate = _has_earlier_occurrence(
        _serialize_passages(shard, words, Passages.of(windows, window)), window
    )

    duplicates = Passages.of(windows[is_duplicate], window)
    shard_ids = np.full(len(duplicates.starts), shard.number)
    local_rows = pa.table(
        {
            "shard": shard_ids,
            "start": duplicates.starts,
            "count": duplicates.counts,
            "place": shard_ids,
        }
    )
    needs_shuffle = ~is_duplicate & (buckets != LOCAL_BUCKET)
    buckets = buckets[needs_shuffle] % shard.count
    passages = Passages.of(windows[needs_shuffle], window, buckets)
    candidate_rows = _serialize_passages(shard, words, passages).append_column(
        "place", [buckets[passages.firsts]]
    )
    return pa.concat_tables([candidate_rows, local_rows], promote_options="default")


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], window: int, room: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicates, indexing the buffer whenever it exceeds ``room`` bytes.

    Fully duplicated passages are evicted each time, so a passage that occurs in every shard uses
    no more memory than any other.
    """
    buffer = []
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).select(["shard", "start", "count"])
        buffer.append(batch.filter(batch["text"].is_valid()))
        if sum(passages.nbytes for passages in buffer) > room:
            duplicates, remaining = _settle(pa.concat_batches(buffer), window)
            yield duplicates
            buffer, room = [remaining], max(room, 2 * remaining.nbytes)
    yield _settle(pa.concat_batches(buffer), window)[0]


def _settle(
    passages: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the duplicate ranges in ``passages`` and the passages containing a first occurrence."""
    counts = passages["count"].to_numpy()
    is_duplicate = _has_earlier_occurrence(pa.table(passages), window)
    shard_ids = np.repeat(passages["shard"].to_numpy(), counts)[is_duplicate]
    duplicates = Passages.of(
        expand_ranges(passages["start"].to_numpy(), counts)[is_duplicate],
        window,
        shard_ids,
    )
    columns = {
        "shard": shard_ids[duplicates.firsts],
        "start": duplicates.starts,
        "count": duplicates.counts,
    }
    return pa.record_batch(columns), passages.filter(
        segment_sums(is_duplicate, sizes_to_offsets(counts)) < counts
    )


def _serialize_passages(shard: Shard, words: TextSpans, passages: Passages) -> pa.Table:
    row_indices = np.searchsorted(words.offsets, passages.starts, side="right") - 1
    return pa.table(
        {
            "shard": np.full(len(row_indices), shard.number),
            "start": passages.starts,
            "count": passages.counts,
            "doc_id": shard.ids[row_indices],
            "offset": passages.starts - words.offsets[row_indices],
            "text": words.cut(
                passages.starts, passages.starts + np.diff(passages.offsets) - 1
            ),
        }
    )


def _has_earlier_occurrence(passages: pa.Table, window: int) -> np.ndarray:
    """Return a mask of the windows that also occur at an earlier position within ``passages``."""
    if not len(passages):
        return np.zeros(0, bool)
    symbols, position_ranks, offsets = _encode_passages(passages)
    index = FMIndex(symbols, position_ranks, depth=2 * window)
    starts = expand_ranges(offsets[:-1], passages["count"].to_numpy())
    is_duplicate = np.zeros(len(symbols), bool)
    # One long match resolves many windows, so run a strided pass before checking the remainder.
    for stride, max_length in ((window, 2 * window - 1), (1, window)):
        ends = starts[~is_duplicate[starts]][::stride] + window
        for batch_ends in np.split(
            ends, range(_SEARCH_BATCH_SIZE, len(ends), _SEARCH_BATCH_SIZE)
        ):
            lengths = index.matching_statistics(
                symbols, position_ranks, batch_ends, max_length
            )
            is_duplicate[
                expand_ranges(batch_ends - lengths, np.maximum(lengths - window + 1, 0))
            ] = True
    return is_duplicate[starts]


def _encode_passages(passages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids with passage separators, each word's rank in corpus order, and passage offsets."""
    texts = Texts.of(passages["text"])
    words = texts.words()
    word_texts = Texts(
        texts.data[texts.in_word()], sizes_to_offsets(words.ends - words.starts)
    )
    sizes = np.diff(words.offsets)
    offsets = sizes_to_offsets(sizes + 1)
    word_indices = expand_ranges(offsets[:-1], sizes)

    symbols = np.full(offsets[-1], SEPARATOR)
    position_ranks = np.zeros(offsets[-1], np.int64)
    symbols[word_indices] = (
        word_texts.to_arrow().dictionary_encode().indices.to_numpy() + 1
    )
    _, doc_ranks = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)
    positions = expand_ranges((doc_ranks << 32) + passages["offset"].to_numpy(), sizes)
    _, position_ranks[word_indices] = np.unique(positions, return_inverse=True)
    return symbols, position_ranks, offsets


def _remove_duplicate_spans(
    shard: Shard, starts: np.ndarray, counts: np.ndarray, window: int
) -> dict:
    texts, words = shard.texts, shard.texts.words()
    removed = interval_mask(starts, starts + counts + window - 1, len(words.starts))
    spans = Texts(removed, words.offsets).pieces(removed)
    row_indices = np.repeat(np.arange(len(texts)), np.diff(spans.offsets))
    next_word_starts = np.append(words.starts, len(texts.data))[spans.ends]
    ends = np.minimum(next_word_starts, texts.offsets[row_indices + 1])
    doc_starts = words.offsets[row_indices]
    return {
        "text": texts.keep(
            ~interval_mask(words.starts[spans.starts], ends, len(texts.data))
        ).to_arrow(),
        "n_words": np.diff(words.offsets),
        "n_removed": segment_sums(removed, words.offsets),
        "removed_spans": to_list_array(
            to_struct_array(
                start=spans.starts - doc_starts, end=spans.ends - doc_starts
            ),
            spans.offsets,
        ),
    }
