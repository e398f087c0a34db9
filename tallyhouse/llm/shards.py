"""Hash partitioning of documents into bounded-size shards, and key aggregation across shards.

Texts are shuffled once, and every pass over the shards reuses that exchange. A row's shard and its
position within it depend only on its id and text, so a task retried after an executor is lost sees
the same input as the original attempt.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64, run_start_mask, find_runs, sort_with_indices
from tallyhouse.llm.columns import quoted_col, release_memory
from tallyhouse.llm.crowds import NUM_REPRESENTATIVES, DuplicateGroups
from tallyhouse.llm.texts import Texts

SHARD_BYTES = 4 << 20
# Sentinel that makes null ids sort last.
NULL_ID = 2**63 - 1

# Per-row overhead in a shard, excluding the text.
_ROW_BYTES = 32


def row_key() -> Column:
    """Hash the id and text. Together with the id, this identifies a row up to exact duplicates."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


@dataclass(frozen=True)
class Shard:
    """A task's in-memory view of one shard, with rows sorted by id."""

    number: int
    count: int
    rows: pa.Table
    ids: np.ndarray
    texts: Texts

    @classmethod
    def of(cls, rows: pa.Table, num_shards: int) -> Self:
        rows = rows.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])
        ids = rows["doc_id"].fill_null(NULL_ID).to_numpy()
        return cls(
            rows["shard"][0].as_py(), num_shards, rows, ids, Texts.of(rows["text"])
        )

    def census_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce hashes to a bucket id plus 32 bits, the compact keys that ``census`` shuffles.

        The bucket count equals the shard count, so about one key in 10,000 collides regardless of
        corpus size. Collisions can overestimate a key's frequency but never underestimate it.
        """
        return (mix64(hashes) % (self.count << 32)).view(np.int64)


class KeyStats(NamedTuple):
    """Per-key aggregates: shard count, a hash of the set of shards, and total weight."""

    keys: np.ndarray
    holders: np.ndarray
    signatures: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Shards:
    """Sharded documents: ``shard, doc_id, row_key, text``, followed by passthrough columns."""

    rows: DataFrame
    count: int
    carried: dict[str, str]
    crowds: DuplicateGroups | None

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Self:
        """Partition documents by a hash of id and text, so copies of a text spread across shards.

        Exact duplicate rows always hash to the same shard. If they would overflow it, they are
        replaced with representative rows.
        """
        other_cols = [
            name for name in docs.columns if name.lower() not in ("doc_id", "text")
        ]
        passthrough = {name: f"carried_{i}" for i, name in enumerate(other_cols)}
        rows = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            row_key().alias("row_key"),
            F.col("text").cast("string").cast("binary").alias("text"),
            *[quoted_col(name).alias(alias) for name, alias in passthrough.items()],
        )
        group_stats = rows.groupBy("doc_id", "row_key").agg(
            F.count("*").alias("repeats"),
            F.max(F.coalesce(F.length("text"), F.lit(0)) + _ROW_BYTES).alias("size"),
        )
        row_count = F.col("repeats")
        row_bytes = F.col("size")
        is_oversized = (row_count > NUM_REPRESENTATIVES) & (
            row_count * row_bytes > shard_bytes
        )
        group_bytes = row_bytes * F.when(is_oversized, NUM_REPRESENTATIVES).otherwise(
            row_count
        )
        total_bytes, num_oversized = group_stats.agg(
            F.sum(group_bytes), F.count_if(is_oversized)
        ).first()
        num_shards = ceil((total_bytes or 1) / shard_bytes)
        duplicate_groups = (
            DuplicateGroups.of(rows, group_stats.filter(is_oversized))
            if num_oversized
            else None
        )
        rows_to_shard = duplicate_groups.thinned() if duplicate_groups else rows
        shard = F.pmod("row_key", F.lit(num_shards)).alias("shard")
        return cls(
            rows_to_shard.select(shard, "*"), num_shards, passthrough, duplicate_groups
        )

    def census(
        self,
        get_key_weights: Callable[[Shard], tuple[np.ndarray, np.ndarray]],
        evaluate_keys: Callable[[KeyStats], np.ndarray],
    ) -> DataFrame:
        """Sum weights by key across all shards and return per-key results to each shard.

        ``get_key_weights`` returns a shard's sorted, distinct ``census_keys`` and their weights.
        ``evaluate_keys`` maps a bucket's statistics to one result per key. Keys are packed into one
        row per shard and bucket, and each is shuffled once per shard regardless of its frequency.
        """
        num_shards = self.count

        def emit_shard_keys(rows: pa.Table) -> pa.Table:
            shard = Shard.of(rows, num_shards)
            keys, weights = get_key_weights(shard)
            bucket_starts = np.flatnonzero(run_start_mask(keys >> 32))
            offsets = np.append(bucket_starts, len(keys))
            return pa.table(
                {
                    "shard": np.full(len(bucket_starts), shard.number),
                    "bucket": keys[bucket_starts] >> 32,
                    "keys": _pack(keys.astype(np.uint32), offsets),
                    "weights": _pack(weights.astype(np.uint32), offsets),
                }
            )

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            packed_keys = Texts.of(bucket["keys"])
            keys, order = sort_with_indices(packed_keys.data.view(np.uint32))
            shard_hashes = np.repeat(
                mix64(bucket["shard"].to_numpy()), np.diff(packed_keys.offsets) // 4
            )
            weights = Texts.of(bucket["weights"]).data.view(np.uint32).astype(np.int64)
            run_starts, shard_counts = find_runs(run_start_mask(keys))
            totals = (
                np.add.reduceat(values[order], run_starts)
                for values in (shard_hashes, weights)
            )
            key_results = evaluate_keys(
                KeyStats(keys[run_starts], shard_counts, *totals)
            )
            results = np.empty(len(keys), key_results.dtype)
            results[order] = np.repeat(key_results, shard_counts)
            packed_results = _pack(results, packed_keys.offsets // 4)
            return bucket.select(["shard", "bucket"]).append_column(
                "verdicts", packed_results
            )

        return (
            self.rows.groupBy("shard")
            .applyInArrow(
                emit_shard_keys, "shard long, bucket long, keys binary, weights binary"
            )
            .groupBy("bucket")
            .applyInArrow(aggregate_bucket, "shard long, bucket long, verdicts binary")
        )

    def meet(
        self, other: DataFrame, func: Callable[[Shard, pa.Table], pa.Table], schema
    ) -> DataFrame:
        """Cogroup with ``other`` on ``shard`` and apply ``func`` to each shard and its matches."""
        num_shards = self.count

        def process_shard(rows: pa.Table, other_rows: pa.Table) -> pa.Table:
            result = func(Shard.of(rows, num_shards), other_rows)
            release_memory()
            return result

        cogrouped = self.rows.groupBy("shard").cogroup(other.groupBy("shard"))
        return cogrouped.applyInArrow(process_shard, schema)

    def for_all_rows(self, results: DataFrame) -> DataFrame:
        """Expand results for the sharded rows, keyed by id and ``row_key``, to one per input row."""
        return self.crowds.restore(results) if self.crowds else results


def decode_key_results(results: pa.Table, dtype: type) -> np.ndarray:
    """Unpack one shard's results from ``Shards.census``, in the order of that shard's keys."""
    return Texts.of(results.sort_by("bucket")["verdicts"]).data.view(dtype)


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Texts(values.view(np.uint8), offsets * values.itemsize).to_arrow()
