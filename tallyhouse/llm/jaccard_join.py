"""Jaccard similarity self-join over documents' word shingle sets, with no false negatives.

1. Count the frequency of every shingle. Prune sets with too many unique shingles to match, and
   deduplicate identical sets.
2. Apply the prefix filter (Chaudhuri et al., 2006): two matching sets must share one of their rarest
   shingles. Sets that share a prefix shingle form a candidate group, keyed by its smallest set id.
3. Split each group into blocks of bounded size. For each pair of blocks (a tile), one task builds an
   inverted index and runs a T-occurrence search per set. It emits a spanning forest and match
   counts, never the pairs themselves.
4. Merge the forests into connected components.

In a group with many blocks, an overlap bound guarantees that sets close to the group's centre match
each other. They are counted as a clique and compared only against sets outside it.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    ngram_hashes,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    segment_sums,
    valid_window_mask,
)
from tallyhouse.llm.divide_skip import InvertedIndex
from tallyhouse.llm.shards import (
    NULL_ID,
    SHARD_BYTES,
    Shard,
    Shards,
    KeyStats,
    decode_key_results,
    row_key,
)
from tallyhouse.llm.texts import Texts, to_list_array
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.materialize import WriteResult, materialize, temporary_steps
from tallyhouse.operators.narrowing import broadcast_if_small, estimate_broadcast_size
from tallyhouse.tuning import BROADCAST_BYTES

# Target sets per block. A set with more than _SHINGLES_PER_SET shingles counts as several.
SETS_PER_BLOCK = 256
_SHINGLES_PER_SET = 1024
# Number of sets sampled to compute a large group's centre. The centre does not affect the result.
_CENTRE_SAMPLE_SIZE = 15
# Size of one ``set_id`` in a broadcast hash table.
_ID_BYTES = 80

# ``set_id`` is null for sets that cannot match. ``shared`` holds shingles also found in other texts.
_SETS_SCHEMA = (
    "doc_id long, row_key long, n_shingles long, set_id binary, "
    "shared array<long>, prefix array<long>"
)
_FOREST_SCHEMA = "set_id binary, root binary, links long"


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every input row.

    A text's shingle set holds its distinct n-grams of ``words`` words after ASCII lowercasing. A
    shorter text forms a single shingle. Rows match if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the row's connected component, and
    ``n_links`` is the number of rows it matches.

    A text that is null or has no words has an empty set and no matches. Duplicate rows match like
    any other copies. Rows with a null id also match, but never supply the component id. Other
    columns are ignored, and empty input produces empty output. Task memory is proportional to
    ``shard_bytes`` plus the task's longest text.

    Exact duplicates cost no more than other texts, and neither do near duplicates within about half
    the allowed distance of their original. More distant ones are compared with their whole group,
    across multiple tasks. ``drop_near_duplicates`` avoids that cost by not counting matches.
    """
    with _prepare_join(docs, words, threshold, shard_bytes, block_sets) as join:
        forest = join.counted_forest()
        link_counts = forest.groupBy("set_id").agg(F.sum("links").alias("links"))
        distinct_sets = join.candidates.groupBy("set_id").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )
        labelled = _with_component(
            distinct_sets, connected_components(forest.select("set_id", "root"))
        )
        with_counts = join.keep(labelled.join(link_counts, "set_id", "left")).rows
        set_results = _with_key_aggregates(
            join.keep, with_counts, "component", component_id=F.min("first_id")
        )
        n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
        candidate_rows = join.candidates.join(set_results, "set_id").select(
            "doc_id", "n_shingles", "component_id", n_links.alias("n_links")
        )
        pruned_rows = join.sets.filter("set_id IS NULL").select(
            "doc_id", "n_shingles", "doc_id", F.lit(0)
        )
        return materialize(candidate_rows.union(pruned_rows)).rows


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``jaccard_join`` component.

    Null ids sort last, ties are broken by a hash of the text, and only one of several identical
    rows is kept. Rows with no words never match, so all are kept. Columns are returned unchanged.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    with _prepare_join(docs, words, threshold, shard_bytes, block_sets) as join:
        row_counts = (
            _with_component(join.candidates, join.components())
            .groupBy("component", F.struct(rank.alias("rank"), "row_key").alias("row"))
            .count()
        )
        duplicate_keys = (
            _with_key_aggregates(
                join.keep, join.keep(row_counts).rows, "component", first=F.min("row")
            )
            .filter((F.col("row") != F.col("first")) | (F.col("count") > 1))
            .select("row.*", (F.col("row") == F.col("first")).alias("stays"))
        )
        materialized = materialize(
            duplicate_keys,
            size=estimate_broadcast_size(duplicate_keys),
            stay=F.count_if("stays"),
        )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        join_condition = [rank == keys["rank"], row_key() == keys["row_key"]]
        return docs.join(
            broadcast_if_small(keys, materialized.measures["size"]), join_condition, how
        )

    unique_docs = filter_by_keys(materialized.rows, "anti")
    if not materialized.measures["stay"]:
        return unique_docs
    exact_duplicates = filter_by_keys(materialized.rows.filter("stays"), "semi")
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


@dataclass(frozen=True)
class _JaccardMatcher:
    """The match criteria, and the executor-side functions that apply them."""

    words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.threshold <= 1
            or self.threshold.denominator > 10**6
        ):
            raise ValueError(
                "expected a word or more, and a threshold in (0, 1] of six decimals"
            )

    @property
    def overlap_share(self) -> Fraction:
        """Minimum overlap for two sets to match, as a fraction of the sum of their sizes."""
        return self.threshold / (1 + self.threshold)

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = texts.lower_ascii().words()
        hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        ngrams = ngram_hashes(hashes, self.words)
        is_valid = valid_window_mask(words.offsets, self.words)
        for row in np.flatnonzero((word_counts > 0) & (word_counts < self.words)):
            start, end = words.offsets[row : row + 2].tolist()
            ngrams[start], is_valid[start] = (
                ngram_hashes(hashes[start:end], end - start)[0],
                True,
            )
        shingles = mix64(ngrams[is_valid]).view(np.int64)
        offsets = sizes_to_offsets(segment_sums(is_valid, words.offsets))
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[offsets[:-1][word_counts > 0]] = True
        return shingles[distinct_mask], sizes_to_offsets(
            segment_sums(distinct_mask, offsets)
        )

    def count(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            shard.census_keys(self.shingles(shard.texts)[0]), return_counts=True
        )

    def describe(self, shard: Shard, key_results: pa.Table) -> pa.Table:
        shingles, offsets = self.shingles(shard.texts)
        _, key_indices = np.unique(shard.census_keys(shingles), return_inverse=True)
        frequency = decode_key_results(key_results, np.uint8)[key_indices]
        sizes = np.diff(offsets)
        shared_counts = segment_sums(frequency > 0, offsets)
        prefix_sizes = shared_counts - _ceil_multiply(sizes, self.threshold) + 1
        is_candidate = (sizes > 0) & (prefix_sizes > 0)

        set_ids = [None] * len(sizes)
        prefixes = [None] * len(sizes)
        for row in np.flatnonzero(is_candidate):
            row_slice = slice(*offsets[row : row + 2])
            set_ids[row] = blake2b(shingles[row_slice], digest_size=16).digest()
            rarest_first = np.argsort(frequency[row_slice], kind="stable")[
                sizes[row] - shared_counts[row] :
            ]
            prefixes[row] = shingles[row_slice][rarest_first[: prefix_sizes[row]]]
        shared_shingles = shingles[(frequency > 0) & np.repeat(is_candidate, sizes)]
        return pa.table(
            {
                "doc_id": shard.rows["doc_id"],
                "row_key": shard.rows["row_key"],
                "n_shingles": sizes,
                "set_id": pa.array(set_ids, pa.binary()),
                "shared": to_list_array(
                    shared_shingles, sizes_to_offsets(shared_counts * is_candidate)
                ),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    def search_tile(self, tile: pa.Table) -> pa.Table:
        """Index a tile's lower block and query it with the higher one, which may be the same block."""
        tile = tile.sort_by([("block", "ascending"), ("set_id", "ascending")])
        num_indexed = int(np.sum(tile["block"].to_numpy() == tile["low"].to_numpy()))
        first_query = 1 if tile["low"][0] == tile["high"][0] else num_indexed
        sizes = tile["n_shingles"].to_numpy()
        copies = tile["copies"].to_numpy()
        shared = tile["shared"].combine_chunks()
        tokens = shared.flatten().to_numpy()
        offsets = sizes_to_offsets(shared.value_lengths().to_numpy())
        index = InvertedIndex(
            tokens[: offsets[num_indexed]], offsets[: num_indexed + 1]
        )

        # A pair of sets that shares several groups is compared only in the one with the smallest key.
        smaller_groups = tile["smaller_groups"].to_pylist()
        rows_by_group = defaultdict(list)
        for row, groups in enumerate(smaller_groups[:num_indexed]):
            for group in groups:
                rows_by_group[group].append(row)

        component_ids = (
            tile["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        roots = np.arange(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for row in range(first_query, len(tile) if num_indexed else 0):
            required_overlap = _ceil_multiply(
                sizes[:num_indexed] + sizes[row], self.overlap_share
            )
            compared_elsewhere = [rows_by_group[group] for group in smaller_groups[row]]
            for excluded in (
                slice(row, None),
                component_ids[:num_indexed] == component_ids[row],
                *compared_elsewhere,
            ):
                required_overlap[excluded] = sizes[row] + 1
            matches = index.search(
                tokens[offsets[row] : offsets[row + 1]], required_overlap
            )
            link_counts[matches] += copies[row]
            link_counts[row] += copies[matches].sum()
            root_mapping = np.arange(len(tile))
            root_mapping[roots[matches]] = row
            roots = root_mapping[roots]
        forest = {
            "set_id": tile["set_id"],
            "root": tile["set_id"].take(roots),
            "links": link_counts,
        }
        return pa.table(forest).filter(link_counts > 0)


@dataclass(frozen=True)
class _PreparedJoin:
    """Each row's shingle set, and each distinct set's candidate group memberships (``visits``)."""

    rule: _JaccardMatcher
    sets: DataFrame
    visits: DataFrame
    block_load: int
    keep: Callable[[DataFrame], WriteResult]

    @property
    def candidates(self) -> DataFrame:
        return self.sets.filter(F.isnotnull("set_id"))

    def search(
        self, memberships: DataFrame, neighbours_only: bool = False
    ) -> DataFrame:
        """Return the spanning forests of all tiles, or only those with equal or adjacent blocks.

        Sets in the same ``component`` are not compared, and no tiles are generated between a
        group's ``settled`` blocks.
        """
        matcher = self.rule

        def search_tile(tile: pa.Table) -> pa.Table:
            return matcher.search_tile(tile)

        distinct_sets = _deduplicate_sets(self.candidates)
        tiles = (
            distinct_sets.join(self._seats(memberships, neighbours_only), "set_id")
            .select("*", F.inline("seats"))
            .withColumn("other", F.explode(F.sequence("first_other", "last_other")))
            .select(
                *distinct_sets.columns,
                "component",
                "group",
                "block",
                F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"),
                F.filter(
                    "seats.group", lambda group_id: group_id < F.col("group")
                ).alias("smaller_groups"),
            )
        )
        forest = tiles.groupBy("group", "low", "high").applyInArrow(
            search_tile, _FOREST_SCHEMA
        )
        return self.keep(forest).rows

    def components(self) -> DataFrame:
        """Compute connected components in time linear in the size of a near-duplicate group.

        The first pass compares only equal and adjacent blocks in each group. For groups too large
        for that to cover, a second pass compares the sets outside the largest component with all
        others.
        """
        forest = self.search(self.visits, neighbours_only=True).select("set_id", "root")
        components = connected_components(forest)
        members = self._settle(self._large_visits(), components)
        unresolved = self.keep(members.filter("components > 1"))
        if not unresolved.row_count:
            return components
        cross_component_edges = self._narrowed_to(unresolved).search(unresolved.rows)
        return connected_components(
            components.union(cross_component_edges.drop("links"))
        )

    def counted_forest(self) -> DataFrame:
        """Return edges connecting all matching sets. A set's ``links`` sum to its matching row count."""
        largest_group = F.max(F.struct("group_load", "group"))["group"].alias("group")
        primary_groups = self.keep(
            self._large_visits().groupBy("set_id").agg(largest_group)
        )
        if not primary_groups.row_count:
            return self.search(self.visits)
        cliques = self._cliques(primary_groups.rows)
        clique_components = cliques.selectExpr("set_id AS node", "root AS component")
        # Materialize first: aggregating by group would stop Spark from splitting a skewed join.
        memberships = self.keep(self._settle(self.visits, clique_components)).rows
        return self.search(memberships).unionByName(cliques)

    def _narrowed_to(self, memberships: WriteResult) -> Self:
        """Filter to the sets in ``memberships`` to reduce the shuffle, if their ids fit a broadcast."""
        if memberships.row_count * _ID_BYTES > BROADCAST_BYTES.of(
            self.sets.sparkSession
        ):
            return self
        set_ids = F.broadcast(memberships.rows.select("set_id"))
        return replace(self, sets=self.sets.join(set_ids, "set_id", "semi"))

    def _large_visits(self) -> DataFrame:
        with_group_load = _with_key_aggregates(
            self.keep, self.visits, "group", group_load=F.sum("load")
        )
        return with_group_load.filter(F.col("group_load") > 2 * self.block_load)

    def _cliques(self, primary_groups: DataFrame) -> DataFrame:
        """Return the forest of sets close enough to their primary group's centre to form a clique.

        Two sets containing a and b of the centre's c shingles share at least a + b - c. They are
        guaranteed to match if, for each set, a - c / 2 is at least ``overlap_share`` of its size.
        """
        members = self.keep(
            _deduplicate_sets(self.candidates.join(primary_groups, "set_id"), "group")
        ).rows
        ratio = self.rule.overlap_share
        overlap_margin = 2 * F.size(F.array_intersect("shared", "centre")).cast(
            "long"
        ) - F.size("centre")
        is_near_centre = (
            overlap_margin * ratio.denominator
            >= 2 * ratio.numerator * F.col("n_shingles")
        )
        clique_members = members.join(
            self.keep(_compute_group_centres(members)).rows, "group"
        ).filter(is_near_centre)
        clique_members = self.keep(
            clique_members.select("set_id", "group", "copies")
        ).rows
        cliques = _with_key_aggregates(
            self.keep,
            clique_members,
            "group",
            root=F.min("set_id"),
            size=F.sum("copies"),
        )
        return self.keep(
            cliques.selectExpr("set_id", "root", "size - copies AS links")
        ).rows

    def _settle(self, memberships: DataFrame, components: DataFrame) -> DataFrame:
        """Label memberships with their known component, and flag each group's largest as ``settled``."""
        members = self.keep(
            _with_component(memberships.drop("component"), components)
        ).rows
        component_sizes = members.groupBy("group", "component").count()
        largest_components = component_sizes.groupBy("group").agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("components"),
        )
        is_settled = F.expr("component = largest.component AND largest.count > 1")
        return members.join(self.keep(largest_components).rows, "group").withColumn(
            "settled", is_settled
        )

    def _seats(self, memberships: DataFrame, neighbours_only: bool) -> DataFrame:
        """Assign each (set, group) pair a block and the range of blocks to compare it with."""
        is_settled = F.col("settled")
        unsettled_blocks = F.col("unsettled_blocks")
        block_counts = {
            name: F.ceil(
                F.sum(F.col("load") * condition.cast("long")) / self.block_load
            )
            for name, condition in (
                ("unsettled_blocks", ~is_settled),
                ("settled_blocks", is_settled),
            )
        }
        set_hash = F.xxhash64("set_id")
        block = F.when(
            is_settled, unsettled_blocks + F.pmod(set_hash, "settled_blocks")
        )
        block = block.otherwise(F.pmod(set_hash, unsettled_blocks))
        first_block = F.lit(0)
        last_block = (
            unsettled_blocks
            + F.when(is_settled, 0).otherwise(F.col("settled_blocks"))
            - 1
        )
        if neighbours_only:
            first_block = F.greatest(first_block, block - 1)
            last_block = F.least(last_block, block + 1)
        assignment = F.struct(
            "group",
            block.alias("block"),
            first_block.alias("first_other"),
            last_block.alias("last_other"),
        )
        with_block_counts = _with_key_aggregates(
            self.keep, memberships, "group", **block_counts
        )
        # The collected list is bounded: a set belongs to at most one group per prefix shingle.
        return with_block_counts.groupBy("set_id").agg(
            F.first("component").alias("component"),
            F.collect_list(assignment).alias("seats"),
        )


@contextmanager
def _prepare_join(
    docs: DataFrame, words: int, threshold: float, shard_bytes: int, block_sets: int
) -> Iterator[_PreparedJoin]:
    """Build the shingle sets and candidate groups. Temporary tables last until the context exits."""
    matcher = _JaccardMatcher(words, Fraction(str(threshold)))
    shards = Shards.of(docs.select("doc_id", "text"), shard_bytes)
    with temporary_steps(docs.sparkSession) as keep:
        frequencies = shards.census(matcher.count, _frequency_bucket)
        sets = keep(
            shards.for_all_rows(
                shards.meet(frequencies, matcher.describe, _SETS_SCHEMA)
            )
        ).rows
        load = F.greatest("n_shingles", F.lit(_SHINGLES_PER_SET)).alias("load")
        prefixes = (
            sets.filter(F.isnotnull("set_id"))
            .select("set_id", load, "prefix")
            .dropDuplicates(["set_id"])
            .select("set_id", "load", F.explode("prefix").alias("shingle"))
        )
        prefix_groups = _with_key_aggregates(
            keep, prefixes, "shingle", group=F.min("set_id"), sets=F.count("*")
        )
        memberships = keep(
            prefix_groups.filter("sets > 1")
            .select("set_id", "load", "group")
            .distinct()
        ).rows
        initial_memberships = memberships.withColumns(
            {"component": F.col("set_id"), "settled": F.lit(False)}
        )
        yield _PreparedJoin(
            matcher, sets, initial_memberships, block_sets * _SHINGLES_PER_SET, keep
        )


def _deduplicate_sets(candidates: DataFrame, *extra_columns: str) -> DataFrame:
    first_values = [
        F.first(name).alias(name) for name in ("n_shingles", "shared", *extra_columns)
    ]
    return candidates.groupBy("set_id").agg(F.count("*").alias("copies"), *first_values)


def _compute_group_centres(members: DataFrame) -> DataFrame:
    """Compute each group's centre: the shingles found in a majority of its sampled sets.

    A centre is at most twice the size of the largest sampled set.
    """
    buckets = members.groupBy(
        "group", F.pmod(F.xxhash64("set_id"), F.lit(_CENTRE_SAMPLE_SIZE))
    )
    sample = buckets.agg(F.min_by("shared", "set_id").alias("shared"))
    sample = sample.withColumn("voters", F.count("*").over(Window.partitionBy("group")))
    sample_shingles = sample.select(
        "group", "voters", F.explode("shared").alias("shingle")
    )
    majority_shingles = (
        sample_shingles.groupBy(*sample_shingles.columns)
        .count()
        .filter("2 * count > voters")
    )
    return majority_shingles.groupBy("group").agg(
        F.collect_list("shingle").alias("centre")
    )


def _frequency_bucket(tally: KeyStats) -> np.ndarray:
    """Quantize document frequency to a one-byte log-scale bucket. Bucket 0 means a single document."""
    return np.minimum(np.ceil(6 * np.log2(tally.weights)), 255).astype(np.uint8)


def _ceil_multiply(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Compute ``ceil(sizes * ratio)`` using exact integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def _with_key_aggregates(
    keep: Callable[[DataFrame], WriteResult],
    rows: DataFrame,
    key: str,
    **aggregates: Column
) -> DataFrame:
    """Join per-key aggregates back onto each row, tolerating arbitrary key skew.

    Spark's skew join optimization applies only to a join of two plain shuffles, so the aggregates
    are materialized first.
    """
    aggregated = rows.groupBy(key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return rows.join(keep(aggregated).rows, key)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", F.coalesce("component", "set_id"))
