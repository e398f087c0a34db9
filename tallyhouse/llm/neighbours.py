"""Approximate nearest neighbour search by inner product, using learned partitions.

Each vector is stored in the partition that a classifier scores highest for it. A query probes its
top-scoring partitions and is scored exactly against their vectors. The number of probes is the
smallest that reaches the target recall on a sample of queries, measured against brute-force search.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import sizes_to_offsets
from tallyhouse.llm.columns import batched_udf
from tallyhouse.llm.partitioning import Router
from tallyhouse.llm.sampling import bounded_sample
from tallyhouse.llm.texts import to_list_array
from tallyhouse.operators.frames import empty_df
from tallyhouse.operators.materialize import materialize

log = logging.getLogger(__name__)

_SCORED_SCHEMA = "query_id long, vec_id long, score double, part int"
_SAMPLES_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """Partitioned index. ``rows`` has ``vec_id, vector, part``; ``sizes`` has partition row counts."""

    rows: DataFrame
    router: Router | None
    sizes: np.ndarray
    dimensions: int


def build_index(
    vectors: DataFrame, sample_size: int = 8192, parts: int | None = None
) -> VectorIndex:
    """Build an index from ``vec_id`` and ``embedding``, training on ``sample_size`` rows.

    Rows are dropped if the id is null, or if the vector is null, all zeros, not of the most common
    length, or contains a null or non-finite value. Duplicate ids keep the lexicographically largest
    vector. Other columns are ignored. By default, ``parts`` scales with the square root of the row
    count.
    """
    lengths_df = (
        _filter_valid_vectors(vectors).groupBy(F.size("vector").alias("length")).count()
    )
    most_common = lengths_df.orderBy(F.desc("count"), "length").first()
    if not most_common:
        return VectorIndex(
            _filter_valid_vectors(vectors), None, np.zeros(0, np.int64), 0
        )
    unique_vectors = materialize(_deduplicate_vectors(vectors, most_common.length))
    sample = _to_matrix(
        bounded_sample(unique_vectors.rows, sample_size, "vec_id").toArrow()["vector"]
    )
    parts = parts or min(
        int(sqrt(unique_vectors.row_count) / 4), len(sample) // _SAMPLES_PER_PARTITION
    )
    router = Router.fit(sample, max(1, min(parts, len(sample))))
    partition_id = _map_vectors(
        lambda own: pa.array(router.scores(own).argmax(axis=1), pa.int32()), "int"
    )
    indexed_df = materialize(unique_vectors.rows.withColumn("part", partition_id)).rows
    return VectorIndex(
        indexed_df,
        router,
        _count_per_partition(indexed_df, router.parts),
        most_common.length,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    query_sample_size: int = 256,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` neighbours.

    ``queries`` is validated and deduplicated as in ``build_index``. A query never matches its own
    id and always gets ``k`` rows, or all other vectors if there are fewer. Scores are exact
    double-precision inner products, with ties broken by the smaller id. The result is empty if
    there are no vectors or no queries.

    Each task compares about ``tile_rows`` vectors from one partition with about as many queries, so
    a large or frequently probed partition is split across many tasks.
    """
    unique_queries = materialize(_deduplicate_vectors(queries, index.dimensions))
    if not unique_queries.row_count:
        return empty_df(
            queries.sparkSession, "query_id long, rank int, vec_id long, score double"
        )
    query_sample = bounded_sample(
        unique_queries.rows, query_sample_size, "vector", "vec_id"
    ).toArrow()
    num_probes = _estimate_num_probes(index, query_sample, k, recall)
    router = index.router
    sizes = index.sizes

    def select_partitions(own: np.ndarray) -> pa.Array:
        order = np.argsort(-router.scores(own), axis=1, kind="stable")
        needs_candidates = np.cumsum(sizes[order], axis=1) - sizes[order] <= k
        is_probed = needs_candidates | (np.arange(router.parts) < num_probes)
        return to_list_array(
            order[is_probed].astype(np.int32), sizes_to_offsets(is_probed.sum(axis=1))
        )

    def rank_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _find_top_candidates(tile_queries, tile_vectors, k)

    routed_df = materialize(
        unique_queries.rows.withColumn(
            "parts", _map_vectors(select_partitions, "array<int>")
        )
    ).rows
    probes_df = routed_df.select("vec_id", "vector", F.explode("parts").alias("part"))
    num_cells = _tiles_per_partition(sizes, tile_rows)
    num_blocks = _tiles_per_partition(
        _count_per_partition(probes_df, router.parts), tile_rows
    )
    tile_keys = ("part", "cell", "block")
    query_groups = _replicate_to_tiles(
        probes_df, own=("block", num_blocks), every=("cell", num_cells)
    ).groupBy(*tile_keys)
    vector_groups = _replicate_to_tiles(
        index.rows, own=("cell", num_cells), every=("block", num_blocks)
    ).groupBy(*tile_keys)
    scored_df = query_groups.cogroup(vector_groups).applyInArrow(
        rank_tile, _SCORED_SCHEMA
    )
    return _top_k_per_query(scored_df, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: value.isNotNull() & (F.abs(value) < inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _deduplicate_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_vectors(df).filter(F.size("vector") == dimensions)
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy().reshape(len(array), -1)


def _map_vectors(func: Callable[[np.ndarray], pa.Array], result_type: str) -> Column:
    return batched_udf(lambda column: func(_to_matrix(column)), result_type)("vector")


def _count_per_partition(df: DataFrame, parts: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(parts)])


def _tiles_per_partition(counts: np.ndarray, tile_rows: int) -> Column:
    return F.lit([max(1, ceil(count / tile_rows)) for count in counts])[F.col("part")]


def _replicate_to_tiles(
    df: DataFrame, own: tuple[str, Column], every: tuple[str, Column]
) -> DataFrame:
    """Salt rows along the ``own`` axis of their partition's grid and replicate along ``every``."""
    salted_df = df.withColumn(own[0], F.pmod(F.hash("vec_id"), own[1]))
    return salted_df.withColumn(every[0], F.explode(F.sequence(F.lit(0), every[1] - 1)))


def _top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _estimate_num_probes(
    index: VectorIndex, query_sample: pa.Table, k: int, recall: float
) -> int:
    """Estimate the probes needed to reach ``recall``, using brute-force search as ground truth."""

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_candidates(
                query_sample, pa.table(batch), k
            ).to_batches()

    ground_truth = (
        _top_k_per_query(index.rows.mapInArrow(search_brute_force, _SCORED_SCHEMA), k)
        .select("query_id", "part")
        .collect()
    )
    order = np.argsort(
        -index.router.scores(_to_matrix(query_sample["vector"])), axis=1, kind="stable"
    )
    partition_ranks = dict(
        zip(query_sample["vec_id"].to_pylist(), np.argsort(order, axis=1) + 1)
    )
    probe_depths = np.sort(
        [partition_ranks[query_id][part] for query_id, part in ground_truth] or [1]
    )
    num_probes = int(probe_depths[max(0, ceil(recall * len(probe_depths)) - 1)])
    sample_recall = np.mean(probe_depths <= num_probes)
    log.info(
        "%d of %d partitions give a recall of %.3f",
        num_probes,
        index.router.parts,
        sample_recall,
    )
    return num_probes


def _find_top_candidates(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query by inner product.

    Matrix multiplication may round scores differently for identical vectors, so it is only used to
    build a shortlist, which is then rescored.
    """
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    results = [(query_ids[:0], np.zeros(0, np.int64), np.zeros(0))]
    if len(query_ids) and len(candidate_ids):
        query_vectors = _to_matrix(queries["vector"])
        vectors = _to_matrix(candidates["vector"])
        tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
        cutoff_rank = min(k + 1, len(candidate_ids))
        for offset in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            approx_scores = (
                query_vectors[offset : offset + _QUERY_BATCH_SIZE] @ vectors.T
            )
            thresholds = np.partition(approx_scores, -cutoff_rank, axis=1)[
                :, -cutoff_rank
            ]
            for i, (row, threshold) in enumerate(
                zip(approx_scores, thresholds), start=offset
            ):
                shortlist = np.flatnonzero(
                    (row >= threshold - tolerance[i]) & (candidate_ids != query_ids[i])
                )
                scores = (vectors[shortlist] * query_vectors[i]).sum(axis=1)
                top_k = np.lexsort([candidate_ids[shortlist], -scores])[:k]
                results.append(
                    (query_ids[i].repeat(len(top_k)), shortlist[top_k], scores[top_k])
                )
    query_id, row, score = map(np.concatenate, zip(*results))
    part = candidates["part"].take(row)
    return pa.table(
        {
            "query_id": query_id,
            "vec_id": candidate_ids[row],
            "score": score,
            "part": part,
        }
    )
