"""Test nearest-neighbour recall against brute force, and the balance of learned partitions."""

from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import build_index, nearest_neighbours
from tallyhouse.llm.partitioning import balanced_partition, directions, build_knn_graph

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=count)]
    points += 0.4 * rng.normal(size=points.shape)
    return (points * rng.uniform(0.8, 1.2, (count, 1))).astype(np.float32)


def check_scores_and_get_recall(neighbours_df, vectors):
    """Assert that scores and ranking are correct, and return recall@20."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    rows_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert set(rows_by_query) == set(ids[ids % 20 == 0])
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = dict(zip(ids, (matrix * matrix[ids == query_id]).sum(axis=1)))
        del scores[query_id]
        assert [row.rank for row in rows] == list(range(1, 21))
        assert [row.score for row in rows] == [scores[row.vec_id] for row in rows]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        ground_truth = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:20]
        hits += len({row.vec_id for row in rows} & set(ground_truth))
    return hits / (20 * len(rows_by_query))


def test_partitions_are_balanced_with_low_edge_cut():
    points = directions(generate_clustered_vectors(1500))
    graph = build_knn_graph(points)
    labels = balanced_partition(points, graph, 7)
    assert np.bincount(labels).max() <= 215
    assert np.mean(labels[graph] != labels[:, None]) < 0.15


def test_clustered_vectors_need_few_probes_despite_duplicates(spark, caplog):
    points = generate_clustered_vectors(3000)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    with caplog.at_level("INFO", "tallyhouse.llm.neighbours"):
        neighbours_df = nearest_neighbours(
            build_index(vectors_df, 1000),
            vectors_df.filter("vec_id % 20 = 0"),
            tile_rows=40,
        )
    num_probes, num_partitions, _ = caplog.records[-1].args
    assert (
        check_scores_and_get_recall(neighbours_df, vectors) >= 0.9
        and num_probes <= num_partitions / 2
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings_df = queries.read_table(spark, sample_dir, "embeddings")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    assert (
        check_scores_and_get_recall(
            queries.embedding_neighbours(spark, sample_dir), vectors
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0] * 5000,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
    ]
    rows += [
        (1, [-3.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, "mine") for row in rows], f"{VECTORS_SCHEMA}, vector string"
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, parts=3), vectors_df.filter("vec_id % 10 = 0")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_rows(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(build_index(vectors_df), vectors_df)
    assert (neighbours_df.columns, neighbours_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
