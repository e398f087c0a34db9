"""Test that heavily duplicated rows neither skew shards nor affect correctness."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tallyhouse.llm.shards import Shards
from tallyhouse.llm.substring_dedup import remove_repeated_words
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import DOCS_SCHEMA, apply_random_edits, sort_rows, generate_text
from tests.llm.test_repeats import (
    expected_bytes,
    expected_words,
    found_bytes,
    found_words,
)

SHARD_BYTES = 3000
REPEATS = 120


@pytest.fixture(scope="module")
def rows():
    """Twenty unique rows, plus many copies of a near duplicate of doc 3, a new text and a null."""
    rng = random.Random(0)
    unique_rows = [(doc_id, generate_text(rng, 120)) for doc_id in range(20)]
    hot_rows = [
        (50, apply_random_edits(rng, unique_rows[3][1], 1)),
        (60, generate_text(rng, 40)),
        (None, None),
    ]
    return unique_rows + hot_rows * REPEATS


@pytest.fixture
def docs(spark, rows):
    indexed_rows = [(*row, i) for i, row in enumerate(rows)]
    return spark.createDataFrame(indexed_rows, f"{DOCS_SCHEMA}, slice int")


def test_duplicates_do_not_skew_shards(docs):
    shard_sizes_df = Shards.of(docs, SHARD_BYTES).rows.groupBy("shard").count()
    total_rows, max_shard_rows = shard_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 20 + 3 * 2 and max_shard_rows < 15


@pytest.mark.parametrize(
    ("remove", "found", "expected"),
    [
        (remove_repeated_bytes, found_bytes, expected_bytes),
        (remove_repeated_words, found_words, expected_words),
    ],
)
def test_substring_dedup_handles_duplicate_rows_and_preserves_columns(
    docs, rows, remove, found, expected
):
    result_df = remove(docs, shard_bytes=SHARD_BYTES)
    assert found(result_df) == expected(rows)
    assert dict(result_df.select("slice", "doc_id").collect()) == {
        i: doc_id for i, (doc_id, _) in enumerate(rows)
    }


def test_link_counts_include_every_duplicate(docs):
    actual = jaccard_join(docs, shard_bytes=SHARD_BYTES).drop("n_shingles").collect()
    unique_rows = [(doc_id, doc_id, REPEATS * (doc_id == 3)) for doc_id in range(20)]
    hot_rows = [(50, 3, REPEATS), (60, 60, REPEATS - 1), (None, None, 0)]
    assert sort_rows(actual) == sort_rows(unique_rows + hot_rows * REPEATS)


def test_keeps_one_copy_unless_near_duplicate_of_earlier_doc(docs):
    counts_df = (
        drop_near_duplicates(docs, shard_bytes=SHARD_BYTES).groupBy("doc_id").count()
    )
    assert dict(counts_df.collect()) == dict.fromkeys([*range(20), 60], 1) | {
        None: REPEATS
    }
