"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.divide_skip import merge_skip
from tallyhouse.llm.jaccard_join import (
    _PreparedJoin,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_random_edits,
    sort_rows,
    generate_text,
    generate_repetitive_corpus,
    split_words,
)


def brute_force_jaccard_join(rows, shingle_size, threshold):
    """Return each row's shingle set, link count and the row indices of its connected component."""
    shingle_sets = []
    for _, text in rows:
        words = tuple(word.encode().lower() for word in split_words(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({words[start : start + shingle_size] for start in starts})
    link_counts = Counter()
    components = [{i} for i in range(len(rows))]
    for (left_idx, left), (right_idx, right) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            link_counts.update([left_idx, right_idx])
            merged = components[left_idx] | components[right_idx]
            for member in merged:
                components[member] = merged
    return [
        (shingles, link_counts[i], components[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def smallest_id(rows, members):
    return min(
        (rows[member][0] for member in members if rows[member][0] is not None),
        default=None,
    )


def generate_near_duplicate_corpus(seed):
    """Extend the corpus with borderline near duplicates, an edit chain and exact duplicates."""
    rng = random.Random(seed)
    base_text = generate_text(rng, 120)
    edit_chain = [generate_text(rng, 90)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = (
        [
            apply_random_edits(rng, base_text, rng.choice([1, 1, 2, 3]))
            for _ in range(70)
        ]
        + edit_chain
        + ["a b"] * 60
    )
    return generate_repetitive_corpus(seed) + list(
        enumerate(rng.sample(texts, len(texts)), start=5000)
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sets(st.integers(0, 15)).map(sorted), max_size=9), st.integers(1, 6))
def test_merge_skip_returns_all_values_meeting_min_count(posting_lists, min_count):
    counts = Counter(value for values in posting_lists for value in values)
    assert list(merge_skip(posting_lists, min_count)) == sorted(
        c for c in counts.items() if c[1] >= min_count
    )


@pytest.mark.parametrize(
    ("words", "threshold", "layout"),
    [
        (4, 0.85, {}),
        (4, 0.85, {"shard_bytes": 5000, "block_sets": 6}),
        (1, 0.3, {"block_sets": 40}),
        (2, 0.9, {"block_sets": 1}),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, words, threshold, layout):
    rows = generate_near_duplicate_corpus(seed=words)
    result_df = jaccard_join(
        spark.createDataFrame(rows, DOCS_SCHEMA), words, threshold, **layout
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (row[0], len(shingles), smallest_id(rows, members), link_count)
        for row, (shingles, link_count, members) in zip(
            rows, brute_force_jaccard_join(rows, words, threshold)
        )
    )


def test_highly_similar_docs_are_linked_without_tile_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    base_texts = generate_text(rng, 400), generate_text(rng, 300)
    rows = list(
        enumerate(
            apply_random_edits(rng, rng.choice(base_texts), 1) for _ in range(300)
        )
    )
    rows += [(1000 + doc_id, text) for doc_id, text in rows[:20]]
    search_row_counts = []
    original_search = _PreparedJoin.search

    def search_spy(join, visits):
        forest_df = original_search(join, visits)
        search_row_counts.append(forest_df.count())
        return forest_df

    monkeypatch.setattr(_PreparedJoin, "search", search_spy)
    result_df = jaccard_join(
        spark.createDataFrame(rows, DOCS_SCHEMA), 4, 0.85, block_sets=8
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (row[0], len(shingles), smallest_id(rows, members), link_count)
        for row, (shingles, link_count, members) in zip(
            rows, brute_force_jaccard_join(rows, 4, 0.85)
        )
    )
    assert search_row_counts == [0]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_range_text(start, end):
        return " ".join(map(str, range(start, end)))

    texts = [
        make_range_text(0, 20),
        make_range_text(0, 17),
        make_range_text(1, 17) + " x y z",
    ]
    texts += [
        make_range_text(100, 60_000),
        make_range_text(100, 50_000),
        make_range_text(8000, 60_000),
    ]
    result_df = jaccard_join(
        spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA), 1, 0.85
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        3,
    ]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = generate_near_duplicate_corpus(seed=7)
    docs = spark.createDataFrame(
        [(*row, "mine", 1) for row in rows], f"{DOCS_SCHEMA}, rank string, stays int"
    )
    deduped_rows = drop_near_duplicates(
        docs, shard_bytes=20_000, block_sets=2
    ).collect()
    components = {
        frozenset(members) for _, _, members in brute_force_jaccard_join(rows, 5, 0.8)
    }
    assert sort_rows(
        (row.doc_id, row.rank, row.stays) for row in deduped_rows
    ) == sort_rows((smallest_id(rows, members), "mine", 1) for members in components)


@pytest.mark.parametrize("operator", [jaccard_join, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
