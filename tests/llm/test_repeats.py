"""Check byte-level and word-level substring deduplication against brute-force references."""

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.fm_index import FMIndex, WaveletTree
from tallyhouse.llm.substring_dedup import remove_repeated_words
from tallyhouse.llm.suffix_array import build_lcp_array, build_suffix_array
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    DOCS_SCHEMA,
    sort_rows,
    generate_text,
    generate_repetitive_corpus,
    split_words,
)
from tests.support import configured

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
both = pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
LAYOUTS = [{}, {"shard_bytes": 1500}, {"shard_bytes": 1500, "hot_contexts": 0}]


def brute_force_repeats(rows, tokenize, window, order_key):
    """Remove windows that also occur with a smaller order key, and yield each document's result."""
    rows = [(doc_id, tokenize(text)) for doc_id, text in rows]
    first_seen = {}
    for doc_id, tokens in rows:
        for start in range(len(tokens) - window + 1):
            ngram = tokens[start : start + window]
            position = order_key(doc_id, start)
            first_seen[ngram] = min(first_seen.get(ngram, position), position)
    for doc_id, tokens in rows:
        removed = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            if first_seen[tokens[start : start + window]] < order_key(doc_id, start):
                removed[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        kept_tokens = [
            token for token, is_removed in zip(tokens, removed) if not is_removed
        ]
        yield doc_id, len(tokens), sum(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], kept_tokens


def expected_bytes(rows, window=50):
    def order_key(doc_id, _):
        return doc_id is None, doc_id or 0

    return sort_rows(
        brute_force_repeats(rows, lambda text: (text or "").encode(), window, order_key)
    )


def expected_words(rows, window=20):
    def order_key(doc_id, start):
        return doc_id is None, doc_id or 0, start

    return sort_rows(
        brute_force_repeats(
            rows, lambda text: tuple(split_words(text)), window, order_key
        )
    )


def get_removed_spans(row):
    return [tuple(span) for span in row.removed_spans]


def found_bytes(result):
    return sort_rows(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            get_removed_spans(row),
            [*row.kept_bytes],
        )
        for row in result.collect()
    )


def found_words(result):
    return sort_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            get_removed_spans(row),
            split_words(row.text),
        )
        for row in result.collect()
    )


@hypothesis_settings
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=90).map(bytes), st.integers(1, 100)
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    text *= 2
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert list(suffix_array) == sorted(
        range(len(text)), key=lambda start: text[start : start + depth]
    )
    prefixes = [text[start : start + depth] for start in suffix_array]
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert list(build_lcp_array(data, suffix_array, depth)) == expected_lcp


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 2, 3]), max_size=80))
def test_matching_statistics_count_only_earlier_occurrences(body):
    text = bytes([1, 2, 3, *body, 0])
    symbols = np.array([*text])
    positions = np.arange(len(text))
    match_lengths = FMIndex(symbols, positions, depth=6).matching_statistics(
        symbols, positions, positions, 6
    )
    for end, length in enumerate(match_lengths):
        suffixes = [text[start:end] for start in range(max(0, end - 6), end)]
        earlier_matches = [
            suffix
            for suffix in suffixes
            if 0 not in suffix and text.find(suffix) < end - len(suffix)
        ]
        assert length == max(map(len, earlier_matches), default=0)


def test_wavelet_tree_size_is_close_to_entropy():
    _, symbols, counts = np.unique(
        np.random.default_rng(0).zipf(1.5, 100_000),
        return_inverse=True,
        return_counts=True,
    )
    entropy = -(counts * np.log2(counts / counts.sum())).sum()
    bits = sum(64 * len(level.words) for level in WaveletTree(symbols).levels)
    assert bits < entropy + len(symbols) < len(symbols) * np.log2(len(counts)) / 2


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("window", [50, 7])
def test_byte_dedup_matches_brute_force_across_shard_layouts(spark, layout, window):
    rows = generate_repetitive_corpus(seed=window)
    result = remove_repeated_bytes(
        spark.createDataFrame(rows, DOCS_SCHEMA), window, **layout
    )
    assert found_bytes(result) == expected_bytes(rows, window)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("window", [20, 2])
def test_word_dedup_matches_brute_force_across_shard_layouts(spark, layout, window):
    rows = generate_repetitive_corpus(seed=window)
    result = remove_repeated_words(
        spark.createDataFrame(rows, DOCS_SCHEMA), window, **layout
    )
    assert found_words(result) == expected_words(rows, window)


def test_detects_duplicate_at_end_of_long_document(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 70_000)
    rows = [
        (1, long_text[-900:]),
        (2, long_text),
        (3, generate_text(rng, 50) + " " + long_text[1000:300_000]),
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    assert found_bytes(remove_repeated_bytes(docs, shard_bytes=9000)) == expected_bytes(
        rows
    )
    assert found_words(remove_repeated_words(docs, shard_bytes=9000)) == expected_words(
        rows
    )


def test_passage_in_every_shard_is_deduplicated_across_arrow_batches(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 30)
    rows = [
        (doc_id, f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}")
        for doc_id in range(150)
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    layout = {"shard_bytes": 1000, "hot_contexts": 50}
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert found_bytes(remove_repeated_bytes(docs, **layout)) == expected_bytes(
            rows
        )
        assert found_words(remove_repeated_words(docs, **layout)) == expected_words(
            rows
        )


def test_split_multibyte_character_is_dropped_from_text(spark):
    docs = spark.createDataFrame([(1, "-abcdé-"), (2, "+abcdè+")], DOCS_SCHEMA)
    row = remove_repeated_bytes(docs, window=5).filter("doc_id = 2").first()
    assert (row.text, row.kept_bytes) == ("++", b"+\xa8+")


def test_preserves_whitespace_around_removed_words(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, " x\n\na  b c\ty\nz")], DOCS_SCHEMA)
    assert (
        remove_repeated_words(docs, window=3).filter("doc_id = 2").first().text
        == " x\n\ny\nz"
    )


@both
def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark, remove):
    schema = "shard string, text string, `a.b` array<int>, n_removed string, doc_id int"
    row = remove(spark.createDataFrame([("mine", None, [1], "old", 3)], schema)).first()
    assert (row.shard, row.text, row["a.b"], row.n_removed, row.doc_id) == (
        "mine",
        "",
        [1],
        0,
        3,
    )


@both
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []


@both
def test_texts_are_shuffled_only_once(spark, remove):
    result = remove(
        spark.createDataFrame(generate_repetitive_corpus(seed=3), DOCS_SCHEMA),
        shard_bytes=5000,
    )
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("== Initial Plan ==")[0].count("ReusedExchange") == 2
