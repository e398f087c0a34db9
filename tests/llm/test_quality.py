"""Test text statistics against a Python reference, monotonic constraints and held-out accuracy."""

import random
import re
from collections import Counter

import numpy as np

from tallyhouse.llm import queries
from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import (
    DOCS_SCHEMA,
    sort_rows,
    generate_text,
    generate_repetitive_corpus,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    num_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    fails_rules = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        fails_rules,
    )


def test_edge_case_statistics_match_reference_without_labels(spark):
    long_text = generate_text(random.Random(0), 200_000)
    texts = [
        "a\na\n \n \n\na \na\r\na",
        "#a* $%&\xa0|<>\x0b😀",
        long_text + "\n" + long_text[:5000],
    ]
    rows = generate_repetitive_corpus(seed=4) + list(enumerate(texts))
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    model = fit_quality_model(
        docs, spark.createDataFrame([(None, 0), (1, None)], LABELS_SCHEMA)
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert sort_rows(score_quality(docs, model).drop("text").collect()) == sort_rows(
        (*row, not row[-1], 0.5) for row in expected
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = 1.0 * (
        np.sin(9 * features).sum(axis=1) + features[:, 0] - features[:, 1] > 0.5
    )
    model = BoostedTrees.fit(features, labels, np.array([1, -1, 0]))

    def get_score_deltas(feature_idx):
        return model.probability(
            features + 0.1 * np.eye(3)[feature_idx]
        ) - model.probability(features)

    assert get_score_deltas(0).min() >= -1e-12 and get_score_deltas(0).max() > 0
    assert get_score_deltas(1).max() <= 1e-12 and get_score_deltas(1).min() < 0
    assert get_score_deltas(2).min() < 0 < get_score_deltas(2).max()


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels_df.filter("doc_id % 3 > 0"), sample_size=250)
    predictions = (
        score_quality(docs, model)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert (
        np.mean([(row.quality_score >= 0.5) == row.quality for row in predictions])
        >= 0.95
    )


def test_handles_duplicate_labels_conflicting_columns_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(1, "word", "old", 7)] * 2, f"{DOCS_SCHEMA}, kept string, quality int"
    )
    model = fit_quality_model(
        docs, spark.createDataFrame([(1, 0), (1, 1)], LABELS_SCHEMA)
    )
    scored_df = score_quality(docs, model).select("kept", "quality", "quality_score")
    assert sort_rows(scored_df.collect()) == [(False, 7, 0.5)] * 2
    empty_df = docs.limit(0)
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect() == []
    )
