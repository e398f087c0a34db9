"""Test cross-parsing against a naive substring search, and language ID on held-out texts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.language import (
    SEGMENT_SIZE,
    LanguageModel,
    SuffixAutomaton,
    fit_language_model,
    identify_language,
)
from tallyhouse.llm.texts import Texts
from tests.llm.corpus import generate_text

LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages that share an alphabet.
SYLLABLES = {"aa": ("ta", "ro", "mi", "len"), "bb": ("at", "or", "im", "nel")}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 60, SYLLABLES[lang]), lang)
        for lang in ["aa"] * 30 + ["bb"] * 3
    ]
    edge_cases = [(None, "cc"), ("123", "cc"), ("unlabelled", None)]
    return fit_language_model(
        spark.createDataFrame(rows + rows[:1] * 50 + edge_cases, LABELLED_SCHEMA)
    )


def reference_phrase_count(text, training_text):
    count = 0
    for start in range(0, len(text), SEGMENT_SIZE):
        remaining = text[start : start + SEGMENT_SIZE]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in training_text:
                length += 1
            remaining, count = remaining[length:], count + 1
    return count


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.text("ab ", min_size=1, max_size=60),
    st.lists(st.text("abc ", max_size=40), min_size=1),
)
def test_phrase_counts_use_longest_match(training_text, texts):
    texts = [*texts, training_text * 20]
    single_lang_model = LanguageModel(
        ("xx",), (SuffixAutomaton.of(training_text.encode()),)
    )
    phrase_counts = single_lang_model.count_phrases(Texts.of(pa.array(texts)))[:, 0]
    assert list(phrase_counts) == [
        reference_phrase_count(text, training_text) for text in texts
    ]


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 8, SYLLABLES[lang]).upper(), lang)
        for lang in ["aa", "bb"] * 40
    ]
    predictions = identify_language(
        spark.createDataFrame(rows, LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == ("aa", "bb")
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    text = generate_text(rng, 100_000, SYLLABLES["aa"]) + generate_text(
        rng, 300_000, SYLLABLES["bb"]
    )
    predictions_df = identify_language(
        spark.createDataFrame([(text, "aa")], LABELLED_SCHEMA), model
    )
    assert predictions_df.first().lang_pred == "bb"


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    texts = [None, "", "12 + 3 € …", "語", "語"]
    docs = spark.createDataFrame(
        [(text, "old") for text in texts], "text string, score string"
    )
    predictions = [
        (row.lang_pred, row.score) for row in identify_language(docs, model).collect()
    ]
    assert predictions == [("und", 0)] * 3 + [("bb", 0)] * 2
    assert identify_language(docs.limit(0), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = spark.createDataFrame([("same", "zz"), ("same", "yy")], LABELLED_SCHEMA)
    assert identify_language(docs, fit_language_model(docs)).first().lang_pred == "yy"
    assert (
        identify_language(docs, fit_language_model(docs.limit(0))).first().lang_pred
        == "und"
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.language_id(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
