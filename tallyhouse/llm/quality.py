"""Document quality filtering on text statistics: two heuristic rules, then boosted trees."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    interval_mask,
    ngram_hashes,
    mix64,
    run_start_mask,
    segment_sums,
    valid_window_mask,
)
from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.columns import (
    clean_text,
    to_struct_array,
    batched_udf,
    with_struct_fields,
)
from tallyhouse.llm.sampling import bounded_sample
from tallyhouse.llm.texts import TextSpans, Texts, to_list_array

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

# Model features. The score is non-increasing in those marked -1 and non-decreasing in those marked 1.
MONOTONE_CONSTRAINTS = {
    "words": 0,
    "chars_per_word": 0,
    "words_per_line": 0,
    "letter_share": 1,
    "capital_share": -1,
    "digit_share": 0,
    "symbol_share": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "doubled_word_share": -1,
}

_BASE_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_SCHEMA = ", ".join(f"{name} long" for name in _BASE_STATS)
_RESULT_SCHEMA += ", base_failed boolean, kept boolean, quality_score double"


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
) -> BoostedTrees:
    """Train on at most ``sample_size`` documents with a ``quality`` of 0 or 1 in ``labels``.

    Label rows containing a null are dropped, and multiple labels per ``doc_id`` are averaged. With
    no labels, every text scores 0.5, so only the heuristic rules reject documents.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    sampled_labels = bounded_sample(valid_labels, sample_size, "doc_id", "quality")
    sampled_labels = sampled_labels.groupBy("doc_id").agg(
        F.avg("quality").alias("label")
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features_udf = batched_udf(_extract_feature_lists, "array<double>")
    examples = labelled.select(
        "doc_id", features_udf(clean_text()).alias("features"), "label"
    )
    rows = examples.distinct().orderBy("doc_id", "features").take(sample_size)
    return BoostedTrees.fit(
        np.array([row.features for row in rows]).reshape(-1, len(MONOTONE_CONSTRAINTS)),
        np.array([row.label for row in rows]),
        np.array([constraints.get(name, 0) for name in MONOTONE_CONSTRAINTS]),
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Add full-text statistics and a ``kept`` flag to each document, without a shuffle.

    * ``n_words``, split on ASCII whitespace, along with ``word_chars`` and ``n_symbols``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    * ``base_failed``: fewer than 20 words, or more than 30% of them repeated;
    * ``quality_score``: the model's score, which must reach ``threshold`` for a text to be kept.

    Null and empty texts get zero counts and fail. Existing columns with these names are overwritten
    and others are preserved. Duplicate rows are preserved, and empty input gives empty output. A
    task holds about 1 MB of text in memory at a time, or a single longer text.
    """

    def score_batch(column: pa.Array) -> pa.Array:
        stats = _compute_text_stats(Texts.of(column))
        n_words = stats["n_words"]
        score = model.probability(_build_feature_matrix(stats))
        failed = (n_words < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return to_struct_array(
            **{name: stats[name] for name in _BASE_STATS},
            base_failed=failed,
            kept=~failed & (score >= threshold),
            quality_score=score,
        )

    return with_struct_fields(
        docs, batched_udf(score_batch, _RESULT_SCHEMA)(clean_text())
    )


def _compute_text_stats(texts: Texts) -> dict[str, np.ndarray]:
    in_word = texts.in_word()
    is_upper = texts.within("A", "Z")
    words = texts.pieces(in_word)
    hashes = _hashes_per_text(words)
    is_symbol = np.any([texts.data == symbol for symbol in SYMBOLS], axis=0)
    # Every non-ASCII character counts as a letter.
    is_letter = is_upper | texts.within("a", "z") | (texts.data >= 0xC0)
    n_lines, n_dup_lines = _count_lines(texts, words)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(in_word & texts.opens_character(), texts.offsets),
        "n_symbols": segment_sums(is_symbol, texts.offsets),
        "n_letters": segment_sums(is_letter, texts.offsets),
        "n_capitals": segment_sums(is_upper, texts.offsets),
        "n_digits": segment_sums(texts.within("0", "9"), texts.offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(hashes, words.offsets),
        "n_doubled_words": segment_sums(~run_start_mask(hashes), words.offsets),
    }


def _hashes_per_text(spans: TextSpans) -> np.ndarray:
    """Hash spans with a per-text salt, so equal spans match only within the same text."""
    span_counts = np.diff(spans.offsets)
    return spans.hashes() ^ np.repeat(mix64(np.arange(len(span_counts))), span_counts)


def _count_lines(texts: Texts, words: TextSpans) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.pieces(texts.data != ord("\n"))
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(_hashes_per_text(lines), return_index=True)[1]] = False
    return segment_sums(has_word, lines.offsets), segment_sums(
        is_duplicate, lines.offsets
    )


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(valid_window_mask(offsets, REPEAT_WINDOW))
    ngrams = ngram_hashes(hashes, REPEAT_WINDOW)[starts]
    sorted_ngrams = np.sort(ngrams)
    duplicates = sorted_ngrams[~run_start_mask(sorted_ngrams)]
    if not len(duplicates):
        return np.zeros(len(offsets) - 1, np.int64)
    starts = starts[
        duplicates.take(np.searchsorted(duplicates, ngrams), mode="clip") == ngrams
    ]
    return segment_sums(
        interval_mask(starts, starts + REPEAT_WINDOW, len(hashes)), offsets
    )


def _build_feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    words, chars, lines = (
        np.maximum(stats[n], 1) for n in ("n_words", "word_chars", "n_lines")
    )
    features = {
        "words": stats["n_words"],
        "chars_per_word": stats["word_chars"] / words,
        "words_per_line": stats["n_words"] / lines,
        "letter_share": stats["n_letters"] / chars,
        "capital_share": stats["n_capitals"] / chars,
        "digit_share": stats["n_digits"] / chars,
        "symbol_share": stats["n_symbols"] / chars,
        "repeated_line_share": stats["n_dup_lines"] / lines,
        "repeated_word_share": stats["n_repeat_words"] / words,
        "doubled_word_share": stats["n_doubled_words"] / words,
    }
    return np.column_stack([features[name] for name in MONOTONE_CONSTRAINTS])


def _extract_feature_lists(column: pa.Array) -> pa.Array:
    features = _build_feature_matrix(_compute_text_stats(Texts.of(column)))
    return to_list_array(
        features.ravel(), len(MONOTONE_CONSTRAINTS) * np.arange(len(features) + 1)
    )
