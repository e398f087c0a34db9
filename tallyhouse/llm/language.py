"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A suffix automaton is built from each language's labelled text. A document is parsed greedily, left
to right, into the longest phrases the automaton matches. Cross entropy is estimated as phrases per
byte times the bits needed to encode a phrase's position in the training text. The language with
the lowest estimate is the prediction.
"""

from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import interval_mask, sizes_to_offsets, segment_sums
from tallyhouse.llm.columns import (
    clean_text,
    to_struct_array,
    batched_udf,
    with_struct_fields,
)
from tallyhouse.llm.texts import Texts

UNDETERMINED = "und"
# Texts are split into segments of this many bytes for vectorized parsing. Phrases never cross a
# segment boundary.
SEGMENT_SIZE = 256

_RESULT_SCHEMA = "lang_pred string, score double, margin double, bits_per_byte double"
_LETTER_PATTERN = r"\p{L}"
_MAX_LANGUAGES = 500
# This byte never occurs in valid UTF-8, so it is safe for padding a text's last segment.
_PAD_BYTE = 0xFF


def fit_language_model(
    labelled: DataFrame, texts_per_language: int = 64, excerpt_chars: int = 1024
) -> "LanguageModel":
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The training sample is limited to the middle ``excerpt_chars`` characters of up to
    ``texts_per_language`` texts per language. Texts are sampled by hash, and duplicates count once.
    """
    text = clean_text()
    excerpt_start = (
        F.greatest(F.lit(0), ((F.length(text) - excerpt_chars) / 2).cast("int")) + 1
    )
    valid_df = labelled.filter(
        F.col("lang").isNotNull() & text.rlike(_LETTER_PATTERN)
    ).select(
        F.col("lang").cast("string").alias("lang"),
        F.xxhash64(text).alias("draw"),
        F.substring(text, excerpt_start, excerpt_chars).alias("excerpt"),
    )
    # Keep one row per hash bucket to bound each task's output, even if most rows are duplicates.
    buckets = valid_df.groupBy(
        "lang", F.pmod("draw", F.lit(4 * texts_per_language)).alias("lot")
    )
    excerpts_df = buckets.agg(F.min_by("excerpt", "draw").alias("excerpt"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample_df = excerpts_df.withColumn("place", rank).filter(
        F.col("place") <= texts_per_language
    )
    rows = sample_df.orderBy("lang", "lot").take(
        _MAX_LANGUAGES * texts_per_language + 1
    )
    samples = {
        lang: " ".join(row.excerpt for row in group)
        for lang, group in groupby(rows, lambda r: r.lang)
    }
    if len(samples) > _MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")
    training_texts = (
        normalize_letters(pa.array(samples.values(), pa.string()))
        .to_arrow()
        .to_pylist()
    )
    return LanguageModel(tuple(samples), tuple(map(SuffixAutomaton.of, training_texts)))


def identify_language(docs: DataFrame, model: "LanguageModel") -> DataFrame:
    """Predict each document's language from its full ``text`` alone, adding these columns:

    * ``lang_pred``: the predicted language, with ties broken alphabetically;
    * ``score`` (0 to 1): the fraction of bytes that extend a phrase in that language;
    * ``margin`` (0 to 1): the relative cross-entropy gap to the second-best language;
    * ``bits_per_byte``: the cross entropy under the predicted language.

    Null texts and texts without letters get ``und`` and zeros, as do all texts if the model has no
    languages. Existing columns with these names are overwritten; other columns and duplicate rows
    are preserved. Empty input returns an empty DataFrame. Each task holds a few megabytes of text
    in memory at a time, or a single longer text.
    """
    return with_struct_fields(
        docs, batched_udf(model.predict, _RESULT_SCHEMA, portion=4 << 20)(clean_text())
    )


def normalize_letters(column: pa.Array) -> Texts:
    """Lowercase the texts and collapse each run of non-letter ASCII characters to one space."""
    texts = Texts.of(pc.utf8_lower(column))
    is_letter = texts.within("a", "z") | (texts.data >= 0x80)
    after_letter = np.concatenate([[False], is_letter])
    after_letter[texts.offsets] = False
    normalized = np.maximum(texts.data * is_letter, np.uint8(ord(" ")))
    return Texts(normalized, texts.offsets).keep(is_letter | after_letter[:-1])


@dataclass(frozen=True)
class SuffixAutomaton:
    """Minimal automaton that matches exactly the substrings of a text. The initial state is 0."""

    text_size: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> Self:
        """Build the automaton with the online algorithm of Blumer et al., 1985."""
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte], state = last, suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte], state = clone, suffix_links[state]
        return cls(
            text_size=len(text),
            sources=np.repeat(
                np.arange(len(transitions), dtype=np.int32),
                [len(edges) for edges in transitions],
            ),
            labels=np.array(
                [byte for edges in transitions for byte in edges], np.uint8
            ),
            targets=np.array(
                [target for edges in transitions for target in edges.values()], np.int32
            ),
        )

    def continuations(self, segments: np.ndarray) -> np.ndarray:
        """Count the bytes in each segment (column) that extend a match rather than start a phrase."""
        table, columns = self._parsing_table()
        states = np.ones(segments.shape[1], np.int32)
        phrase_counts = np.zeros(segments.shape[1], np.int32)
        for row in segments:
            states = table.take((states >> 1) + columns.take(row))
            phrase_counts += states & 1
        return len(segments) - phrase_counts

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the transition table and its byte-to-column mapping.

        Each (state, byte) entry is twice the next state's offset, plus one if a new phrase starts.
        The table is dense, so it is only kept in memory while its language is being parsed.
        """
        in_alphabet = np.bincount(self.labels, minlength=256) > 0
        columns = (np.cumsum(in_alphabet) * in_alphabet).astype(np.int32)
        width = int(in_alphabet.sum()) + 1
        entries = 2 * width * self.targets
        from_root = self.sources == 0
        restart_row = np.ones(width, np.int32)
        restart_row[columns[self.labels[from_root]]] += entries[from_root]
        table = np.tile(restart_row, self.targets.max() + 1)
        table[self.sources * width + columns[self.labels]] = entries + from_root
        return table, columns


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    automata: tuple[SuffixAutomaton, ...]

    def count_phrases(self, texts: Texts) -> np.ndarray:
        """Return the phrase count for each text (row) and language (column)."""
        sizes = np.diff(texts.offsets)
        offsets = sizes_to_offsets(-(-sizes // SEGMENT_SIZE))
        padded = np.full(offsets[-1] * SEGMENT_SIZE, _PAD_BYTE, np.uint8)
        starts = offsets[:-1] * SEGMENT_SIZE
        padded[interval_mask(starts, starts + sizes, len(padded))] = texts.data
        segments = np.ascontiguousarray(padded.reshape(-1, SEGMENT_SIZE).T)
        continuation_counts = [
            segment_sums(automaton.continuations(segments), offsets)
            for automaton in self.automata
        ]
        return sizes[:, None] - np.column_stack(continuation_counts)

    def predict(self, column: pa.Array) -> pa.Array:
        predictions = np.full(len(column), UNDETERMINED, object)
        score, margin, bits = np.zeros((3, len(column)))
        valid_idx = np.flatnonzero(pc.match_substring_regex(column, _LETTER_PATTERN))
        if self.languages and len(valid_idx):
            texts = normalize_letters(column.take(valid_idx))
            phrase_rates = self.count_phrases(texts) / np.diff(texts.offsets)[:, None]
            entropies = phrase_rates * np.log2(
                [automaton.text_size + 1 for automaton in self.automata]
            )
            best = entropies.argmin(axis=1)
            ranked = np.sort(entropies, axis=1)
            predictions[valid_idx] = np.array(self.languages, object)[best]
            score[valid_idx] = 1 - phrase_rates[np.arange(len(best)), best]
            margin[valid_idx] = (
                1 - ranked[:, 0] / ranked[:, 1] if len(self.languages) > 1 else 1
            )
            bits[valid_idx] = ranked[:, 0]
        predictions = pa.array(predictions, pa.string())
        return to_struct_array(
            lang_pred=predictions, score=score, margin=margin, bits_per_byte=bits
        )
