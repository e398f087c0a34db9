"""Rule-based URL filtering, falling back to two character-level language models.

One model is trained on accepted URLs and the other on rejected URLs. Both are variable-order Markov
models with Witten-Bell (1991) smoothing, which interpolates each order with the next lower one.
The per-character log-likelihood ratio is calibrated on held-out URLs.

Every task keeps the counts for the most frequent contexts in memory. The remaining counts stay in a
table and are joined to the URLs that need them, so a model can exceed any one machine's memory.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    expand_ranges,
    find_runs,
    segment_sums,
)
from tallyhouse.llm.columns import (
    clean_text,
    temp_column_name,
    batched_udf,
    with_struct_fields,
)
from tallyhouse.llm.texts import Texts, to_list_array, iter_chunks
from tallyhouse.operators.materialize import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords common in the hostnames of advertising, adult, gambling, pharmacy and spam sites.
UNWANTED_WORDS = (
    *("ads", "adserver", "banner", "tracker"),
    *("adult", "escort", "porn", "xxx"),
    *("bet", "bets", "betting", "casino", "poker", "slots"),
    *("pills", "viagra"),
    *("spam", "warez"),
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Sentinel that pads the start and end of a URL. This byte never occurs in valid UTF-8.
_BOUNDARY_BYTE = 0xFF
_MAX_ORDER = 6
_CLASS_LABELS = ("accepted", "rejected")

_Numbers = TypeVar("_Numbers", np.ndarray, Column)


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Generate weak labels: a ``url`` is ``rejected`` if its host contains any of ``words``."""
    pattern = f"(?<![a-z])({'|'.join(map(re.escape, words))})(?![a-z])"
    return pages.select("url", _extract_host().rlike(pattern).alias("rejected"))


def fit_url_model(
    examples: DataFrame, order: int = 5, max_grams: int = 500_000
) -> "UrlModel":
    """Fit a model on the ``url`` and ``rejected`` columns, skipping rows with no host or label.

    Uses an 80/20 training/calibration split. The model rejects nothing unless both classes occur.

    No n-grams are pruned: up to ``max_grams`` stay in memory and the rest go to a scratch table that
    lives as long as the application. ``max_grams`` trades memory for joins without affecting results.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order lies between 0 and {_MAX_ORDER}")

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                class_texts = batch["text"].filter(
                    batch["rejected"].to_numpy() == label
                )
                for chunk in iter_chunks(class_texts, 1 << 20):
                    for ngrams in _iter_ngram_suffixes(
                        _pack_ngrams(Texts.of(chunk), order), order
                    ):
                        unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                        class_counts = {
                            "accepted": counts * (1 - label),
                            "rejected": counts * label,
                        }
                        yield pa.record_batch({"gram": unique_ngrams} | class_counts)

    rejected = F.col("rejected").cast("boolean").cast("int").alias("rejected")
    labeled = (
        examples.filter(_extract_host() != "")
        .select(_normalize_url().alias("text"), rejected)
        .dropna()
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    partial_counts = labeled.filter(~is_holdout).mapInArrow(
        count_ngrams, "gram long, accepted long, rejected long"
    )
    totals = partial_counts.groupBy("gram").agg(
        *[F.sum(label).alias(label) for label in _CLASS_LABELS]
    )
    contexts = materialize(
        _group_by_context(totals),
        **{label: F.sum(f"{label}_total") for label in _CLASS_LABELS},
    )
    frequent_contexts, rare_contexts = _split_frequent_contexts(
        contexts.rows, max_grams
    )
    frequent_counts = frequent_contexts.select(
        F.explode("counts").alias("gram", "seen")
    ).select("gram", "seen.*")
    model = replace(UrlModel.of(frequent_counts.toArrow(), order), rest=rare_contexts)
    if not all(contexts.measures[label] for label in _CLASS_LABELS):
        return model

    scored = _with_log_ratio(labeled.filter(is_holdout), "ratio", F.col("text"), model)
    scored = scored.select(F.round("ratio", 2).alias("ratio"), "rejected")
    histogram = scored.groupBy("ratio").agg(F.count("*"), F.sum("rejected")).collect()
    slope, offset = _fit_platt_scaling(
        *np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    return replace(model, slope=slope, offset=offset)


def filter_urls(
    pages: DataFrame,
    model: "UrlModel",
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    The longest matching rule takes precedence, with ties going to block rules. If no rule matches,
    a URL is blocked when its calibrated probability exceeds ``threshold``.

    A URL that is null or has no ``://`` gets an empty host and path. URLs without a host are
    allowed. Long URLs are scored without truncation. Existing columns with the output names are
    overwritten; other columns and duplicate rows are preserved. Empty input gives empty output.

    Row order is preserved. If the model has a ``rest`` table, scoring takes an extra pass over the
    URLs and shuffles the rows twice, so drop any unneeded wide columns first.
    """
    ratio_col = temp_column_name()
    scored = _with_log_ratio(pages, ratio_col, _normalize_url(), model)
    probability = 0.5 + 0.5 * F.tanh(
        (model.slope * F.col(ratio_col) + model.offset) / 2
    )
    url_fields = F.struct(
        _extract_host().alias("host"),
        F.regexp_extract(clean_text("url"), _URL_PATTERN, 2).alias("path"),
        F.when(_extract_host() != "", probability)
        .otherwise(0.0)
        .alias("block_probability"),
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    rule_verdicts = [
        F.when(
            _matches_rule(rule),
            _verdict_struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
        )
    ]
    verdict = F.coalesce(
        *rule_verdicts, _verdict_struct(F.lit(None).cast("string"), model_verdict)
    )
    return with_struct_fields(
        with_struct_fields(scored, url_fields).drop(ratio_col), verdict
    )


@dataclass(frozen=True)
class UrlModel:
    """Sorted n-grams and contexts, with one column of counts per class (accepted, rejected).

    Each context is stored either in memory with all of its n-grams, or as a row of ``rest``.
    """

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    slope: float = 0.0
    offset: float = -np.inf
    rest: DataFrame | None = None

    @classmethod
    def of(cls, ngram_counts: pa.Table, order: int) -> Self:
        ngram_counts = ngram_counts.sort_by("gram")
        # Append a sentinel that never matches, so binary searches always stay in bounds.
        ngrams = np.append(ngram_counts["gram"], np.iinfo(np.int64).max)
        counts = np.column_stack(
            [np.append(ngram_counts[label], 0) for label in _CLASS_LABELS]
        )
        starts, _ = find_runs(run_start_mask(ngrams >> 8))
        totals, followers = (
            np.add.reduceat(values, starts) for values in (counts, np.sign(counts))
        )
        return cls(order, ngrams, counts, ngrams[starts] >> 8, totals, followers)

    def log_ratios(self, column: pa.Array) -> np.ndarray:
        """Return the per-byte log-likelihood ratio (rejected over accepted) of each text."""
        if self.rest is not None:
            raise ValueError(
                "a part of this model is in a table: score with filter_urls"
            )
        texts = Texts.of(column)
        sizes = np.diff(texts.offsets) + 1
        p_accepted, p_rejected = self._chances(_pack_ngrams(texts, self.order)).T
        return (
            np.add.reduceat(
                np.log(p_rejected / p_accepted), sizes_to_offsets(sizes)[:-1]
            )
            / sizes
        )

    def _chances(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each n-gram's last byte, using in-memory contexts."""
        probs = np.full((len(ngrams), 2), 1 / 256)
        for suffixes in _iter_ngram_suffixes(ngrams, self.order):
            counts = _look_up(self.grams, suffixes, self.counts)[0]
            totals, followers = _look_up(
                self.contexts, suffixes >> 8, self.totals, self.followers
            )
            probs = _smoothed_probability(
                probs, counts, totals, np.maximum(followers, 1)
            )
        return probs

    def _lacks_context(self, ngrams: np.ndarray) -> np.ndarray:
        return self.contexts[np.searchsorted(self.contexts, ngrams >> 8)] != ngrams >> 8


def _with_log_ratio(
    df: DataFrame, output_col: str, text: Column, model: UrlModel
) -> DataFrame:
    """Add the log ratio of ``text``: the in-memory score plus any gain from ``model.rest``."""
    local_model = replace(model, rest=None)
    ratio_udf = batched_udf(
        lambda column: pa.array(local_model.log_ratios(column)), "double"
    )
    if model.rest is None:
        return df.withColumn(output_col, ratio_udf(text))
    join_key = temp_column_name()
    partition_col = temp_column_name()
    row_id_col = temp_column_name()
    gains = _compute_text_gains(
        df.select(text.alias("text")), local_model, model.rest
    ).toDF(join_key, output_col)
    temp_cols = {
        join_key: text,
        partition_col: F.spark_partition_id(),
        row_id_col: F.monotonically_increasing_id(),
    }
    joined = df.withColumns(temp_cols).join(gains.hint("merge"), join_key, "left")
    ordered = joined.repartitionByRange(partition_col).sortWithinPartitions(row_id_col)
    return ordered.withColumn(
        output_col, ratio_udf(F.col(join_key)) + F.coalesce(output_col, F.lit(0.0))
    ).drop(*temp_cols)


def _compute_text_gains(
    texts: DataFrame, local_model: UrlModel, rare_contexts: DataFrame
) -> DataFrame:
    """Compute the log ratio gain from ``rare_contexts`` for each ``text`` that contains one."""

    def find_unresolved_ngrams(column: pa.Array) -> pa.Array:
        batch = Texts.of(column)
        ngrams = _pack_ngrams(batch, local_model.order)
        # A context is never more frequent than its suffixes, so if it is in memory, they are too.
        is_missing = local_model._lacks_context(ngrams)
        sizes = segment_sums(is_missing, sizes_to_offsets(np.diff(batch.offsets) + 1))
        return to_list_array(ngrams[is_missing], sizes_to_offsets(sizes))

    # Use a surrogate key to avoid shuffling the full text once for each of its bytes.
    texts = materialize(
        texts.distinct().withColumn("id", F.monotonically_increasing_id())
    ).rows
    unresolved = texts.select(
        "id", batched_udf(find_unresolved_ngrams, "array<long>")("text").alias("grams")
    )
    occurrences = unresolved.select("id", F.explode("grams").alias("gram"))
    ngram_gains = _compute_ngram_gains(
        occurrences.select("gram").distinct(), local_model, rare_contexts
    )
    # Sum as decimals so the result does not depend on row order.
    total_gain = (
        F.sum(F.col("gain").cast("decimal(18, 14)")).cast("double").alias("gain")
    )
    # Without the merge hints, Spark estimates only one n-gram per text and broadcasts them.
    text_gains = (
        occurrences.join(ngram_gains.hint("merge"), "gram")
        .groupBy("id")
        .agg(total_gain)
    )
    gain_per_byte = F.col("gain") / (F.octet_length("text") + 1)
    return texts.join(text_gains.hint("merge"), "id").select(
        "text", gain_per_byte.alias("gain")
    )


def _compute_ngram_gains(
    ngrams: DataFrame, local_model: UrlModel, rare_contexts: DataFrame
) -> DataFrame:
    """Compute each ``gram``'s log ratio ``gain`` from extending smoothing to its rare contexts."""

    def expand_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full_ngrams = batch["gram"].to_numpy()
            probs = dict(
                zip(_CLASS_LABELS, local_model._chances(full_ngrams).T, strict=True)
            )
            for suffixes in _iter_ngram_suffixes(full_ngrams, local_model.order):
                suffix_batch = pa.record_batch(
                    {"gram": full_ngrams, "ending": suffixes} | probs
                )
                yield suffix_batch.filter(local_model._lacks_context(suffixes))

    def smooth(backoff_prob: Column, stats: Column) -> Column:
        return _smoothed_probability(
            backoff_prob, stats["seen"], stats["total"], stats["followers"]
        )

    def log_gain(label: str) -> Column:
        stats = F.struct(
            "context",
            F.coalesce(F.try_element_at("counts", "ending")[label], F.lit(0)).alias(
                "seen"
            ),
            F.col(f"{label}_total").alias("total"),
            F.greatest(f"{label}_followers", F.lit(1)).alias("followers"),
        )
        shortest_first = F.sort_array(F.collect_list(stats))
        return F.log(F.aggregate(shortest_first, F.col(label), smooth) / F.col(label))

    suffix_df = ngrams.mapInArrow(
        expand_suffixes, "gram long, ending long, accepted double, rejected double"
    )
    matched = suffix_df.join(
        rare_contexts.hint("merge"), F.shiftright("ending", 8) == F.col("context")
    )
    gain = log_gain("rejected") - log_gain("accepted")
    return (
        matched.groupBy("gram", *_CLASS_LABELS)
        .agg(gain.alias("gain"))
        .select("gram", "gain")
    )


def _extract_host() -> Column:
    raw_host = F.regexp_extract(clean_text("url"), _URL_PATTERN, 1)
    return F.translate(raw_host, ascii_uppercase, ascii_lowercase)


def _normalize_url() -> Column:
    """Strip the scheme and lowercase the URL. Return an empty string if there is no host."""
    return F.lower(F.regexp_extract(clean_text("url"), "(?s)://([^/?#].*|)", 1))


def _matches_rule(rule: UrlRule) -> Column:
    host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    return host_matches & F.col("path").startswith(rule.path)


def _verdict_struct(rule: Column, verdict: Column) -> Column:
    return F.struct(rule.alias("rule"), verdict.alias("verdict"))


def _pack_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Pack each byte or end marker and its ``order`` preceding bytes into an int with a leading 1."""
    sizes = np.diff(texts.offsets)
    starts = texts.offsets[:-1] + (order + 1) * np.arange(1, len(texts) + 1)
    padded = np.full(len(texts.data) + (order + 1) * len(texts) + 1, _BOUNDARY_BYTE)
    padded[expand_ranges(starts, sizes)] = texts.data
    target_idx = expand_ranges(starts, sizes + 1)
    packed = 0
    for lag in range(order + 1):
        packed = packed | (padded[target_idx - lag] << 8 * lag)
    return packed | (1 << 8 * (order + 1))


def _iter_ngram_suffixes(ngrams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram suffixes of each length, shortest first, packed with a leading 1."""
    return (ngrams % 256**length + 256**length for length in range(1, order + 2))


def _smoothed_probability(
    backoff_prob: _Numbers, count: _Numbers, total: _Numbers, followers: _Numbers
) -> _Numbers:
    """Return the Witten-Bell estimate of P(byte | context), given the next lower-order estimate."""
    return (count + followers * backoff_prob) / (total + followers)


def _look_up(
    keys: np.ndarray, queries: np.ndarray, *tables: np.ndarray
) -> list[np.ndarray]:
    indices = np.searchsorted(keys, queries)
    indices[keys[indices] != queries] = len(keys) - 1
    return [table.take(indices, axis=0) for table in tables]


def _group_by_context(ngram_counts: DataFrame) -> DataFrame:
    """Aggregate to one row per ``context``, with a ``counts`` map of at most 256 n-grams."""
    return ngram_counts.groupBy(F.shiftright("gram", 8).alias("context")).agg(
        F.map_from_entries(
            F.collect_list(F.struct("gram", F.struct(*_CLASS_LABELS)))
        ).alias("counts"),
        *[F.sum(label).alias(f"{label}_total") for label in _CLASS_LABELS],
        *[
            F.count_if(F.col(label) > 0).alias(f"{label}_followers")
            for label in _CLASS_LABELS
        ],
    )


def _split_frequent_contexts(
    contexts: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split contexts into the most frequent (up to ``limit`` n-grams total) and the rest, if any."""
    freq_bucket = F.floor(4 * F.log2(F.col("accepted_total") + F.col("rejected_total")))
    bucket_sizes = contexts.groupBy(freq_bucket).agg(F.sum(F.size("counts"))).collect()
    for cutoff, num_ngrams in sorted(bucket_sizes, reverse=True):
        limit -= num_ngrams
        if limit < 0:
            return contexts.filter(freq_bucket > cutoff), contexts.filter(
                freq_bucket <= cutoff
            )
    return contexts, None


def _fit_platt_scaling(
    ratios: np.ndarray, url_counts: np.ndarray, rejected_counts: np.ndarray
) -> list[float]:
    """Fit Platt scaling to a histogram, regularized towards a slope of 1 and an offset of 0.

    Each iteration minimizes the Jaakkola-Jordan bound, so it cannot overshoot.
    """
    features = np.column_stack([ratios, np.ones(len(ratios))])
    prior = np.array([1.0, 0.0])
    coefs = prior
    rhs = prior + features.T @ (rejected_counts - url_counts / 2)
    for _ in range(10_000):
        abs_logits = np.maximum(np.abs(features @ coefs), 1e-9)
        weights = url_counts * np.tanh(abs_logits / 2) / (2 * abs_logits)
        prev_coefs = coefs
        coefs = np.linalg.solve(np.eye(2) + (features.T * weights) @ features, rhs)
        if np.abs(coefs - prev_coefs).max() < 1e-5:
            break
    return coefs.tolist()
