"""Resample a corpus to target mixture weights using soft domain assignments.

A naive Bayes classifier gives each document a posterior over domains. Per-document sampling rates
are then fitted so that the expected token count of every domain and source meets its target. The
implementation uses only DataFrame expressions, so no Python runs on the executors.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import clean_text, temp_column_name, with_struct_fields
from tallyhouse.operators.materialize import WriteResult, materialize
from tallyhouse.operators.narrowing import estimate_broadcast_size, adaptive_lookup_join

log = logging.getLogger(__name__)

MAX_DOMAINS = 64

# Words are hashed into this many features to bound the size of the broadcast classifier.
_NUM_FEATURES = 1 << 16
_SMOOTHING = 0.1
# Words are not independent, so a text's log-likelihood is scaled to at most this many average words.
_EVIDENCE_WORDS = 4
# In the token-weighted metric, the curvature is at most 1 for domains plus 1 for sources. Any step
# size below 2 / 2 therefore converges, and this one is fastest when the two are independent.
_STEP_SIZE = 2 / 3
_CHECKPOINT_INTERVAL = 12
# Up to this size (about 400 sources), source residuals are inlined as literals to avoid a join.
_INLINE_BYTES = 32 << 10


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. ``weights`` has ``feature`` and a log-likelihood ``weight_<n>`` per domain."""

    domains: tuple[str, ...]
    weights: DataFrame


def fit_domain_classifier(
    labelled: DataFrame, texts_per_domain: int = 2000
) -> DomainClassifier:
    """Fit a naive Bayes classifier on ``text`` and ``domain``, ignoring rows with a null domain.

    Trains on a deduplicated sample of about ``texts_per_domain`` texts per domain. If there are no
    labels, the classifier has a single domain with an empty name.
    """
    valid_df = labelled.select(
        F.col("domain").cast("string"), clean_text().alias("text")
    ).dropna()
    sizes = dict(
        valid_df.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
    ) or {"": 1}
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")
    domain_idx = F.array_position(F.lit(list(sizes)), F.col("domain")).cast("int") - 1
    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit(list(sizes.values()))[domain_idx])
        < texts_per_domain
    )
    sample_df = (
        valid_df.filter(is_sampled)
        .select(domain_idx.alias("domain"), "text")
        .distinct()
    )
    words_df = sample_df.select("domain", F.explode(_words()).alias("word")).filter(
        F.col("word") != ""
    )

    weight_cols = [f"weight_{n}" for n in range(len(sizes))]
    counts_df = words_df.groupBy(_feature_index().alias("feature")).agg(
        *[
            F.count_if(F.col("domain") == n).alias(name)
            for n, name in enumerate(weight_cols)
        ]
    )
    counts = materialize(
        counts_df, **{name: F.coalesce(F.sum(name), F.lit(0)) for name in weight_cols}
    )
    log_likelihoods = {
        name: F.log(
            (F.col(name) + _SMOOTHING)
            / (counts.measures[name] + _SMOOTHING * _NUM_FEATURES)
        )
        for name in weight_cols
    }
    return DomainClassifier(tuple(sizes), counts.rows.withColumns(log_likelihoods))


def compute_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float] | None = None,
    source_weights: Mapping[str, float] | None = None,
    token_budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 60,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens`` (word count), ``posteriors``, ``rate`` and ``copies`` to every document.

    Rates lie between 0 and ``max_rate`` and minimize the squared residuals of the expected token
    counts per domain and per ``source``. They are fitted by projected gradient descent, with one
    aggregation over all documents per step, until every residual is within ``tolerance`` relative
    to its domain's or source's size. Infeasible targets produce the closest mixture and a warning.
    ``copies`` is the rate after stochastic rounding.

    Weights are relative. Unlisted domains and sources get zero weight, and those without tokens are
    ignored. Weights default to the square roots of the current token shares, and the budget to the
    current token count. Every source, including null, has its own target regardless of cardinality.

    Null texts and texts without words get zero tokens and uniform posteriors. Duplicate rows all
    count towards the totals and get the same result; null ids are treated like any other id.
    Existing columns with an output name are overwritten and others are preserved. Empty input
    returns an empty DataFrame.
    """
    if min([0, *(domain_weights or {}).values(), *(source_weights or {}).values()]) < 0:
        raise ValueError("weights cannot be negative")
    doc_hash = F.xxhash64("doc_id", "text", "source")
    domain_indices = range(len(classifier.domains))
    materialized = materialize(_compute_domain_posteriors(docs, doc_hash, classifier))
    rates_df = materialized.rows.withColumns(
        {"rate": F.lit(1.0), "source_miss": F.lit(0.0)}
    )
    if materialized.row_count:
        weights = domain_weights, source_weights
        targets = _TokenTargets.of(rates_df, classifier.domains, *weights, token_budget)
        rates_df = _descend(rates_df, targets, max_rate, tolerance, max_steps)

    uniform_noise = F.pmod(F.xxhash64("identity", F.lit(seed)), F.lit(2**53)) / 2**53
    posteriors = F.array(*[f"posterior_{n}" for n in domain_indices])
    result = F.struct(
        "n_tokens",
        F.map_from_arrays(F.lit(list(classifier.domains)), posteriors).alias(
            "posteriors"
        ),
        "rate",
        F.floor(F.col("rate") + uniform_noise).alias("copies"),
    )
    results_df = rates_df.select("id", "identity", result.alias("result"))
    # Precompute the hash as a column so the text is only shuffled if the caller selects it.
    hash_col = temp_column_name()
    join_condition = [
        docs["doc_id"].eqNullSafe(results_df["id"]),
        F.col(hash_col) == results_df["identity"],
    ]
    joined_df = with_struct_fields(
        docs.withColumn(hash_col, doc_hash).join(results_df, join_condition),
        results_df["result"],
    )
    return joined_df.drop(hash_col, *[results_df[name] for name in results_df.columns])


def resample(docs: DataFrame) -> DataFrame:
    """Repeat each ``compute_sampling_rates`` row ``copies`` times, numbered from 1 in ``copy``."""
    sampled_df = docs.filter(F.col("copies") > 0)
    return sampled_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _words() -> Column:
    return F.split(clean_text(), r"[\x20\x09-\x0D]")


def _feature_index() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(_NUM_FEATURES))


def _source_join_key(source: Column) -> Column:
    """Build a null-safe string join key that treats null as a distinct source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _compute_domain_posteriors(
    docs: DataFrame, doc_hash: Column, classifier: DomainClassifier
) -> DataFrame:
    """Return one row per distinct document, with posteriors and ``tokens`` summed over duplicates.

    A document's words are partially aggregated in the task that read it, before the shuffle.
    """
    domain_indices = range(len(classifier.domains))
    words_df = docs.select(
        F.col("doc_id").alias("id"),
        doc_hash.alias("identity"),
        _source_join_key(F.col("source")).alias("source"),
        "text",
    ).select(
        "id", "identity", "source", F.posexplode(_words()).alias("position", "word")
    )
    is_word = F.col("word") != ""
    totals_df = (
        words_df.withColumn("feature", F.when(is_word, _feature_index()))
        .join(F.broadcast(classifier.weights), "feature", "left")
        .groupBy("id", "identity", "source")
        .agg(
            F.count_if(F.col("position") == 0).alias("repeats"),
            F.count_if(is_word).alias("tokens"),
            *[
                F.coalesce(F.sum(f"weight_{n}"), F.lit(0.0)).alias(f"weight_{n}")
                for n in domain_indices
            ],
        )
        .withColumn("n_tokens", F.expr("tokens div repeats"))
    )
    scale = F.least("n_tokens", F.lit(_EVIDENCE_WORDS)) / F.greatest("tokens", F.lit(1))
    totals_df = totals_df.withColumn(
        "best", F.array_max(F.array(*[f"weight_{n}" for n in domain_indices]))
    )
    odds = [
        F.exp((F.col(f"weight_{n}") - F.col("best")) * scale) for n in domain_indices
    ]
    posteriors = [
        (odds[n] / F.col("all_odds")).alias(f"posterior_{n}") for n in domain_indices
    ]
    totals_df = totals_df.withColumn("all_odds", sum(odds))
    return totals_df.select(
        "id", "identity", "source", "tokens", "n_tokens", *posteriors
    )


def _aggregate_by_source(rates_df: DataFrame, num_domains: int) -> DataFrame:
    """Compute each source's size and its expected tokens per domain at the current rates."""
    expected_tokens = F.col("tokens") * F.col("rate")
    return rates_df.groupBy("source").agg(
        F.sum("tokens").alias("size"),
        F.sum(expected_tokens).alias("taken"),
        F.max("source_miss").alias("last_miss"),
        *[
            F.sum(expected_tokens * F.col(f"posterior_{n}")).alias(f"taken_{n}")
            for n in range(num_domains)
        ],
    )


def _domain_token_sums(num_domains: int) -> dict[str, Column]:
    return {f"taken_{n}": F.sum(f"taken_{n}") for n in range(num_domains)}


class _TokenTargets(NamedTuple):
    """Current and target token counts per domain, and an expression for each source's target."""

    domain_sizes: np.ndarray
    of_domains: np.ndarray
    of_source: Column

    @classmethod
    def of(
        cls,
        rates_df: DataFrame,
        domains: Sequence[str],
        domain_weights: Mapping[str, float] | None,
        source_weights: Mapping[str, float] | None,
        token_budget: float | None,
    ) -> Self:
        source_weight = _source_weight(source_weights)
        sources_df = _aggregate_by_source(rates_df, len(domains))
        token_sums = _domain_token_sums(len(domains)).values()
        *domain_tokens, total_weight = sources_df.agg(
            *token_sums, F.sum(source_weight)
        ).first()
        sizes = np.array(domain_tokens)
        budget = float(sizes.sum() if token_budget is None else token_budget)
        target_weights = np.sqrt(sizes)
        if domain_weights is not None:
            target_weights = np.array(
                [domain_weights.get(name, 0.0) for name in domains]
            ) * (sizes > 0)
        domain_targets = budget * target_weights / (target_weights.sum() or 1)
        return cls(
            np.maximum(sizes, 1),
            domain_targets,
            budget * source_weight / (total_weight or 1),
        )

    def misses(self, rates_df: DataFrame) -> tuple[np.ndarray, WriteResult]:
        """Return size-normalized residuals: an array for domains and a table for sources."""
        residual = (F.col("taken") - self.of_source) / F.greatest("size", F.lit(1))
        token_sums = _domain_token_sums(len(self.of_domains))
        sources_df = _aggregate_by_source(rates_df, len(token_sums)).withColumn(
            "source_miss", residual
        )
        source_stats = materialize(
            sources_df,
            **token_sums,
            worst=F.max(F.abs("source_miss")),
            change=F.max(F.abs(F.col("source_miss") - F.col("last_miss"))),
            size=estimate_broadcast_size(sources_df.select("source", "source_miss")),
        )
        expected_tokens = np.array([source_stats.measures[name] for name in token_sums])
        return (expected_tokens - self.of_domains) / self.domain_sizes, source_stats


def _source_weight(weights: Mapping[str, float] | None) -> Column:
    if weights is None:
        return F.sqrt("size")
    pairs = [
        (_source_join_key(F.lit(name)), F.lit(float(weight)))
        for name, weight in weights.items()
    ]
    weight_map = F.create_map(*[item for pair in pairs for item in pair]).cast(
        "map<string, double>"
    )
    return F.coalesce(
        F.when(F.col("size") > 0, weight_map[F.col("source")]), F.lit(0.0)
    )


def _with_source_residual(rates_df: DataFrame, source_stats: WriteResult) -> DataFrame:
    rates_df = rates_df.drop("source_miss")
    residuals_df = source_stats.rows.select("source", "source_miss")
    if source_stats.measures["size"] > _INLINE_BYTES:
        return materialize(
            adaptive_lookup_join(
                rates_df, residuals_df, "source", spread_by=["identity"]
            )
        ).rows
    keys, values = (F.lit(list(column)) for column in zip(*residuals_df.collect()))
    return rates_df.withColumn(
        "source_miss", F.map_from_arrays(keys, values)[F.col("source")]
    )


def _descend(
    rates_df: DataFrame,
    targets: _TokenTargets,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Fit the sampling rates by projected gradient descent, clipping them to ``[0, max_rate]``."""
    prev_residuals = np.inf
    for step in range(max_steps + 1):
        residuals, source_stats = targets.misses(rates_df)
        max_residual = max(np.abs(residuals).max(), source_stats.measures["worst"])
        if max_residual <= tolerance:
            return rates_df
        max_change = max(
            np.abs(residuals - prev_residuals).max(), source_stats.measures["change"]
        )
        if max_change <= tolerance / 100 or step == max_steps:
            break
        gradient = sum(
            F.col(f"posterior_{n}") * residual
            for n, residual in enumerate(residuals.tolist())
        )
        unclipped_rate = F.col("rate") - _STEP_SIZE * (gradient + F.col("source_miss"))
        rate = F.least(F.greatest(unclipped_rate, F.lit(0)), F.lit(max_rate))
        rates_df = _with_source_residual(rates_df, source_stats).withColumn(
            "rate", rate
        )
        prev_residuals = residuals
        if (step + 1) % _CHECKPOINT_INTERVAL == 0:
            rates_df = materialize(rates_df).rows
    log.warning(
        "the mix misses a target by %.1f%% of its present size", 100 * max_residual
    )
    return rates_df
