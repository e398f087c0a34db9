"""Anomaly detection for operations that match in both ledgers but are unusual for their user.

A user's baseline is the mean and standard deviation of their log amounts, plus the share of their
operations in each day part. It is shrunk towards the population baseline, which therefore dominates
for users with little or no history. Scores are log-likelihood ratios: a score of ``s`` means
``e**s`` times less likely than the user's most typical operation. Non-positive amounts are always
invalid, so they are flagged as such and excluded from both scoring and fitting.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import first_matching_rule
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.plans.reconcile.matching import STRICT, join_ledgers
from tallyhouse.sources.inputs import LEDGER_VALUE_COLUMNS

# A thousand times less likely than a typical operation.
ANOMALY_THRESHOLD = 6.9
# A day part thirty times rarer than the user's most frequent one is anomalous on its own.
TIMING_ANOMALY_THRESHOLD = 3.4

_DAY_PARTS = 6
_DAY_PART_COLUMNS = [f"part_{part}" for part in range(_DAY_PARTS)]
_LOG_AMOUNT_BIN_WIDTH = 0.05
# Prior strength: the row count at which a user's history weighs as much as the population baseline.
_AMOUNT_PRIOR_ROWS = 4
_TIMING_PRIOR_ROWS = 12
# Amounts follow a t distribution, whose heavy tails stop an outlier from dominating the timing score.
_DEGREES_OF_FREEDOM = 8
# Historical log amounts are clipped to this many standard deviations from the population median.
_MAX_STDDEVS = 8
_MIN_STDDEV = 0.05
_IQR_IN_STDDEVS = 1.349


@dataclass(frozen=True)
class _PopulationBaseline:
    centre: float
    spread: float
    part_shares: list[float]


def get_matched_operations(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the source rows that exist in the target with identical values."""
    matched = join_ledgers(source, target, "inner").filter(~STRICT.any_break())
    return matched.select(
        "id", *[F.col(f"source_{name}").alias(name) for name in LEDGER_VALUE_COLUMNS]
    )


def score_anomalies(
    source: DataFrame, target: DataFrame, history: DataFrame
) -> DataFrame:
    """Score each matched operation against its user's historical baseline."""
    population = _fit_population_baseline(history)
    # Exclude the operations being scored, so that they do not leak into their own baseline.
    training = history.select("id", "user_id", *_feature_columns()).join(
        source, "id", "anti"
    )
    operations = salted_join(
        get_matched_operations(source, target),
        _fit_user_baselines(training, population),
        HotKeys.of(source, "user_id"),
        "left",
        spread_by=["id"],
    ).fillna(0, ["history_rows", "amounts", "offsets", "squares", *_DAY_PART_COLUMNS])

    weight = F.col("amounts") + _AMOUNT_PRIOR_ROWS
    offset = F.col("offsets") / weight
    variance = (
        F.col("squares") + _AMOUNT_PRIOR_ROWS * population.spread**2
    ) / weight - offset * offset
    mean_log_amount = population.centre + offset
    amount_z = (_log_amount() - mean_log_amount) / F.greatest(
        F.sqrt(variance), F.lit(_MIN_STDDEV)
    )
    amount_score = (
        (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(amount_z**2 / _DEGREES_OF_FREEDOM)
    )

    prior_shares = zip(_DAY_PART_COLUMNS, population.part_shares, strict=True)
    smoothed_counts = F.array(
        *[F.col(name) + _TIMING_PRIOR_ROWS * share for name, share in prior_shares]
    )
    timing_score = F.log(
        F.array_max(smoothed_counts) / F.get(smoothed_counts, _day_part())
    )

    score = F.coalesce(amount_score, F.lit(0)) + F.coalesce(timing_score, F.lit(0))
    scored = operations.select(
        "id",
        *LEDGER_VALUE_COLUMNS,
        "history_rows",
        _fast_round(F.expm1(mean_log_amount), 2).alias("usual_amount"),
        _fast_round(amount_score, 4).alias("amount_score"),
        _fast_round(timing_score, 4).alias("timing_score"),
        _fast_round(score, 4).alias("score"),
    )
    is_unlikely = F.col("score") >= ANOMALY_THRESHOLD
    timing_or_zero = F.zeroifnull("timing_score")
    reasons = {
        "amount_not_positive": F.col("amount") <= 0,
        "unusual_amount": is_unlikely & (F.col("amount_score") >= timing_or_zero),
        "unusual_hour": is_unlikely | (timing_or_zero >= TIMING_ANOMALY_THRESHOLD),
    }
    with_reason = scored.withColumn("reason", first_matching_rule(reasons))
    return with_reason.withColumn("unusual", F.isnotnull("reason"))


def _fast_round(value: Column, decimals: int) -> Column:
    """Round a double without the decimal conversion that makes ``round`` much slower."""
    return F.rint(value * 10**decimals) / 10**decimals


def _log_amount() -> Column:
    amount = F.col("amount").cast("double")
    return F.when(amount > 0, F.log1p(amount))


def _day_part() -> Column:
    return (F.hour("operation_date") * _DAY_PARTS / 24).cast("int")


def _feature_columns() -> list[Column]:
    return [_log_amount().alias("size"), _day_part().alias("part")]


def _fit_population_baseline(history: DataFrame) -> _PopulationBaseline:
    """Fit the baseline from quartiles, which unlike mean and variance are robust to outliers.

    The quartiles come from a histogram, which the amount type's range limits to about 550 bins.
    """
    log_amount_bin = (
        F.rint(_log_amount() / _LOG_AMOUNT_BIN_WIDTH) * _LOG_AMOUNT_BIN_WIDTH
    )
    bin_counts = Counter()
    part_counts = Counter(range(_DAY_PARTS))
    for bin_value, part, row_count in (
        history.groupBy(log_amount_bin, _day_part()).count().collect()
    ):
        bin_counts[bin_value] += row_count
        part_counts[part] += row_count
    del bin_counts[None], part_counts[None]
    shares = [part_counts[part] / part_counts.total() for part in range(_DAY_PARTS)]
    if not bin_counts:
        return _PopulationBaseline(0.0, 1.0, shares)
    q1, median, q3 = np.quantile(
        [*bin_counts],
        [0.25, 0.5, 0.75],
        weights=[*bin_counts.values()],
        method="inverted_cdf",
    ).tolist()
    return _PopulationBaseline(median, (q3 - q1) / _IQR_IN_STDDEVS or 1.0, shares)


def _fit_user_baselines(
    history: DataFrame, population: _PopulationBaseline
) -> DataFrame:
    offset = F.col("size") - population.centre
    clipped = F.signum(offset) * F.least(
        F.abs(offset), F.lit(_MAX_STDDEVS * population.spread)
    )
    return history.groupBy("user_id").agg(
        F.count("*").alias("history_rows"),
        F.count("size").alias("amounts"),
        F.sum(clipped).alias("offsets"),
        F.sum(clipped * clipped).alias("squares"),
        *[
            F.count_if(F.col("part") == part).alias(name)
            for part, name in enumerate(_DAY_PART_COLUMNS)
        ],
    )
