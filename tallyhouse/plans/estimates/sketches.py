"""Estimates from fixed-size sketches, built map-side before any shuffle."""

from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT_TYPE, is_deposit, is_withdrawal
from tallyhouse.functions.times import SECONDS_PER_HOUR, period_start, seconds_between
from tallyhouse.plans.reconcile.matching import CLEAN, Comparison, join_ledgers
from tallyhouse.plans.reports.funnel import get_first_real_deposits
from tallyhouse.plans.store.profile import sample_by_id
from tallyhouse.sources.spec import COUNT, DATE, TableSpec

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_HLL_BITS = 14
# KLL sketches of this size have a rank error below 0.1%.
_KLL_SIZE = 4096
# Every input task builds one sketch per group. These are merged in two stages, first into this many
# buckets and then across buckets, so that no single task receives all sketches of a group.
_MERGE_BUCKETS = 256
_USER_BUCKETS = 4096
_MICRO_UNIT = Decimal("0.000001")

DAILY_USERS = TableSpec(
    "agg",
    "daily_user_sketches",
    {"day": DATE, "operation_count": COUNT, "users": "binary"},
    key=("day",),
)


def daily_user_sketches(ledger: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of user ids for each day."""
    return (
        ledger.dropna(subset=["user_id", "operation_date"])
        .groupBy(F.to_date("operation_date").alias("day"), _merge_bucket())
        .agg(
            F.count("*").alias("rows"),
            # Hash first, because the sketch would ignore an empty string.
            F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_BITS).alias("users"),
        )
        .groupBy("day")
        .agg(
            F.sum("rows").alias("operation_count"),
            F.hll_union_agg("users").alias("users"),
        )
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, per month and overall, using only the daily sketches."""
    period_starts = {
        "DAY": F.col("day"),
        "MONTH": period_start("MONTH", "day"),
        "ALL": F.lit(None),
    }
    periods = [
        F.struct(F.lit(name).alias("type"), start.cast(DATE).alias("period"))
        for name, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("type", "period")
        .agg(
            F.sum("operation_count").alias("operation_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
        )
    )


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate monthly p50, p90 and p99 amounts, separately for deposits and withdrawals.

    Amounts are sketched as integer micro-units, so each quantile is an observed amount.
    """
    amount_micros = (F.col("amount") * 1_000_000).cast("bigint")
    quantiles = [
        (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
            * _MICRO_UNIT
        )
        .cast(AMOUNT_TYPE)
        .alias(f"p{percentile}")
        for percentile in (50, 90, 99)
    ]
    return (
        ledger.filter(is_deposit() | is_withdrawal())
        .dropna(subset=["operation_date", "amount"])
        .groupBy(
            period_start("MONTH", "operation_date").alias("month"),
            "operation_type",
            _merge_bucket(),
        )
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint(amount_micros, _KLL_SIZE).alias("sketch"),
        )
        .groupBy("month", "operation_type")
        .agg(
            F.sum("rows").alias("value_count"),
            F.kll_merge_agg_bigint("sketch").alias("sketch"),
        )
        .select("month", "operation_type", "value_count", *quantiles)
    )


def estimate_wait_percentiles(
    users: DataFrame, logins: DataFrame, operations: DataFrame
) -> DataFrame:
    """Estimate p50 and p90 hours from registration to first real-account deposit, per country."""
    wait_seconds = seconds_between(
        F.col("registration_date"), F.col("first_deposit")
    ).cast("double")
    quantiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}_hours"
        )
        for percentile in (50, 90)
    ]
    return (
        users.filter(F.col("registration_date").isNotNull())
        .join(get_first_real_deposits(logins, operations), "uid")
        .groupBy("country", _merge_bucket())
        .agg(
            F.count("*").alias("users"),
            F.kll_sketch_agg_double(wait_seconds / SECONDS_PER_HOUR, _KLL_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("country")
        .agg(
            F.sum("users").alias("user_count"),
            F.kll_merge_agg_double("sketch").alias("sketch"),
        )
        .select("country", "user_count", *quantiles)
    )


def find_heavy_hitters(ledger: DataFrame, min_share: Decimal) -> DataFrame:
    """Return the users who account for at least ``min_share`` of the rows, with their row counts.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also
    meet the threshold, and at most ``1 / min_share`` buckets can. The second pass counts only the
    users in those buckets, so the long tail is never shuffled and the counts are exact.
    """
    bucket = F.pmod(F.hash("user_id"), _USER_BUCKETS).alias("bucket")
    bucketed = ledger.filter(F.isnotnull("user_id")).select("user_id", bucket)
    bucket_counts = bucketed.groupBy("bucket").agg(F.count("*").alias("rows")).collect()
    total_rows = sum(row.rows for row in bucket_counts)
    min_rows = ceil(total_rows * min_share)
    return (
        bucketed.filter(
            F.col("bucket").isin(
                [row.bucket for row in bucket_counts if row.rows >= min_rows]
            )
        )
        .groupBy("user_id")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= min_rows)
        .withColumn("total_rows", F.lit(total_rows).cast(COUNT))
    )


def break_rate(
    source: DataFrame,
    target: DataFrame,
    comparison: Comparison,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Return the share of sampled source ids that would fail reconciliation.

    Both ledgers are sampled by id before the join. That shrinks both sides of the shuffle while
    preserving the match for each sampled id.
    """
    joined = join_ledgers(
        sample_by_id(source, fraction, seed),
        sample_by_id(target, fraction, seed),
        "left",
    )
    return joined.agg(
        F.count("*").alias("sample_size"),
        F.count_if(comparison.status() != CLEAN).alias("broken"),
    ).select(
        source.agg(F.count("*")).scalar().alias("source_rows"),
        "sample_size",
        "broken",
        F.try_divide("broken", "sample_size").alias("break_rate"),
    )


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")
