"""Ledger profiling: audit sampling, duplicate detection and arrival delays."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.chance import uniform
from tallyhouse.functions.times import micros_between, period_start
from tallyhouse.operators.timeline import RunningAggregate, TimeSlicer


def sample_by_id(ledger: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability ``fraction``, based on a seeded hash of its id.

    Whether an id is sampled does not depend on how the ledger is partitioned or how it has grown.
    """
    return ledger.filter(uniform(seed, "id") < fraction)


def find_duplicate_operations(ledger: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find operations repeating an earlier user, type and non-zero amount within ``max_gap``.

    ``previous_id`` identifies the latest earlier match and ``gap_micros`` is the time since it.
    Timestamp ties are broken by id.
    """
    match_keys = ["user_id", "operation_type", "amount"]
    operation_time = F.col("operation_date")
    candidates = (
        ledger.select("id", *match_keys, operation_time)
        .dropna()
        .filter(F.col("amount") != 0)
    )
    with_previous = TimeSlicer(candidates, match_keys, "operation_date").running(
        candidates,
        ["id"],
        previous=RunningAggregate(
            F.max, F.struct(operation_time, "id"), include_own_row=False
        ),
    )
    previous_time = F.col("previous.operation_date")
    return with_previous.filter(
        previous_time >= operation_time - F.lit(max_gap)
    ).select(
        *candidates.columns,
        F.col("previous.id").alias("previous_id"),
        micros_between(previous_time, operation_time).alias("gap_micros"),
    )


def profile_arrival_delays(ledger: DataFrame) -> DataFrame:
    """Count rows per load day, bucketed by the delay between operation time and load time."""
    delay = F.col("load_dttm") - F.col("operation_date")
    zero, two_hours, one_day = (F.lit(timedelta(hours=hours)) for hours in (0, 2, 24))
    delay_buckets = {
        "unknown": delay.isNull(),
        "early": delay < zero,
        "within_2_hours": (delay >= zero) & (delay <= two_hours),
        "within_1_day": (delay > two_hours) & (delay <= one_day),
        "later": delay > one_day,
        "earlier_month": F.to_date("operation_date")
        < period_start("MONTH", "load_dttm"),
    }
    return ledger.groupBy(F.to_date("load_dttm").alias("load_day")).agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in delay_buckets.items()
        ],
    )
