"""Determine which scheduled refreshes are due and detect rows missed by schedule gaps."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.functions.times import timestamp_literal, micros_between
from tallyhouse.settings import Settings

_MICROSECOND = timedelta(microseconds=1)


def get_earlier_run_settings(settings: Settings, runs_ago: int) -> Settings:
    return settings.earlier(runs_ago * settings.schedule_interval)


def extend_load_period(settings: Settings, last_run: datetime) -> Settings:
    """Return settings with ``load_period`` extended, if needed, to look back to ``last_run``."""
    return replace(
        settings, load_period=max(settings.load_period, settings.run_time - last_run)
    )


def get_due_runs(settings: Settings, last_run: datetime | None) -> list[Settings]:
    """Return settings for any missed runs among the last ``catch_up_runs``, then the current run.

    Each run looks back to the previous one, so no row is missed even after a long outage.
    """
    if last_run and settings.run_time < last_run:
        raise ValueError(
            f"the totals are as of {last_run} and cannot go back to an earlier time"
        )
    last_run = (
        last_run
        or get_earlier_run_settings(settings, settings.catch_up_runs + 1).run_time
    )
    due_runs = []
    for runs_ago in range(settings.catch_up_runs, -1, -1):
        run_settings = get_earlier_run_settings(settings, runs_ago)
        # Allow for scheduler jitter: a run within half an interval counts as this scheduled run.
        if (
            runs_ago == 0
            or run_settings.run_time - last_run > settings.schedule_interval / 2
        ):
            due_runs.append(extend_load_period(run_settings, last_run))
            last_run = run_settings.run_time
    return due_runs


def find_stale_users(
    ledger_df: DataFrame,
    last_run: datetime,
    interval: timedelta,
    load_period: timedelta,
) -> DataFrame:
    """Find users with rows that no refresh has processed, assuming one run every ``interval``.

    Runs are numbered backwards from the last one, which is 0. They need not be enumerated: a row's
    age determines both the first run it is visible to and the last whose load period covers it.
    """
    interval_micros = interval // _MICROSECOND
    lookback_micros = load_period // _MICROSECOND

    def count_intervals(micros: Column) -> Column:
        return F.call_function("div", micros, F.lit(interval_micros))

    age_micros = micros_between(F.col("load_dttm"), timestamp_literal(last_run))
    first_visible_run = count_intervals(age_micros)
    last_covering_run = count_intervals(
        F.greatest(age_micros - lookback_micros, F.lit(0)) + interval_micros - 1
    )
    per_run_df = (
        ledger_df.filter(
            F.col("user_id").isNotNull()
            & (F.col("load_dttm") <= timestamp_literal(last_run))
        )
        .groupBy("user_id", first_visible_run.alias("first_to_see"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("amount").alias("amount"),
            F.min(
                F.when(last_covering_run <= first_visible_run, last_covering_run)
            ).alias("refresh"),
        )
    )
    # Each window partition has one row per run, so the schedule bounds its size even for hot keys.
    return (
        per_run_df.withColumn(
            "refresh", F.min("refresh").over(Window.partitionBy("user_id"))
        )
        .filter(F.col("refresh").isNull() | (F.col("first_to_see") < F.col("refresh")))
        .groupBy("user_id")
        .agg(
            (timestamp_literal(last_run) - F.lit(interval) * F.min("refresh")).alias(
                "last_refresh"
            ),
            F.sum("rows").alias("missed_rows"),
            total("amount").alias("missed_amount"),
        )
    )
