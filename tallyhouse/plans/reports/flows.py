"""Money flows in the operational store, by user, day and country."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.money import TOTAL_TYPE, total_or_zero
from tallyhouse.functions.times import explode_date_range, period_start
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.narrowing import KeyBloomFilter
from tallyhouse.operators.timeline import RunningAggregate, TimeSlicer
from tallyhouse.plans.vault.history import COUNTRY
from tallyhouse.sources.spec import TIME

_TOTAL_COLUMNS = ("deposit_total", "withdrawal_total")


def compute_daily_balances(ledger: DataFrame) -> DataFrame:
    """Compute each user's net flow and running balance for days with deposits or withdrawals."""
    daily_flows = (
        ledger.filter(money.is_deposit() | money.is_withdrawal())
        .dropna(subset=["user_id", "operation_date"])
        .groupBy("user_id", F.to_date("operation_date").alias("day"))
        .agg(total_or_zero(money.signed_amount()).alias("net_amount"))
    )
    # Each window partition has one row per day, which bounds its size even for high-volume users.
    cumulative_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_flows.withColumn(
        "balance", F.sum("net_amount").over(cumulative_window).cast(TOTAL_TYPE)
    )


def compute_daily_flows_by_country(
    ledger: DataFrame, users: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily deposits, withdrawals, active users and rolling 7-day net flow per country."""
    lookback_start = start_date - timedelta(days=6)
    daily_user_flows = (
        ledger.withColumn("day", F.to_date("operation_date"))
        .filter(F.col("day").between(lookback_start, end_date))
        .groupBy(F.col("user_id").alias("uid"), "day")
        .agg(
            F.sum(money.deposit_amount()).alias("deposit_total"),
            F.sum(money.withdrawal_amount()).alias("withdrawal_total"),
        )
        .join(users.select("uid", "country"), "uid")
    )
    date_spine = (
        users.select("country")
        .distinct()
        .select("country", explode_date_range(lookback_start, end_date).alias("day"))
    )
    rolling_window = Window.partitionBy("country").orderBy("day").rowsBetween(-6, 0)
    net_flow = F.col("deposit_total") - F.col("withdrawal_total")
    return (
        union_all([daily_user_flows, date_spine])
        .groupBy("country", "day")
        .agg(
            *[total_or_zero(name).alias(name) for name in _TOTAL_COLUMNS],
            F.count("uid").alias("active_users"),
        )
        .withColumn("net_7_days", F.sum(net_flow).over(rolling_window).cast(TOTAL_TYPE))
        .filter(F.col("day") >= start_date)
    )


def compute_monthly_flows_by_country_as_of(
    ledger: DataFrame, users: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Compute monthly totals by each user's country as of the operation time.

    The as-of join unions country observations with the ledger and gives each operation the latest
    observation at or before it. If a user has no extract in a month, all of their operations in
    that month match the same observation, so they are pre-aggregated before any shuffle and
    timestamped at the start of the month.
    """
    operations = ledger.filter(F.isnotnull("operation_date")).withColumnRenamed(
        "user_id", "uid"
    )
    operations = operations.withColumn("month", period_start("MONTH", "operation_date"))
    extract_filter = KeyBloomFilter(
        extracts.select("uid", period_start("MONTH", "load_dttm").alias("month"))
    )
    as_of_time = F.when(F.col("may_move"), F.col("operation_date")).otherwise(
        F.col("month").cast(TIME)
    )
    flows = (
        extract_filter.mark(operations, "may_move")
        .groupBy("uid", as_of_time.alias("time"))
        .agg(
            F.count("*").alias("operation_count"),
            F.sum(money.deposit_amount()).alias("deposit_total"),
            F.sum(money.withdrawal_amount()).alias("withdrawal_total"),
        )
    )
    operation_times = operations.selectExpr("uid", "operation_date AS time")
    slicer = TimeSlicer(
        operation_times.union(extracts.select("uid", "load_dttm")), ["uid"], "time"
    )
    observations = COUNTRY.observations(users, extracts).selectExpr(
        "uid", "valid_from AS time", "struct(valid_from, country) AS residence"
    )
    # Observations have a null operation_count, so they sort before operations on timestamp ties.
    enriched_events = slicer.running(
        union_all([flows, observations]),
        ["operation_count"],
        residence=RunningAggregate(F.max, F.col("residence")),
    )
    return (
        enriched_events.filter(F.col("operation_count").isNotNull())
        .groupBy(period_start("MONTH", "time").alias("month"), "residence.country")
        .agg(
            F.sum("operation_count").alias("operation_count"),
            *[total_or_zero(name).alias(name) for name in _TOTAL_COLUMNS],
        )
    )
