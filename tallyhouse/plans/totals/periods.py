"""Aggregate ledger rows or daily user sums into totals per user and period."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, booked_amount, total
from tallyhouse.functions.times import timestamp_literal, period_start
from tallyhouse.operators.compare import change_action
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.narrowing import KeyBloomFilter
from tallyhouse.sources.spec import COUNT, DATE, TEXT, TIME, TableSpec

TOTALS = TableSpec(
    "agg",
    "tb_operations_agg",
    {
        "user_id": TEXT,
        "operation_date": DATE,
        "type": TEXT,
        "total_amount": TOTAL_TYPE,
        "update_dttm": TIME,
    },
    key=("user_id", "operation_date", "type"),
    required=("user_id", "type"),
    partition_by=("type",),
)
# Additive measures from which a total is derived.
SUM_COLUMNS = {"row_count": COUNT, "amount_count": COUNT, "total_amount": TOTAL_TYPE}


def explode_periods(ledger_df: DataFrame, period_types: Sequence[str]) -> DataFrame:
    """Emit each row once per period ``type``, with ``operation_date`` set to the period start date.

    Rows with a null date share one null period. Rows with a null ``user_id`` are dropped.
    """
    period_structs = [
        F.struct(
            period_start(name, "time").alias("operation_date"),
            F.lit(name).alias("type"),
        )
        for name in period_types
    ]
    valid_df = ledger_df.filter(F.isnotnull("user_id")).withColumnRenamed(
        "operation_date", "time"
    )
    return valid_df.select("*", F.inline(F.array(*period_structs))).drop("time")


def compute_period_totals(
    ledger_df: DataFrame, period_types: Sequence[str]
) -> DataFrame:
    """Compute ``total_amount`` per user, type and period in a single scan and shuffle."""
    grouped = explode_periods(ledger_df, period_types).groupBy(*TOTALS.key)
    return grouped.agg(total("amount").alias("total_amount"))


def compute_bucketed_totals(
    ledger_df: DataFrame, period_types: Sequence[str], num_buckets: int
) -> DataFrame:
    """Compute period totals, aggregating within the target table's user buckets if it has any."""
    if not num_buckets:
        return compute_period_totals(ledger_df, period_types)
    exploded_df = explode_periods(
        _preaggregate_daily_buckets(ledger_df, num_buckets), period_types
    )
    totals_df = _aggregate_by_period(
        exploded_df, num_buckets, total_amount=F.sum("amount")
    )
    return totals_df.withColumn("total_amount", F.col("total_amount").cast(TOTAL_TYPE))


def find_affected_periods(
    ledger_df: DataFrame, period_types: Sequence[str], since: datetime
) -> DataFrame:
    """Return periods containing recently loaded rows, with totals before and after those rows."""
    exploded_df = explode_periods(ledger_df, period_types)
    is_recent = F.col("load_dttm") >= timestamp_literal(since)
    affected_key_filter = KeyBloomFilter(
        exploded_df.filter(is_recent).select(*TOTALS.key)
    )
    return (
        affected_key_filter(exploded_df)
        .groupBy(*TOTALS.key)
        .agg(
            F.count_if(is_recent).alias("recent_rows"),
            total(F.when(~is_recent.eqNullSafe(True), F.col("amount"))).alias(
                "previous_total"
            ),
            total("amount").alias("total_amount"),
        )
        .filter(F.col("recent_rows") > 0)
    )


def filter_loaded_as_of(ledger_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return rows loaded at or before ``as_of``. Rows with a null load time are always included."""
    return ledger_df.filter(
        F.isnull("load_dttm") | (F.col("load_dttm") <= timestamp_literal(as_of))
    )


def to_sum_deltas(signed_df: DataFrame) -> DataFrame:
    """Convert each signed ledger row to ``SUM_COLUMNS`` deltas for its user and day."""
    sign = F.col("sign").cast(COUNT)
    amount = F.col("amount")
    return signed_df.filter(F.isnotnull("user_id")).select(
        "user_id",
        F.to_date("operation_date").alias("operation_date"),
        sign.alias("row_count"),
        F.when(amount.isNull(), 0).otherwise(sign).alias("amount_count"),
        booked_amount().cast(TOTAL_TYPE).alias("total_amount"),
    )


def sum_aggregates() -> dict[str, Column]:
    """Return the aggregates for ``SUM_COLUMNS``. The total is null if all amounts are retracted."""
    amount_count = F.sum("amount_count")
    total_amount = total("total_amount")
    return {
        "row_count": F.sum("row_count"),
        "amount_count": amount_count,
        "total_amount": F.when((amount_count != 0) | (total_amount != 0), total_amount),
    }


def aggregate_sums(sums_df: DataFrame, *key_columns: str) -> DataFrame:
    return sums_df.groupBy(*key_columns).agg(
        *[expr.alias(name) for name, expr in sum_aggregates().items()]
    )


def is_empty_period() -> Column:
    """Return a predicate matching periods with a zero row count and a null total."""
    return (F.col("row_count") == 0) & F.isnull("total_amount")


def compute_restatement(
    stored_df: DataFrame,
    ledger_df: DataFrame,
    period_types: Sequence[str],
    num_buckets: int = 0,
) -> DataFrame:
    """Compute the inserts, updates and deletes that sync stored totals with a restated ledger.

    Stored totals are unioned into the aggregation of the new totals to avoid a join. If
    ``num_buckets`` is set, the ledger's daily totals are repartitioned to match the stored buckets,
    so the stored totals are not shuffled.
    """
    if num_buckets:
        ledger_df = _preaggregate_daily_buckets(ledger_df, num_buckets)
    old_df = stored_df.filter(F.col("type").isin(*period_types)).withColumn(
        "is_old", F.lit(True)
    )
    new_df = explode_periods(ledger_df, period_types).withColumn("is_old", F.lit(False))
    is_old, amount = F.col("is_old"), F.col("amount")
    comparison_df = _aggregate_by_period(
        union_all([old_df.withColumnRenamed("total_amount", "amount"), new_df]),
        num_buckets,
        in_old=F.bool_or(is_old),
        in_new=F.bool_or(~is_old),
        old_total=F.max(F.when(is_old, amount)),
        new_total=F.sum(F.when(~is_old, amount)),
    )
    return (
        comparison_df.withColumn("new_total", F.col("new_total").cast(TOTAL_TYPE))
        .select(
            *TOTALS.key,
            change_action(["total"]).alias("action"),
            "old_total",
            "new_total"
        )
        .filter(F.isnotnull("action"))
    )


def _preaggregate_daily_buckets(ledger_df: DataFrame, num_buckets: int) -> DataFrame:
    """Pre-aggregate per user and day before bucketing, so that hot keys cannot skew a bucket."""
    daily_df = compute_period_totals(ledger_df, ["DAY"]).withColumnRenamed(
        "total_amount", "amount"
    )
    return daily_df.drop("type").repartition(num_buckets, *TOTALS.bucket_key)


def _aggregate_by_period(
    df: DataFrame, num_buckets: int, **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per user, type and period.

    Bucketed input uses a window, which needs only one sort. A ``groupBy`` would hold the whole
    bucket twice, in the partial and final hash tables, within the task that also writes it.
    """
    if not num_buckets:
        return df.groupBy(*TOTALS.key).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
    period_window = Window.partitionBy(*TOTALS.key).orderBy("type")
    unbounded_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_columns = [
        expr.over(unbounded_window).alias(name) for name, expr in aggregates.items()
    ]
    numbered_df = df.select(
        *TOTALS.key, *agg_columns, F.row_number().over(period_window).alias("_number")
    )
    return numbered_df.filter("_number = 1").drop("_number")
