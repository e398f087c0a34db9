"""Control totals and metrics that quantify the discrepancies between two ledgers."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    TOTAL_TYPE,
    deviation_percent,
    signed_amount,
    total_or_zero,
)
from tallyhouse.functions.times import explode_date_range
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.materialize import materialize
from tallyhouse.plans.reconcile import matching
from tallyhouse.plans.reconcile.matching import Comparison, both, join_ledgers

SIDES = ("source", "target")


def summary(source: DataFrame, target: DataFrame, comparison: Comparison) -> DataFrame:
    """Return a single row of id counts by reconciliation status and mismatched field."""
    status_df = join_ledgers(source, target).withColumn("status", comparison.status())
    conditions = {
        "source_rows": F.col("in_source"),
        "target_rows": F.col("in_target"),
        "matched": F.col("in_source") & F.col("in_target"),
        "only_source": F.col("status") == matching.ONLY_SOURCE,
        "only_target": F.col("status") == matching.ONLY_TARGET,
        "type_breaks": comparison.breaks("operation_type"),
        "date_breaks": comparison.breaks("operation_date"),
        "amount_breaks": comparison.breaks("amount"),
        "clean": F.col("status") == matching.CLEAN,
        "rejected": F.col("status") == matching.REJECTED,
    }
    return status_df.agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
    )


def union_ledgers(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union both ledgers, adding a ``ledger`` column that identifies each row's origin."""
    named_ledgers = zip(SIDES, (source, target), strict=True)
    return union_all(
        df.select(F.lit(side).alias("ledger"), "*") for side, df in named_ledgers
    )


def compute_control_totals(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare row counts and sums by day and type. Only partial aggregates are shuffled."""
    agg_exprs = [
        F.count_if(F.col("ledger") == side).alias(f"{side}_rows") for side in SIDES
    ] + [
        total_or_zero(F.when(F.col("ledger") == side, F.col("amount"))).alias(
            f"{side}_total"
        )
        for side in SIDES
    ]
    counts_match = F.col("source_rows") == F.col("target_rows")
    return (
        union_ledgers(source, target)
        .groupBy(F.to_date("operation_date").alias("day"), "operation_type")
        .agg(*agg_exprs)
        .withColumn(
            "difference",
            (F.col("target_total") - F.col("source_total")).cast(TOTAL_TYPE),
        )
        .withColumn("balanced", counts_match & (F.col("difference") == 0))
    )


def rank_user_exposure(
    source: DataFrame, target: DataFrame, users: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the top users by absolute balance difference, with their rank and country."""
    balance_exprs = [
        total_or_zero(F.when(F.col("ledger") == side, signed_amount())).alias(
            f"{side}_balance"
        )
        for side in SIDES
    ]
    sort_order = [F.abs("gap").desc(), "user_id"]
    top_users = materialize(
        union_ledgers(source, target)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*balance_exprs)
        .withColumn(
            "gap", (F.col("target_balance") - F.col("source_balance")).cast(TOTAL_TYPE)
        )
        .filter(F.col("gap") != 0)
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("position", F.row_number().over(Window.orderBy(*sort_order)))
    ).rows
    # An outer join cannot broadcast its preserved side, so shrink the lookup with a semi join first.
    countries = users.withColumnRenamed("uid", "user_id").join(
        top_users, "user_id", "semi"
    )
    return top_users.join(countries, "user_id", "left").select(
        "position", "user_id", "country", *both("balance"), "gap"
    )


def evaluate_tolerances(
    source: DataFrame, target: DataFrame, thresholds: Sequence[Decimal]
) -> DataFrame:
    """Summarize the amount mismatches that would pass or fail at each candidate tolerance."""
    threshold_array = F.array(*map(F.lit, thresholds))
    source_amount, target_amount = both("amount")
    passing_thresholds = F.filter(
        threshold_array, lambda threshold: F.col("deviation") < threshold
    )
    # Count each mismatch once, binned by the lowest threshold it passes.
    threshold_bins = (
        join_ledgers(source, target, "inner")
        .filter(source_amount != target_amount)
        .withColumn("deviation", F.abs(deviation_percent(source_amount, target_amount)))
        .groupBy(F.array_min(passing_thresholds).alias("lowest"))
        .agg(
            F.count("*").alias("ids"),
            F.sum(F.abs(target_amount - source_amount)).alias("money"),
        )
    )
    # An empty bin keeps every threshold in the report even if there are no mismatches.
    empty_bin = source.sparkSession.sql("SELECT 0L AS ids")
    within_tolerance = F.col("lowest") <= F.col("threshold")
    return (
        union_all([threshold_bins, empty_bin])
        .withColumn("threshold", F.explode(threshold_array))
        .groupBy("threshold")
        .agg(
            F.sum(F.when(within_tolerance, F.col("ids")).otherwise(0)).alias("passed"),
            F.sum(F.when(within_tolerance, 0).otherwise(F.col("ids"))).alias("failed"),
            total_or_zero(F.when(within_tolerance, F.col("money"))).alias(
                "passed_difference"
            ),
        )
    )


def count_daily_open_breaks(
    source: DataFrame, target: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the daily backlog of ids loaded into one ledger but not yet the other.

    A break opens on the day an id is first loaded and closes when the other ledger loads it.
    Only these deltas are aggregated by day, then summed cumulatively over the date range.
    """

    def select_load_dates(ledger: DataFrame) -> DataFrame:
        # Rows loaded before the start date, or with a null load time, count from the start date.
        day = F.greatest(F.to_date("load_dttm"), F.lit(start_date))
        return ledger.select("id", "amount", day.alias("day")).filter(
            F.col("day") <= end_date
        )

    source_day, target_day = both("day")
    is_source_first = ~F.col("in_target") | (
        F.col("in_source") & (source_day < target_day)
    )
    open_date = F.least(source_day, target_day)
    close_date = F.when(is_source_first, target_day).otherwise(source_day)
    amount = F.when(is_source_first, F.col("source_amount")).otherwise(
        F.col("target_amount")
    )
    daily_deltas = (
        join_ledgers(select_load_dates(source), select_load_dates(target))
        .filter(~source_day.eqNullSafe(target_day))
        .select(
            "*",
            F.stack(F.lit(2), open_date, F.lit(1), close_date, F.lit(-1)).alias(
                "moved", "step"
            ),
        )
        .filter(F.col("moved").isNotNull())
        .groupBy("moved")
        .agg(
            F.sum(F.when(is_source_first, F.col("step"))).alias("only_source"),
            F.sum(F.when(~is_source_first, F.col("step"))).alias("only_target"),
            F.sum(amount * F.col("step")).alias("open_amount"),
        )
    )
    start_date_df = source.sparkSession.sql(
        "SELECT :first AS moved", {"first": start_date}
    )
    return (
        union_all([daily_deltas, start_date_df])
        .withColumn("day", explode_date_range(F.col("moved"), end_date))
        .groupBy("day")
        .agg(
            F.coalesce(F.sum("only_source"), F.lit(0)).alias("only_source"),
            F.coalesce(F.sum("only_target"), F.lit(0)).alias("only_target"),
            total_or_zero("open_amount").alias("open_amount"),
        )
    )
