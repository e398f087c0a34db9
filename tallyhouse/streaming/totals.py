"""Streaming aggregations over the operational store's change stream of signed rows."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, booked_amount, total, total_or_zero
from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.constraints import accepted, rejected, with_reject_reason
from tallyhouse.plans.totals import periods
from tallyhouse.plans.totals.periods import SUM_COLUMNS, TOTALS
from tallyhouse.run import Run
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import LEDGER_COLUMNS, STORE
from tallyhouse.sources.spec import COUNT, DATE, TEXT, TableSpec
from tallyhouse.streaming.runner import BatchHandler
from tallyhouse.streaming.sinks import append_once, merge_batch_idempotently

# Time from the start of a day until it closes. Rows loaded from then on are late.
DAILY_CLOSE_DELAY = timedelta(days=3)
# Watermarked totals accept rows up to this far behind the latest event time.
WATERMARK_DELAY = timedelta(days=3)

USER_TOTALS = replace(
    TOTALS,
    layer="live",
    name="user_totals",
    columns=TOTALS.types_of(*TOTALS.key) | SUM_COLUMNS,
)
DAY_TOTALS = TableSpec(
    "live",
    "user_day_totals",
    {"user_id": TEXT, "day": DATE, "row_count": COUNT, "total_amount": TOTAL_TYPE},
    key=("user_id", "day"),
    required=("user_id", "day"),
)
_CLOSE_METRIC_COLUMNS = {
    "on_time_rows": COUNT,
    "on_time_amount": TOTAL_TYPE,
    "late_rows": COUNT,
    "late_amount": TOTAL_TYPE,
}
DAILY_CLOSE = TableSpec(
    "live",
    "daily_close",
    {"day": DATE, **_CLOSE_METRIC_COLUMNS},
    key=("day",),
    required=("day",),
)
ADJUSTMENTS = TableSpec(
    "live", "adjustments", {"day": DATE, **LEDGER_COLUMNS, "sign": "int"}
)


def add_to_user_totals(run: Run) -> BatchHandler:
    """Return a handler that merges each batch into its period totals, with no lateness cutoff."""
    table = run.table(USER_TOTALS, STORE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = periods.explode_periods(
            periods.to_sum_deltas(batch_df), run.settings.period_types
        )
        merge_batch_idempotently(
            table,
            deltas_df,
            batch_id,
            periods.is_empty_period(),
            **periods.sum_aggregates(),
        )

    return process_batch


def compute_watermarked_day_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate per user and day, evicting state ``WATERMARK_DELAY`` behind the latest event."""
    # Watermarks require instants. Treat local time as UTC so windows align with its calendar days.
    event_time = F.timestamp_micros(epoch_micros(F.col("operation_date")))
    day = F.date_from_unix_date((F.unix_seconds("window.start") / 86_400).cast("int"))
    return (
        ledger.dropna(subset=["user_id", "operation_date", "load_dttm"])
        .select("user_id", "amount", "sign", event_time.alias("event_time"))
        .withWatermark("event_time", f"{WATERMARK_DELAY.days} days")
        .groupBy("user_id", F.window("event_time", "1 day"))
        .agg(
            F.sum("sign").alias("row_count"),
            total(booked_amount()).alias("total_amount"),
        )
        .select("user_id", day.alias("day"), "row_count", "total_amount")
    )


def make_day_totals_handler(run: Run) -> BatchHandler:
    """Return a handler that upserts changed totals. Rows hold full totals, so it is idempotent."""
    table = run.table(DAY_TOTALS, STORE)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, batch_id, delete_where=F.col("row_count") == 0)

    return process_batch


def make_daily_close_handler(run: Run) -> BatchHandler:
    """Return a handler that updates the daily close and also appends late rows to the adjustments.

    Lateness is based on each row's load time, so the result is independent of arrival order.
    """
    close_table = run.table(DAILY_CLOSE)
    adjustments_table = run.table(ADJUSTMENTS)
    quarantine_table = run.quarantine(STORE, DAILY_CLOSE, "stream")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reject_rules = {
            f"null_{name}": F.isnull(name) for name in ("operation_date", "load_dttm")
        }
        checked_df = with_reject_reason(batch_df, reject_rules)
        valid_df = accepted(checked_df).withColumn("day", F.to_date("operation_date"))
        is_late = F.datediff("load_dttm", "day") >= DAILY_CLOSE_DELAY.days
        metrics_df = valid_df.groupBy("day").agg(
            *_count_and_sum("on_time", ~is_late), *_count_and_sum("late", is_late)
        )
        sum_exprs = {name: F.sum(name) for name in _CLOSE_METRIC_COLUMNS}
        run_concurrently(
            run.spark,
            lambda: merge_batch_idempotently(
                close_table, metrics_df, batch_id, **sum_exprs
            ),
            lambda: append_once(adjustments_table, valid_df.filter(is_late), batch_id),
            lambda: append_once(
                quarantine_table, rejected(checked_df).filter("sign > 0"), batch_id
            ),
        )

    return process_batch


def _count_and_sum(name: str, counts: Column) -> tuple[Column, Column]:
    row_count = F.sum(F.when(counts, F.col("sign")).otherwise(0))
    amount = total_or_zero(F.when(counts, booked_amount()))
    return row_count.alias(f"{name}_rows"), amount.alias(f"{name}_amount")
