"""Jobs that maintain the aggregate table.

A total is the exact sum of a user's non-null amounts in a period, over all operation types and
with signs as stored. The table is partitioned by period type.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.compare import DELETE
from tallyhouse.plans.reconcile.loading import load_clean_rows
from tallyhouse.plans.store.merging import merge_deliveries
from tallyhouse.plans.totals import periods, schedule
from tallyhouse.plans.totals.periods import TOTALS
from tallyhouse.plans.totals.refresh import TotalsRefresher
from tallyhouse.run import Run
from tallyhouse.settings import DEFAULTS, NEXT_DAY, Settings
from tallyhouse.sources.buckets import (
    compute_bucket_count_unless_small,
    scale_bucket_count,
)
from tallyhouse.sources.inputs import SOURCE, TARGET
from tallyhouse.sources.table import Table

RESTATED_TOTALS = replace(TOTALS, name="restated_ledger_agg")

_SLOW_SCHEDULE = replace(DEFAULTS, schedule_interval=timedelta(hours=3))
# Run times on a simulated day of scheduler outages, in hours before the end of that day.
_RUNS_AROUND_OUTAGES = (12, 11, 0)


def aggregate_full_rebuild(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the totals of all users from the whole operational store."""
    return TotalsRefresher(Run(spark, input_dir, settings)).rebuild(settings)


def aggregate_refresh(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the scheduled upsert of all totals for users with rows loaded within ``load_period``.

    The table stores its last run time as a watermark, and the next run looks back to it. Up to
    ``catch_up_runs`` missed runs, ``schedule_interval`` apart, are backfilled first. Each run reads
    the store as of its run time, so a resumed or repeated job produces the same totals. Users with
    corrections since the last run are also refreshed, and totals with no rows left are deleted.
    """
    refresher = TotalsRefresher(Run(spark, input_dir, settings))
    for run_settings in schedule.get_due_runs(settings, refresher.last_run(settings)):
        refresher.refresh(run_settings, as_of_run_time=True)
    return refresher.table.read()


def aggregate_refresh_after_outage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate a day of outages: rebuild, then refresh only 12, 13 and 24 hours later.

    Each refresh is a run of ``aggregate_refresh`` that relies only on the table's persisted state.
    It looks back to the last completed run, so the totals always match a full rebuild.
    """
    run = Run(spark, input_dir, settings)
    refresher = TotalsRefresher(run)
    no_catch_up_settings = replace(run.shared_settings, catch_up_runs=0)
    if not refresher.last_run(settings):
        refresher.rebuild(settings.earlier(timedelta(days=1)), as_of_run_time=True)
    for hours_ago in _RUNS_AROUND_OUTAGES:
        run_settings = no_catch_up_settings.earlier(timedelta(hours=hours_ago))
        if run_settings.run_time > refresher.last_run(settings):
            aggregate_refresh(spark, input_dir, run_settings)
    return run.table(TOTALS).read()


def aggregate_upsert_existing(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh only the users with recently loaded rows in a fully populated aggregate table.

    If the table does not exist, it is first built for all users as of the previous scheduled run.
    """
    refresher = TotalsRefresher(Run(spark, input_dir, settings))
    if not refresher.table.exists:
        refresher.rebuild(
            schedule.get_earlier_run_settings(settings, 1), as_of_run_time=True
        )
    refresher.refresh(settings)
    return refresher.table.read()


def aggregate_extra_grains(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh recently loaded users for the ``extra_period_types``: weeks, quarters and years."""
    extra_grain_settings = replace(settings, period_types=settings.extra_period_types)
    return TotalsRefresher(Run(spark, input_dir, settings)).refresh(
        extra_grain_settings
    )


def aggregate_touched_periods(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute before and after totals for only the periods affected by recently loaded rows."""
    store_df = Run(spark, input_dir, settings).read_store()
    return periods.find_affected_periods(
        store_df, settings.period_types, settings.recent_since
    )


def aggregate_after_restatement(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restate the source ledger's totals to match the target ledger, deleting empty periods.

    These totals are stored in a separate table, which is first built from the source if it does
    not exist. Returns the applied changes.
    """
    run = Run(spark, input_dir, settings)
    table = run.table(RESTATED_TOTALS, SOURCE)
    num_buckets = _ensure_bucket_capacity(run, table)
    if not table.exists:
        previous_run_time = timestamp_literal(
            schedule.get_earlier_run_settings(settings, 1).run_time
        )
        source_totals_df = periods.compute_bucketed_totals(
            run.read(SOURCE), settings.period_types, num_buckets
        )
        table.replace(source_totals_df.withColumn("update_dttm", previous_run_time))
    changes_df = periods.compute_restatement(
        table.read(), run.read(TARGET), settings.period_types, num_buckets
    )
    upsert_result = table.upsert(
        changes_df.withColumns(
            {"total_amount": F.col("new_total"), "update_dttm": run.time}
        ),
        delete_where=F.col("action") == DELETE,
        keep=["action", "old_total", "new_total"],
    )
    return upsert_result.rows.select(*changes_df.columns)


def aggregate_schedule_gaps(
    spark: SparkSession, input_dir: str, settings: Settings = _SLOW_SCHEDULE
) -> DataFrame:
    """Find the users whose totals go stale if ``schedule_interval`` exceeds ``load_period``.

    Audits a fixed schedule (every three hours by default) that never extends its lookback window.
    """
    store_df = Run(spark, input_dir, settings).read_store()
    return schedule.find_stale_users(
        store_df, settings.run_time, settings.schedule_interval, settings.load_period
    )


def ledger_reconcile_to_totals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the ledger pipeline end to end: reconcile, load the clean rows and refresh the totals.

    The refresh selects users by load time in the store, looking back to the last refresh. If a run
    stops after the load, the next run therefore completes it, regardless of the delay.
    """
    run = Run(spark, input_dir, settings)
    TotalsRefresher(run).start(settings)
    load_clean_rows(run)
    refresher = TotalsRefresher(run)
    refresher.refresh(settings)
    return refresher.table.read()


def ledger_corrections_to_totals(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY
) -> DataFrame:
    """Merge incoming rows and corrections into the store and propagate them to the totals.

    Users with written or replaced rows are read from the store's journal, so they are refreshed
    even if their load times are old or a run stopped after the merge. If the totals do not exist,
    they are first built with a run time one day earlier.
    """
    run = Run(spark, input_dir, settings)
    if not run.has_stored(TOTALS):
        TotalsRefresher(run).rebuild(settings.earlier(timedelta(days=1)))
    merge_deliveries(run)
    refresher = TotalsRefresher(run)
    refresher.follow_changes(settings)
    return refresher.table.read()


def _ensure_bucket_capacity(run: Run, table: Table) -> int:
    """Ensure the table has enough buckets for an in-place restatement and return the count.

    Returns 0 for small ledgers. Also returns 0 if DAY is not a period type, because the daily
    pre-aggregates would then outnumber the period totals.
    """
    spark = run.spark
    period_types = run.settings.period_types
    base_buckets = compute_bucket_count_unless_small(
        spark, max(map(run.input_size, (SOURCE, TARGET)))
    )
    if not base_buckets or "DAY" not in period_types:
        return 0
    # Each task holds its bucket's stored totals plus the new daily totals once per period type.
    required_buckets = scale_bucket_count(spark, base_buckets, 1 + len(period_types))
    if not table.exists:
        table.spec = replace(table.spec, buckets=required_buckets)
    elif table.spec.buckets < required_buckets:
        # Over-provision by 2x to avoid another rewrite until the ledger has doubled in size.
        table.spec = replace(
            table.spec, buckets=scale_bucket_count(spark, required_buckets, 2)
        )
        table.compact()
    return table.spec.buckets
