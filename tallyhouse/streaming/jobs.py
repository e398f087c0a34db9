"""Streaming jobs. Each processes the files added since its last run and returns its output table.

Results are independent of arrival order, micro-batch boundaries and restarts, except that
``stream_day_totals_bounded`` may drop rows that arrive behind the watermark.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.reconcile.controls import union_ledgers
from tallyhouse.plans.reconcile.loading import load_clean_rows
from tallyhouse.plans.reconcile.matching import Comparison
from tallyhouse.run import Run
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.inputs import (
    LANDING_LEDGER,
    LANDING_LOGINS,
    LANDING_OPERATIONS,
    LANDING_ORDERS,
    SOURCE,
    STORE,
    TARGET,
)
from tallyhouse.streaming import accounts, ledger, totals
from tallyhouse.streaming.runner import keep_current


def stream_user_totals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each user's totals per period from the ledger store, with no limit on lateness.

    This includes rows that batch jobs load into the same warehouse, and their corrections.
    """
    run = Run(spark, input_dir, settings)
    stream_df = (
        run.ledger(STORE).stream(settings.files_per_batch).drop("id", "operation_type")
    )
    totals_df = keep_current(
        run, totals.USER_TOTALS, stream_df, totals.add_to_user_totals(run)
    )
    return totals_df.select(*totals.USER_TOTALS.key, "total_amount")


def ledger_shared_store_run(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the store into totals, load reconciled rows into the store, then stream those too.

    Batch and streaming jobs share one store, so the final totals match a full rebuild from it.
    """
    run = Run(spark, input_dir, settings)
    stream_user_totals(
        spark, input_dir, replace(run.shared_settings, trigger_interval=None)
    )
    load_clean_rows(run)
    return stream_user_totals(spark, input_dir, run.shared_settings)


def stream_day_totals_bounded(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain daily totals per user with bounded state; rows over three days late may be dropped.

    A backlog is processed ``files_per_batch`` files at a time, oldest first, and state for closed
    days is evicted between batches. Files must therefore be written in the order of their rows'
    load times. Rows loaded into the store by batch jobs are treated as later than the pending files.
    """

    def run_stream(run: Run, with_journal: bool) -> DataFrame:
        stream_df = run.ledger(STORE).stream(settings.files_per_batch, with_journal)
        updated_totals = totals.compute_watermarked_day_totals(stream_df)
        return keep_current(
            run, totals.DAY_TOTALS, updated_totals, totals.make_day_totals_handler(run)
        )

    run = Run(spark, input_dir, settings)
    if run.has_stored(STORE):
        run_stream(
            Run(spark, input_dir, replace(settings, trigger_interval=None)),
            with_journal=False,
        )
    return run_stream(run, with_journal=True)


def stream_daily_close(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Close each ledger day two days after it ends, and record later arrivals as adjustments."""
    run = Run(spark, input_dir, settings)
    stream_df = run.ledger(STORE).stream(settings.files_per_batch)
    return keep_current(
        run, totals.DAILY_CLOSE, stream_df, totals.make_daily_close_handler(run)
    )


def stream_ledger_ingest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate redelivered and corrected records by id, quarantining malformed ids."""
    run = Run(spark, input_dir, settings)
    return keep_current(
        run,
        ledger.INGESTED,
        run.stream(LANDING_LEDGER),
        ledger.make_ingest_handler(run),
    )


def stream_reconcile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the two ledgers as their rows arrive, maintaining the current status of every id."""
    run = Run(spark, input_dir, settings)
    comparison = Comparison.of(settings)
    columns = ["ledger", "id", *ledger.get_compared_columns(comparison)]
    stream_df = union_ledgers(run.stream(SOURCE), run.stream(TARGET)).select(*columns)
    spec = ledger.make_status_spec(comparison)
    handler = ledger.reconcile(run, comparison)
    statuses = keep_current(run, spec, stream_df, handler)
    return statuses.select("id", "status", "source_amount", "target_amount")


def stream_vault_logins(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load login extracts into the hub, link and satellite, quarantining invalid rows."""
    run = Run(spark, input_dir, settings)
    hub = keep_current(
        run, accounts.HUB, run.stream(LANDING_LOGINS), accounts.make_login_handler(run)
    )
    link = run.table(accounts.LINK).read()
    satellite = run.table(accounts.SATELLITE).read()
    return accounts.build_login_overview(hub, link, satellite)


def stream_first_three_deposits(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each user's first three deposits, handling duplicate and out-of-order operations."""
    run = Run(spark, input_dir, settings)
    stream_df = run.stream(LANDING_OPERATIONS)
    return keep_current(
        run,
        accounts.FIRST_DEPOSITS,
        stream_df,
        accounts.make_first_deposits_handler(run),
    )


def stream_funnel_transition(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the average days between funnel stages from streams of operations and orders."""
    run = Run(spark, input_dir, settings)
    events = accounts.build_funnel_events(
        run.stream(LANDING_OPERATIONS), run.stream(LANDING_ORDERS)
    )
    return keep_current(run, accounts.FUNNEL, events, accounts.make_funnel_handler(run))
