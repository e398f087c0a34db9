"""Reconciliation jobs. All of them compare ids and strings exactly."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.plans.reconcile import (
    causes,
    controls,
    drill,
    fingerprints,
    layout,
    leftovers,
    loading,
    matching,
    repair,
)
from tallyhouse.plans.reconcile.matching import Comparison
from tallyhouse.run import Run
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.buckets import compute_bucket_count
from tallyhouse.sources.inputs import (
    LANDING_OPERATIONS,
    LEDGER_VALUE_COLUMNS,
    OPERATIONS,
    SOURCE,
    TARGET,
    USERS,
)

CANDIDATE_TOLERANCES = tuple(Decimal(tenths).scaleb(-1) for tenths in range(1, 21))


def reconcile_matched(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage each id present in both ledgers with its percent deviation and a JSON diff.

    Each row carries the source values. The deviation is in ``tolerance``, and ``diff`` is a JSON
    object that maps each mismatched field to its source and target values.
    """
    return loading.stage(Run(spark, input_dir, settings)).rows.drop("is_clean")


def reconcile_partitioned(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage matched rows using a bucketed join on copies of the ledgers bucketed by id.

    Gives the same result as ``reconcile_matched``, but the join needs no shuffle. The copies are
    written only if missing or stale, with a bucket count based on the source size.
    """
    run = Run(spark, input_dir, settings)
    if not layout.read_current_copies(run):
        layout.write_partitioned_copies(
            run, compute_bucket_count(spark, run.input_size(SOURCE))
        )
    return loading.stage(run).rows.drop("is_clean")


def reconcile_load_clean(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile both ledgers and append only the clean rows to the operational store.

    Returns the full store. The load is idempotent and safe to rerun after an interruption.
    """
    run = Run(spark, input_dir, settings)
    loading.load_clean_rows(run)
    return run.read_store()


def reconcile_recent_ids(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally reconcile the ids loaded into either ledger within the ``load_period``.

    Each id gets the same status as in a full reconciliation, with far less data shuffled.
    """
    since = timestamp_literal(settings.recent_since)
    ledgers = _read_ledgers(spark, input_dir, settings)
    return matching.get_recent_statuses(*ledgers, since, Comparison.of(settings))


def reconcile_within_tolerance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Accept matched rows whose amounts deviate by less than the ``tolerance``.

    These are the rows that would be loaded with ``tolerate_amounts`` enabled.
    """
    comparison = replace(Comparison.of(settings), tolerate_measure=True)
    clean_df = matching.reconcile(
        *_read_ledgers(spark, input_dir, settings), comparison
    ).filter("is_clean")
    return clean_df.select("id", *LEDGER_VALUE_COLUMNS, "target_amount", "tolerance")


def reconcile_field_breaks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per mismatched field, using a strict comparison that covers nulls and users."""
    return matching.find_field_breaks(*_read_ledgers(spark, input_dir, settings))


def reconcile_break_causes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count breaks by likely cause, such as rounding, a flipped sign or a time zone offset."""
    return causes.summarize_break_causes(*_read_ledgers(spark, input_dir, settings))


def reconcile_composite_key(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile landing and stored account operations by composite key, as they have no id."""
    run = Run(spark, input_dir, settings)
    return matching.classify_delivered_operations(
        run.read(LANDING_OPERATIONS), run.read(OPERATIONS)
    )


def reconcile_missing(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the rows that exist in only one of the two ledgers.

    The staging table holds only matched ids, so these would otherwise go unreported.
    """
    return leftovers.find_unmatched_rows(*_read_ledgers(spark, input_dir, settings))


def reconcile_rekeyed_pairs(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair unmatched rows that are the same operation under a new id, at most five minutes apart."""
    return leftovers.find_rekeyed_pairs(*_read_ledgers(spark, input_dir, settings))


def reconcile_split_groups(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find groups of unmatched rows caused by one ledger splitting or merging operations."""
    return leftovers.find_split_groups(*_read_ledgers(spark, input_dir, settings))


def reconcile_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row of control counts: matched, unmatched, clean and breaks by field."""
    return controls.summary(
        *_read_ledgers(spark, input_dir, settings), Comparison.of(settings)
    )


def reconcile_control_totals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the ledgers' row counts and sums by day and type, without joining on id."""
    return controls.compute_control_totals(*_read_ledgers(spark, input_dir, settings))


def reconcile_user_exposure(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 100 users by absolute balance difference, with their country."""
    run = Run(spark, input_dir, settings)
    return controls.rank_user_exposure(
        run.read(SOURCE), run.read(TARGET), run.read(USERS)
    )


def reconcile_tolerance_sweep(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count and sum the amount differences that would pass at tolerances from 0.1% to 2%."""
    return controls.evaluate_tolerances(
        *_read_ledgers(spark, input_dir, settings), CANDIDATE_TOLERANCES
    )


def reconcile_open_breaks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily backlog of unmatched ids, from ``series_days`` ago through the run date."""
    run_date = settings.run_time.date()
    start_date = run_date - timedelta(settings.series_days)
    return controls.count_daily_open_breaks(
        *_read_ledgers(spark, input_dir, settings), start_date, run_date
    )


def reconcile_checksum_ranges(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write fingerprints of both ledgers' id ranges and return the mismatched ranges.

    A range is an id prefix of one, two or three characters. Only aggregates are shuffled, and only
    the returned ranges need a row-level comparison.
    """
    combined_df = controls.union_ledgers(*_read_ledgers(spark, input_dir, settings))
    fingerprints_df = fingerprints.range_fingerprints(combined_df)
    table = Run(spark, input_dir, settings).table(fingerprints.FINGERPRINTS)
    return fingerprints.find_mismatched_ranges(table.replace(fingerprints_df).rows)


def reconcile_repair_target(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sync the warehouse's copy of the target with the source and return the change log.

    All later reconciliations in that warehouse read the repaired copy.
    """
    return repair.repair_target(Run(spark, input_dir, settings))


def reconcile_settle_breaks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve breaks: load the clean rows, repair the target, then load the newly clean rows.

    Returns one row of control counts for each of the two passes.
    """
    return repair.repair_and_reload(Run(spark, input_dir, settings))


def reconcile_fault_drill(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test reconciliation: delete 1% and corrupt 1% of a copy's rows, then list detected faults."""
    run = Run(spark, input_dir, settings)
    source = run.read(SOURCE)
    corrupted_df = (
        run.table(drill.CORRUPTED_COPY)
        .replace(drill.inject_faults(source, run.time))
        .rows
    )
    return drill.detect_faults(source, corrupted_df, Comparison.of(settings))


def ledger_partitioned_copy(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write both ledgers co-partitioned by id, so partition pairs can be reconciled independently.

    The partition count depends on the source row count, ``rows_per_partition`` and ``max_partitions``.
    """
    run = Run(spark, input_dir, settings)
    num_partitions = layout.compute_partition_count(run.read(SOURCE).count(), settings)
    return controls.union_ledgers(*layout.write_partitioned_copies(run, num_partitions))


def _read_ledgers(
    spark: SparkSession, input_dir: str, settings: Settings
) -> list[DataFrame]:
    return [Run(spark, input_dir, settings).read(ledger) for ledger in (SOURCE, TARGET)]
