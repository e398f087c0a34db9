"""Tests for scheduled refreshes and restatements across multiple runs."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans.totals import jobs, periods
from tallyhouse.plans.totals.schedule import get_due_runs
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.inputs import STORE, TARGET, read_input
from tests.support import (
    LARGE_INPUT_CONF,
    Stopped,
    assert_matches_job_sql,
    to_multiset,
    configured,
    max_partition_fraction,
    most_rows_shuffled,
    count_shuffles,
    stopping_after,
    read_warehouse_table,
    watching_writes,
    write_inputs,
)

NOW, HOUR = DEFAULTS.run_time, timedelta(hours=1)


@pytest.mark.parametrize(
    ("last_run_hours_ago", "hours_ago_and_load_periods"),
    [
        (None, [(2, 2), (1, 2), (0, 2)]),
        (0, [(0, 2)]),
        (1, [(0, 2)]),
        (1.01, [(0, 2)]),
        (2, [(1, 2), (0, 2)]),
        (50, [(2, 48), (1, 2), (0, 2)]),
    ],
)
def test_get_due_runs(last_run_hours_ago, hours_ago_and_load_periods):
    last_run = None if last_run_hours_ago is None else NOW - last_run_hours_ago * HOUR
    due_runs = get_due_runs(DEFAULTS, last_run)
    actual = [((NOW - run.run_time) / HOUR, run.load_period / HOUR) for run in due_runs]
    assert actual == hours_ago_and_load_periods


def test_get_due_runs_rejects_run_time_before_last_run():
    with pytest.raises(ValueError, match="earlier"):
        get_due_runs(DEFAULTS, NOW + HOUR)


@pytest.mark.parametrize("scope", ["user", "period"])
def test_incremental_refresh_after_outages_matches_full_aggregation(
    spark, awkward_dir, settings, as_if_medium, scope
):
    ledger_df = read_input(spark, awkward_dir, STORE).filter("load_dttm IS NOT NULL")
    input_path = f"{settings.warehouse_dir}/input"
    ledger_df.write.parquet(f"{input_path}/{STORE.name}.parquet")
    for run_time in (datetime(2019, 1, 1), datetime(2021, 1, 1), NOW - HOUR, NOW):
        run_settings = replace(
            settings, run_time=run_time, refresh_scope=scope, catch_up_runs=0
        )
        expected_df = periods.compute_period_totals(
            periods.filter_loaded_as_of(ledger_df, run_time), run_settings.period_types
        )
        assert to_multiset(
            jobs.aggregate_refresh(spark, input_path, run_settings).drop("update_dttm")
        ) == to_multiset(expected_df)


def test_pipeline_interrupted_after_load_recovers_days_later(
    spark, sample_dir, settings
):
    with stopping_after(4), pytest.raises(Stopped):
        jobs.ledger_reconcile_to_totals(spark, sample_dir, settings)
    ods_df = read_warehouse_table(spark, settings, "ods/ods_operations")
    assert ods_df.count() > read_input(spark, sample_dir, STORE).count()
    retry_settings = replace(settings, run_time=NOW + 50 * HOUR)
    recovered_df = jobs.ledger_reconcile_to_totals(spark, sample_dir, retry_settings)
    expected_df = jobs.ledger_reconcile_to_totals(spark, sample_dir)
    assert to_multiset(recovered_df.drop("update_dttm")) == to_multiset(
        expected_df.drop("update_dttm")
    )


def test_extra_period_types_are_added_to_same_aggregate_table(
    spark, sample_dir, settings
):
    default_totals = to_multiset(
        jobs.aggregate_full_rebuild(spark, sample_dir, settings)
    )
    extra_totals = to_multiset(jobs.aggregate_extra_grains(spark, sample_dir, settings))
    assert {row[2] for row in extra_totals} == {"WEEK", "QUARTER", "YEAR"}
    assert (
        to_multiset(read_warehouse_table(spark, settings, "agg/tb_operations_agg"))
        == default_totals + extra_totals
    )


def test_downstream_jobs_read_ods_loaded_by_reconciliation(spark, sample_dir, settings):
    refreshed_totals = to_multiset(
        jobs.ledger_reconcile_to_totals(spark, sample_dir, settings)
    )
    assert refreshed_totals <= to_multiset(
        jobs.aggregate_full_rebuild(spark, sample_dir, settings)
    )
    assert not refreshed_totals <= to_multiset(
        jobs.aggregate_full_rebuild(spark, sample_dir)
    )


def entry(user, time, amount, row_id="a"):
    """Build a synthetic ledger row."""
    return row_id, "deposit", time, user, amount and Decimal(amount), NOW


def test_restatement_shuffles_only_daily_totals_with_skewed_user(
    spark, input_dir, as_if_large
):
    users = [*range(200), *[0] * 100]
    days = [NOW - 24 * HOUR * day for day in range(10)]
    rows = [entry(f"u{user}", day, "1") for user in users for day in days]
    write_inputs(input_dir, tb_operations_source=rows, tb_operations_target=rows[15:])
    with watching_writes() as writes:
        changes_df = jobs.aggregate_after_restatement(spark, input_dir)
    assert_matches_job_sql(changes_df, jobs.aggregate_after_restatement, input_dir)
    initial_df, restated_df = writes["restated_ledger_agg"]
    assert (
        max(most_rows_shuffled(initial_df), most_rows_shuffled(restated_df)) <= 200 * 10
    )
    assert max_partition_fraction(initial_df) < 0.25


# Null and empty users, null dates and amounts, duplicate rows and IDs, and sums that overflow the amount type.
EDGE_CASE_ROWS = [
    *[entry("ann", NOW, "999999999999.999999")] * 2,
    entry("ann", None, "2"),
    entry("bob", NOW, None),
    entry("bob", NOW - 24 * HOUR, "0"),
    entry("", None, None, row_id=None),
    entry(None, NOW, "5"),
]


@pytest.mark.parametrize(
    ("source", "target"),
    [
        (EDGE_CASE_ROWS, EDGE_CASE_ROWS[1:4]),
        (EDGE_CASE_ROWS, EDGE_CASE_ROWS),
        (EDGE_CASE_ROWS, []),
        ([], EDGE_CASE_ROWS),
        ([], []),
    ],
    ids=["changed", "equal", "emptied", "filled", "empty"],
)
def test_bucketed_restatement_handles_edge_case_rows(
    spark, input_dir, as_if_medium, source, target
):
    write_inputs(input_dir, tb_operations_source=source, tb_operations_target=target)
    changes_df = jobs.aggregate_after_restatement(spark, input_dir)
    assert_matches_job_sql(changes_df, jobs.aggregate_after_restatement, input_dir)


def test_growing_totals_are_rebucketed_once_then_updated_incrementally(
    spark, awkward_dir, other_awkward_dir, settings
):
    jobs.aggregate_after_restatement(spark, awkward_dir, settings)
    run_settings = replace(settings, period_types=("DAY", "WEEK", "MONTH"))
    with configured(spark, LARGE_INPUT_CONF), watching_writes() as writes:
        for input_path in (other_awkward_dir, awkward_dir, other_awkward_dir):
            jobs.aggregate_after_restatement(spark, input_path, run_settings)
            expected_df = periods.compute_period_totals(
                read_input(spark, input_path, TARGET), run_settings.period_types
            )
            actual_df = read_warehouse_table(
                spark, settings, "agg/restated_ledger_agg"
            ).drop("update_dttm")
            assert to_multiset(actual_df) == to_multiset(expected_df)
        assert [count_shuffles(df) for df in writes["restated_ledger_agg"][1:]] == [
            2,
            2,
            2,
        ]
