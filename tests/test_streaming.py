"""Tests for streaming jobs with incremental, out-of-order input and restarts."""

import os
import random
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.run import Run
from tallyhouse.sources import inputs
from tallyhouse.streaming import jobs, totals
from tallyhouse.streaming.sinks import append_once
from tests import awkward
from tests.support import to_multiset, append_input_file, read_warehouse_table

# For each job: its source tables, and how many tables a batch changes before the injected failure.
STREAMS = {
    jobs.stream_user_totals: ([inputs.STORE], 0),
    jobs.stream_daily_close: ([inputs.STORE], 2),
    jobs.stream_ledger_ingest: ([inputs.LANDING_LEDGER], 1),
    jobs.stream_reconcile: ([inputs.SOURCE, inputs.TARGET], 0),
    jobs.stream_vault_logins: ([inputs.LANDING_LOGINS], 3),
    jobs.stream_first_three_deposits: ([inputs.LANDING_OPERATIONS], 0),
    jobs.stream_funnel_transition: (
        [inputs.LANDING_OPERATIONS, inputs.LANDING_ORDERS],
        1,
    ),
}
# Additional tables that a job writes, each with a SQL fragment for its expected row count.
SIDE_OUTPUTS = {
    jobs.stream_daily_close: {
        "live/adjustments": "ods_operations WHERE load_dttm >= operation_date::DATE + 3",
        "quarantine/daily_close/ods_operations-stream": (
            "ods_operations WHERE load_dttm IS NULL OR operation_date IS NULL"
        ),
    },
    jobs.stream_vault_logins: {
        "quarantine/h_logins/landing_logins-stream": (
            "landing_logins WHERE login IS NULL OR load_dttm IS NULL"
            " OR length(login) > 36 OR length(account_type) > 8"
        ),
    },
}


def force_batch_replay(monkeypatch):
    """Make streams fail after writing a micro-batch, so that it is replayed on restart."""
    original_keep_current = jobs.keep_current

    def keep_current_with_failure(ctx, spec, stream_df, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("Stopped")

        return original_keep_current(ctx, spec, stream_df, process_then_fail)

    monkeypatch.setattr(jobs, "keep_current", keep_current_with_failure)


def entry(day, amount, hour=0):
    """Build a test ledger row for a fixed user, dated in January."""
    time = datetime(2021, 1, day, hour)
    return (
        f"{day}-{hour}-{amount}",
        "deposit",
        time,
        "ann",
        Decimal(amount),
        datetime(2021, 2, 1),
    )


def test_backlog_is_processed_in_batches_and_rerun_is_noop(spark, input_dir, settings):
    settings = replace(settings, files_per_batch=1, period_types=("MONTH",))
    for amount in (1, 20, 300):
        append_input_file(input_dir, inputs.STORE, [entry(5, amount)])
    for _ in range(2):
        result_df = jobs.stream_user_totals(spark, input_dir, settings)
        assert to_multiset(result_df) == to_multiset(
            [("ann", date(2021, 1, 1), "MONTH", 321)]
        )
        assert Run(spark, input_dir, settings).table(totals.USER_TOTALS).progress == 2


def test_stream_with_trigger_interval_picks_up_new_files(
    spark, input_dir, settings, monkeypatch
):
    original_add_to_user_totals = totals.add_to_user_totals

    def make_batch_handler(ctx):
        process_batch = original_add_to_user_totals(ctx)

        def process_then_append_file_or_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id:
                raise RuntimeError("Stopped")
            append_input_file(input_dir, inputs.STORE, [entry(5, 20)])

        return process_then_append_file_or_fail

    monkeypatch.setattr(totals, "add_to_user_totals", make_batch_handler)
    append_input_file(input_dir, inputs.STORE, [entry(5, 1)])
    trigger_settings = replace(
        settings, trigger_interval=timedelta(seconds=1), period_types=("DAY",)
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        jobs.stream_user_totals(spark, input_dir, trigger_settings)
    assert (
        read_warehouse_table(spark, settings, "live/user_totals").first().total_amount
        == 21
    )


def test_append_once_rejects_batch_after_checkpoint_loss(spark, input_dir, settings):
    table = Run(spark, input_dir, settings).table(totals.ADJUSTMENTS)
    append_once(table, table.read(), 4)
    with pytest.raises(ValueError, match="checkpoint"):
        append_once(table, table.read(), 0)


def test_bounded_totals_drop_only_rows_behind_watermark_and_evict_closed_days(
    spark, input_dir, settings
):
    batches = [
        [entry(1, 1), entry(7, 2), entry(10, 4, hour=23)],
        [entry(7, 8, hour=23), entry(1, 16), entry(10, 32)],
    ]
    for rows in batches:
        append_input_file(input_dir, inputs.STORE, rows)
        result_df = jobs.stream_day_totals_bounded(spark, input_dir, settings)
    daily_totals = [
        (row.day.day, row.row_count, row.total_amount) for row in result_df.collect()
    ]
    assert sorted(daily_totals) == [(1, 1, 1), (7, 2, 10), (10, 2, 36)]
    checkpoint_dir = f"{settings.warehouse_dir}/live/user_day_totals/_checkpoint"
    assert spark.read.format("statestore").load(checkpoint_dir).count() == 2


def test_backlog_keeps_only_open_days_in_state_store(spark, input_dir, settings):
    week_starts, seen_files = range(1, 29, 7), set()
    for start_day in week_starts:
        append_input_file(
            input_dir,
            inputs.STORE,
            [entry(day, 1) for day in range(start_day, start_day + 7)],
        )
        (new_file,) = set(Path(input_dir).glob("*/*")) - seen_files
        os.utime(new_file, (1_700_000_000 + start_day,) * 2)
        seen_files.add(new_file)
    result_df = jobs.stream_day_totals_bounded(
        spark, input_dir, replace(settings, files_per_batch=1)
    )
    assert to_multiset(result_df) == to_multiset(
        [("ann", date(2021, 1, day), 1, 1) for day in range(1, 29)]
    )
    checkpoint_dir = f"{settings.warehouse_dir}/live/user_day_totals/_checkpoint"
    state_dfs = [
        spark.read.format("statestore").load(checkpoint_dir, batchId=n)
        for n in range(len(week_starts))
    ]
    assert [state_df.count() for state_df in state_dfs] == [7, 11, 11, 11]


def test_bounded_totals_count_on_time_rows_exactly_once_after_replay(
    spark, input_dir, settings, monkeypatch
):
    rows = sorted(
        awkward.tables(seed=3)[inputs.STORE.name],
        key=lambda row: row[5] or datetime.max,
    )
    run_job = partial(jobs.stream_day_totals_bounded, spark, input_dir, settings)
    append_input_file(input_dir, inputs.STORE, rows[:100])
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        force_batch_replay(patcher)
        run_job()
    run_job()
    append_input_file(input_dir, inputs.STORE, rows[100:])
    actual = {
        (row.user_id, row.day): (row.row_count, row.total_amount)
        for row in run_job().collect()
    }

    valid_rows = [row[2:] for row in rows if None not in (row[2], row[3], row[5])]
    all_amounts = defaultdict(list)
    on_time_amounts = defaultdict(list)
    for event_time, user, amount, load_time in valid_rows:
        all_amounts[user, event_time.date()].append(amount)
        if (
            event_time
            >= max(other[0] for other in valid_rows if other[3] <= load_time)
            - totals.WATERMARK_DELAY
        ):
            on_time_amounts[user, event_time.date()].append(amount)
    assert set(on_time_amounts) <= set(actual) < set(all_amounts)
    for key, (count, total) in actual.items():
        assert len(on_time_amounts[key]) <= count <= len(all_amounts[key])
        if count == len(all_amounts[key]):
            non_null_amounts = [
                amount for amount in all_amounts[key] if amount is not None
            ]
            assert total == (sum(non_null_amounts) if non_null_amounts else None)
