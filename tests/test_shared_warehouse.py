"""Tests that jobs sharing a warehouse produce consistent results."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyhouse import files
from tallyhouse.plans.reconcile import jobs as reconcile
from tallyhouse.plans.store import jobs as store
from tallyhouse.plans.totals import jobs as totals
from tallyhouse.plans.totals.periods import compute_period_totals
from tallyhouse.plans.vault import jobs as vault
from tallyhouse.plans.vault.model import TABLES
from tallyhouse.run import Run
from tallyhouse.settings import NEXT_DAY
from tallyhouse.sources.inputs import STORE
from tallyhouse.streaming import jobs as streams
from tests.support import (
    Stopped,
    assert_matches_job_sql,
    to_multiset,
    append_input_file,
    stopping_after,
    read_warehouse_table,
    write_inputs,
)

# Later than every load timestamp in the edge-case tables (tests.awkward).
LATER = datetime(2021, 3, 1)


def recompute_totals(spark, data_dir, settings):
    return to_multiset(
        compute_period_totals(
            Run(spark, data_dir, settings).read_store(), settings.period_types
        )
    )


def run_totals_refresh(spark, data_dir, settings, run_time):
    result_df = totals.aggregate_refresh(
        spark, data_dir, replace(settings, run_time=run_time, catch_up_runs=0)
    )
    return to_multiset(result_df.drop("update_dttm"))


def entry(row_id, amount, loaded=LATER, user="ann"):
    """Build a test ledger row."""
    return row_id, "deposit", datetime(2021, 2, 1), user, Decimal(amount), loaded


def test_refresh_includes_rows_loaded_since_full_rebuild(spark, input_dir, settings):
    write_inputs(input_dir, ods_operations=[entry("a", 1)])
    totals.aggregate_full_rebuild(spark, input_dir, replace(settings, run_time=LATER))
    append_input_file(input_dir, STORE, [entry("b", 20, LATER + timedelta(hours=1))])
    actual = run_totals_refresh(spark, input_dir, settings, LATER + timedelta(hours=12))
    assert actual == recompute_totals(spark, input_dir, settings) and {
        row[3] for row in actual
    } == {21}


@pytest.mark.parametrize("size", [None, "as_if_large"])
def test_loads_and_corrections_propagate_to_batch_and_streaming_totals(
    spark, awkward_dir, settings, request, size
):
    if size:
        request.getfixturevalue(size)
    snapshots = []
    for job in (
        store.ods_user_history,
        store.ods_merge_corrections,
        reconcile.reconcile_load_clean,
    ):
        job(spark, awkward_dir, replace(settings, user_groups=3))
        if not snapshots:
            totals.aggregate_full_rebuild(
                spark, awkward_dir, replace(settings, run_time=LATER)
            )
        snapshots.append(recompute_totals(spark, awkward_dir, settings))
        assert (
            run_totals_refresh(
                spark, awkward_dir, settings, LATER + timedelta(len(snapshots))
            )
            == snapshots[-1]
        )
        assert (
            to_multiset(streams.stream_user_totals(spark, awkward_dir, settings))
            == snapshots[-1]
        )
    assert snapshots[0] != snapshots[1] != snapshots[2]


def test_batch_and_streaming_jobs_both_pick_up_new_files(spark, input_dir, settings):
    ledger_rows = [entry("b", 20)]
    write_inputs(
        input_dir,
        ods_operations=[entry("a", 1)],
        tb_operations_source=ledger_rows,
        tb_operations_target=ledger_rows,
    )
    streams.ledger_shared_store_run(spark, input_dir, settings)
    assert {
        row[3] for row in run_totals_refresh(spark, input_dir, settings, LATER)
    } == {21}
    append_input_file(input_dir, STORE, [entry("c", 300), entry("b", 4000)])
    expected = recompute_totals(spark, input_dir, settings)
    assert {row[3] for row in expected} == {321}
    assert (
        to_multiset(streams.stream_user_totals(spark, input_dir, settings)) == expected
    )
    assert run_totals_refresh(spark, input_dir, settings, LATER) == expected
    assert streams.stream_day_totals_bounded(spark, input_dir, settings).first()[
        2:
    ] == (3, 321)
    assert streams.stream_daily_close(spark, input_dir, settings).first()[1:] == (
        0,
        0,
        3,
        321,
    )


def test_totals_are_recomputed_when_input_is_replaced(spark, tmp_path, settings):
    for amount in (1, 20):
        data_dir = write_inputs(
            tmp_path / f"extract {amount}", ods_operations=[entry("a", amount)]
        )
        assert {
            row[3] for row in run_totals_refresh(spark, data_dir, settings, LATER)
        } == {amount}


def test_load_interrupted_before_journal_commit_is_streamed_once(
    spark, input_dir, settings
):
    write_inputs(
        input_dir,
        tb_operations_source=[entry("a", 7)],
        tb_operations_target=[entry("a", 7)],
    )
    with patch.object(files, "move", side_effect=Stopped), pytest.raises(Stopped):
        streams.ledger_shared_store_run(spark, input_dir, settings)
    for _ in range(2):
        result_df = streams.ledger_shared_store_run(spark, input_dir, settings)
        assert [row.total_amount for row in result_df.collect()] == [7, 7]


def test_reconciliation_reads_repaired_target_until_new_extract_arrives(
    spark, awkward_dir, other_awkward_dir, settings
):
    reconcile.reconcile_repair_target(spark, awkward_dir, settings)
    assert reconcile.reconcile_missing(spark, awkward_dir, settings).isEmpty()
    assert reconcile.reconcile_field_breaks(spark, awkward_dir, settings).isEmpty()
    for job in (reconcile.reconcile_missing, reconcile.reconcile_repair_target):
        assert_matches_job_sql(
            job(spark, other_awkward_dir, settings), job, other_awkward_dir
        )


def test_user_history_prunes_other_user_group_partitions(spark, input_dir, settings):
    rows = [
        entry(str(n), n, LATER if n % 3 else None, f"u{n % 20}") for n in range(200)
    ]
    write_inputs(input_dir, ods_operations=rows)
    settings = replace(settings, user_groups=5)
    users_df = spark.sql("SELECT 'u7' AS user_id")
    store.ods_user_history(spark, input_dir, settings)
    (user_group,) = users_df.select(F.pmod(F.hash("user_id"), F.lit(5))).first()
    # Corrupt the files of all other user groups so that reading any of them would fail.
    for file in Path(settings.warehouse_dir).rglob("*.parquet"):
        if file.parent.name != f"user_group={user_group}":
            file.write_text("not Parquet")
    result_df = store.ods_user_history(spark, input_dir, settings, users_df)
    assert to_multiset(result_df) == to_multiset(
        [(*row, row[5] is not None) for row in rows if row[3] == "u7"]
    )


@pytest.mark.parametrize(
    ("job", "changes", "tables"),
    [
        (
            reconcile.reconcile_settle_breaks,
            6,
            ["ods/ods_operations", "raw/tb_operations_target"],
        ),
        (
            vault.vault_delivery_load,
            22,
            [f"vault/{table.spec.name}" for table in TABLES],
        ),
    ],
)
def test_restarted_pipeline_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, job, changes, tables
):
    baseline, interrupted = (
        replace(NEXT_DAY, warehouse_dir=str(tmp_path / name)) for name in "ab"
    )
    with stopping_after(changes), pytest.raises(Stopped):
        job(spark, awkward_dir, interrupted)
    for settings in (baseline, interrupted):
        job(spark, awkward_dir, settings)
    for table in tables:
        assert to_multiset(
            read_warehouse_table(spark, interrupted, table)
        ) == to_multiset(read_warehouse_table(spark, baseline, table))
