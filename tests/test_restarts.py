"""Tests that batch jobs are idempotent: restarts and reruns produce the same tables."""

from dataclasses import replace
from functools import partial
from inspect import signature
from pathlib import Path

import pytest

from tallyhouse.catalog import jobs
from tallyhouse.sources.inputs import LEDGER_VALUE_COLUMNS, SOURCE, read_input
from tests.support import (
    Stopped,
    assert_matches_job_sql,
    to_multiset,
    stopping_after,
    read_warehouse_table,
)

JOBS = jobs()
# Maps each job that returns a full table to the commit counts after which to inject a failure.
FAILURE_POINTS = {
    "raw_operations_load": [1],
    "raw_orders_load": [1],
    "vault_build": [7],
    "warehouse_run": [15],
    "vault_hubs_append": [5],
    "vault_link_append": [3],
    "sat_users_upsert": [2],
    "sat_operations_merge": [5],
    "reconcile_load_clean": [1, 2],
    "ledger_reconcile_to_totals": [3, 4],
    "aggregate_refresh": [1, 2, 3],
    "aggregate_upsert_existing": [1],
    "aggregate_refresh_after_outage": [3],
    "ledger_corrections_to_totals": [4],
    "ods_user_history": [1],
}


@pytest.mark.parametrize(
    ("name", "changes"),
    [(name, n) for name in FAILURE_POINTS for n in FAILURE_POINTS[name]],
)
def test_job_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, name, changes
):
    defaults = signature(JOBS[name]).parameters["settings"].default
    run_job = partial(
        JOBS[name], spark, awkward_dir, replace(defaults, warehouse_dir=str(tmp_path))
    )
    with stopping_after(changes), pytest.raises(Stopped):
        run_job()
    assert_matches_job_sql(run_job(), JOBS[name], awkward_dir)
    assert_matches_job_sql(run_job(), JOBS[name], awkward_dir)


@pytest.mark.parametrize(
    ("name", "changes", "table"),
    [
        ("reconcile_repair_target", 2, "raw/tb_operations_target"),
        ("ods_merge_corrections", 1, "ods/ods_operations"),
        ("aggregate_after_restatement", 1, "agg/restated_ledger_agg"),
    ],
)
def test_changes_are_applied_exactly_once(
    spark, awkward_dir, settings, name, changes, table
):
    run_job = partial(JOBS[name], spark, awkward_dir, settings)
    with stopping_after(changes), pytest.raises(Stopped):
        run_job()
    assert_matches_job_sql(run_job(), JOBS[name], awkward_dir)
    rows_after_restart = to_multiset(read_warehouse_table(spark, settings, table))
    assert run_job().filter("action <> 'kept'").isEmpty()
    assert (
        to_multiset(read_warehouse_table(spark, settings, table)) == rows_after_restart
    )


def test_repaired_target_matches_source_and_inputs_are_unchanged(
    spark, awkward_dir, settings
):
    def snapshot_input_files():
        return {file: file.read_bytes() for file in Path(awkward_dir).glob("*/*")}

    files_before = snapshot_input_files()
    repair_log_df = JOBS["reconcile_repair_target"](spark, awkward_dir, settings)
    repaired_df = read_warehouse_table(spark, settings, "raw/tb_operations_target")
    source_df = read_input(spark, awkward_dir, SOURCE)
    assert to_multiset(repaired_df.select("id", *LEDGER_VALUE_COLUMNS)) == to_multiset(
        source_df.select("id", *LEDGER_VALUE_COLUMNS)
    )
    load_times_df = (
        repaired_df.join(repair_log_df, "id", "semi").select("load_dttm").distinct()
    )
    assert to_multiset(load_times_df) == to_multiset([(settings.run_time,)])
    assert to_multiset(
        read_warehouse_table(spark, settings, "audit/target_repairs").drop("load_dttm")
    ) == to_multiset(repair_log_df)
    assert snapshot_input_files() == files_before
