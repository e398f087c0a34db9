"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.catalog import jobs
from tests.support import (
    assert_matches_job_sql,
    most_rows_shuffled,
    get_physical_plan,
    count_shuffles,
    watching_writes,
    write_inputs,
)

JOBS = jobs()
# These jobs write nothing, so the plan of the returned DataFrame covers all of their work.
READ_ONLY_JOBS = """
    funnel_transition avg_deposit_by_country first_three_deposits funnel_stage_counts
    cohort_retention repeat_deposit_gaps top_depositors_by_country user_login_lists login_overdrafts
    order_last_deposit user_daily_balance country_daily_flows ledger_by_country_as_of
    reconcile_recent_ids reconcile_within_tolerance reconcile_field_breaks reconcile_composite_key
    reconcile_missing reconcile_summary reconcile_control_totals reconcile_tolerance_sweep
    reconcile_open_breaks ods_reload_conflicts aggregate_touched_periods aggregate_schedule_gaps
    dq_orphans dq_account_rules approx_break_rate approx_heavy_users ledger_anomaly_scores
    reconcile_break_causes ods_double_bookings
""".split()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_large_inputs_avoid_cross_joins_broadcasts_and_python_udfs(
    spark, awkward_dir, as_if_large, name
):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert not re.findall("Cartesian|NestedLoop|Broadcast|Python", plan)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("ledger_audit_sample", 0),
        ("reconcile_control_totals", 1),
        ("aggregate_touched_periods", 1),
        ("reconcile_missing", 2),
        ("reconcile_field_breaks", 2),
    ],
)
def test_number_of_shuffles(spark, sample_dir, as_if_large, name, expected):
    assert count_shuffles(JOBS[name](spark, sample_dir)) == expected


def test_funnel_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(JOBS["funnel_transition"](spark, sample_dir))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert "EqualTo(operation_type,deposit)" in pushed_filters
    assert "EqualTo(account_type,real)" in pushed_filters
    assert "GreaterThanOrEqual(registration_date,2020-11-09T00:00)" in pushed_filters
    assert "amount" not in plan


def test_recent_ids_pushes_down_filter_and_semi_joins_both_ledgers(
    spark, sample_dir, as_if_medium
):
    plan = get_physical_plan(JOBS["reconcile_recent_ids"](spark, sample_dir))
    assert "GreaterThanOrEqual(load_dttm,2021-02-06T22:00)" in plan
    assert plan.count("BroadcastHashJoin LeftSemi") == 2
    assert "user_id" not in plan


@pytest.mark.parametrize(
    "name", ["first_three_deposits", "top_depositors_by_country", "user_login_lists"]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_dir, as_if_large, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(JOBS[name](spark, sample_dir)),
    )


@pytest.fixture(scope="module")
def quiet_dir(tmp_path_factory):
    """Write 100 users with 60 rows each over 20 days. One has a recent row; one changed country."""
    start = datetime(2021, 1, 1)
    now = datetime(2021, 2, 7)
    ods_rows = [
        (
            f"{user}-{n}",
            "deposit",
            start + timedelta(hours=8 * n),
            f"u{user}",
            Decimal(1),
            start,
        )
        for user in range(100)
        for n in range(60)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("quiet"),
        ods_operations=[*ods_rows, ("new", "deposit", start, "u0", Decimal(1), now)],
        tb_users=[(f"u{user}", start, "Avalon") for user in range(100)],
        landing_users=[("u1", start, "Lyonesse", start + timedelta(days=5))],
    )


@pytest.mark.parametrize(
    "name",
    [
        "aggregate_refresh",
        "aggregate_upsert_existing",
        "aggregate_extra_grains",
        "ledger_reconcile_to_totals",
    ],
)
def test_refresh_shuffles_only_aggregates_of_affected_users(
    spark, quiet_dir, settings, as_if_large, name
):
    with watching_writes() as writes:
        JOBS[name](spark, quiet_dir, settings)
        JOBS[name](
            spark, quiet_dir, replace(settings, run_time=datetime(2021, 2, 7, 1))
        )
    (initial_load,) = writes["user_day_sums"]
    assert most_rows_shuffled(initial_load) < 6000
    assert 0 < max(map(most_rows_shuffled, writes["tb_operations_agg"][-2:])) <= 21


def test_users_with_unchanged_country_are_aggregated_before_shuffle(
    spark, quiet_dir, as_if_medium
):
    job = JOBS["ledger_by_country_as_of"]
    assert_matches_job_sql(job(spark, quiet_dir), job, quiet_dir)
    assert most_rows_shuffled(job(spark, quiet_dir)) < 400
