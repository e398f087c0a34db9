"""Data Vault tests using handwritten account data. All users and logins are synthetic."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from hashlib import md5
from uuid import UUID

import pytest

from tallyhouse.operators.constraints import REJECT_REASON_COLUMN, ConstraintViolation
from tallyhouse.plans.raw import jobs as raw
from tallyhouse.plans.reports import jobs as reports
from tallyhouse.plans.vault import build, jobs, model
from tallyhouse.run import Run
from tallyhouse.settings import Settings
from tallyhouse.sources.inputs import (
    LANDING,
    LANDING_OPERATIONS,
    LANDING_ORDERS,
    LANDING_USERS,
    LOGINS,
    OPERATIONS,
    USERS,
)
from tests import awkward
from tests.support import (
    assert_matches_job_sql,
    to_multiset,
    configured,
    append_input_file,
    get_physical_plan,
    read_warehouse_table,
    watching_reads,
    watching_writes,
    write_inputs,
)

LONG_LOGIN = "x" * 37


def day(day_of_month):
    return datetime(2021, 1, day_of_month, 12)


def expected_hash_key(business_key):
    return str(UUID(md5(business_key.encode()).hexdigest()))


@pytest.fixture
def accounts_dir(input_dir):
    return write_inputs(
        input_dir,
        tb_users=[("ann", day(1), "Avalon"), ("bob", None, "Avalon")],
        tb_logins=[
            ("a1", "ann", "real"),
            ("a2", "ann", "real"),
            (LONG_LOGIN, "ann", "real"),
            ("ownerless", None, "real"),
            ("foreign", "stranger", "real"),
        ],
        tb_operations=[
            ("a1", "deposit", day(3), Decimal(500)),
            ("a2", "deposit", day(6), Decimal(1400)),
            (LONG_LOGIN, "deposit", day(2), Decimal(1)),
            ("foreign", "deposit", day(2), Decimal(1)),
            ("unlisted", "deposit", day(2), Decimal(1)),
        ],
        tb_orders=[("a1", day(8)), ("a1", day(8))],
    )


def test_rejected_rows_are_quarantined_with_reason(
    spark, accounts_dir, settings, caplog
):
    build_summary = jobs.vault_build(spark, accounts_dir, settings).collect()
    counts = {name: table_counts for name, *table_counts in build_summary}

    def get_reject_reasons(table_name, source_name):
        rows = read_warehouse_table(
            spark, settings, f"quarantine/{table_name}/{source_name}-20210207T000000"
        ).collect()
        assert len(rows) == counts[table_name][1]
        return {row[0]: row[REJECT_REASON_COLUMN] for row in rows}

    assert get_reject_reasons("h_users", "tb_users") == {}
    assert get_reject_reasons("s_users", "tb_users") == {
        "bob": "null_registration_date"
    }
    assert get_reject_reasons("l_user_login", "tb_logins") == {
        LONG_LOGIN: "login_too_long",
        "ownerless": "null_user_uid",
        "foreign": "unknown_user_uid",
    }
    assert get_reject_reasons("s_operations", "tb_operations") == {
        LONG_LOGIN: "login_too_long",
        "unlisted": "unknown_login",
    }
    assert (counts["s_orders"], get_reject_reasons("s_orders", "tb_orders")) == (
        [1, 1],
        {"a1": "exact_copy"},
    )
    assert "raw_data.tb_orders holds exact copies" in caplog.text


def test_build_reuses_cached_users_and_logins(
    spark, accounts_dir, settings, monkeypatch
):
    leaf_nodes, original_route = [], build.route

    def capture_plan_leaves(df, *tables, **metrics):
        plan_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaf_nodes.extend(plan_leaves.apply(i) for i in range(plan_leaves.size()))
        return original_route(df, *tables, **metrics)

    monkeypatch.setattr(build, "route", capture_plan_leaves)
    jobs.vault_build(spark, accounts_dir, settings)
    scans = [leaf for leaf in leaf_nodes if leaf.nodeName() != "InMemoryRelation"]
    assert scans and not any("uid" in leaf.schema().simpleString() for leaf in scans)
    assert not Run(spark, accounts_dir, settings).read(LOGINS).storageLevel.useMemory


def test_attributes_over_max_length_are_reported_but_loaded(
    spark, input_dir, settings, caplog
):
    users = [
        ("ann", day(1), "c" * 500),
        ("bob", day(1), "c" * 128),
        ("cat", None, "c" * 129),
    ]
    write_inputs(input_dir, tb_users=users, tb_logins=[("a1", "ann", "t" * 50)])
    counts = {
        name: table_counts
        for name, *table_counts in jobs.vault_build(
            spark, input_dir, settings
        ).collect()
    }
    assert (counts["s_users"], counts["s_logins"]) == ([2, 1], [1, 0])
    assert to_multiset(
        read_warehouse_table(spark, settings, "audit/vault_findings").drop("load_dttm")
    ) == to_multiset(
        [("s_users", "country_too_long", 1), ("s_logins", "account_type_too_long", 1)]
    )
    assert "country_too_long in 1 rows" in caplog.text


def test_conflicting_raw_rows_leave_vault_unchanged(spark, accounts_dir, settings):
    jobs.vault_build(spark, accounts_dir, settings)
    append_input_file(accounts_dir, USERS, [("cat", day(9), None)])
    append_input_file(
        accounts_dir, OPERATIONS, [("a1", "deposit", day(3), Decimal(501))]
    )
    with pytest.raises(ConstraintViolation, match="tb_operations"):
        jobs.vault_build(spark, accounts_dir, settings)
    assert to_multiset(
        read_warehouse_table(spark, settings, "vault/h_users").select("uid")
    ) == to_multiset([("ann",), ("bob",)])


@pytest.mark.parametrize(
    ("report", "parameters", "expected"),
    [
        (reports.funnel_transition, {}, [("Avalon", 3.5, 2.5, 1)]),
        (reports.funnel_transition, {"lookback_days": 36}, []),
        (
            reports.funnel_transition,
            {"run_time": "2021-04-01 23:00"},
            [("Avalon", 3.5, 2.5, 1)],
        ),
        (reports.avg_deposit_by_country, {}, [("Avalon", 1, 0)]),
        (
            reports.avg_deposit_by_country,
            {"deposit_threshold": 950},
            [("Avalon", 1, 1)],
        ),
    ],
)
def test_report_parameters(spark, accounts_dir, report, parameters, expected):
    assert to_multiset(
        report(spark, accounts_dir, Settings.parse(parameters))
    ) == to_multiset(expected)


def test_reports_return_sorted_results_from_persisted_vault(
    spark, awkward_dir, empty_dir, settings
):
    reports.warehouse_run(spark, awkward_dir, settings)
    sort_keys = {
        reports.funnel_transition: lambda row: -row.user_count,
        reports.avg_deposit_by_country: lambda row: -row.user_count,
        reports.first_three_deposits: lambda row: (row.user_hash_key, row.dep_number),
    }
    for report, sort_key in sort_keys.items():
        assert_matches_job_sql(
            read_warehouse_table(spark, settings, f"mart/{report.__name__}"),
            report,
            awkward_dir,
        )
        report_df = report(spark, empty_dir, settings)
        assert_matches_job_sql(report_df, report, awkward_dir)
        rows = report_df.collect()
        assert rows == sorted(rows, key=sort_key)


def test_build_falls_back_to_raw_loads_for_landing_only_inputs(
    spark, input_dir, settings
):
    tables = awkward.tables(seed=2)
    for spec in (USERS, LOGINS, *LANDING):
        append_input_file(input_dir, spec, tables[spec.name])
    operations_df = raw.raw_operations_load(spark, input_dir, settings)
    orders_df = raw.raw_orders_load(spark, input_dir, settings)
    jobs.vault_build(spark, input_dir, settings)
    for name, raw_df in {
        "vault/s_operations": operations_df,
        "vault/s_orders": orders_df,
    }.items():
        expected = [
            (expected_hash_key(login), *attributes)
            for login, *attributes in raw_df.collect()
        ]
        satellite_df = read_warehouse_table(spark, settings, name).select(
            "login_hash_key", *raw_df.columns[1:]
        )
        assert expected and to_multiset(satellite_df) == to_multiset(expected)


def test_new_tables_are_built_from_definitions_alone(spark, accounts_dir, settings):
    link = model.define_link(
        "l_owner", LOGINS, separator="|", user_uid=model.USER, login=model.LOGIN
    )
    satellite = model.define_satellite("s_countries", model.USER, USERS, ("country",))
    build.rebuild(Run(spark, accounts_dir, settings), link, satellite)
    link_keys_df = read_warehouse_table(spark, settings, "vault/l_owner").select(
        "l_hash_key"
    )
    assert to_multiset(link_keys_df) == to_multiset(
        [(expected_hash_key("ann|a1"),), (expected_hash_key("ann|a2"),)]
    )
    user_countries_df = read_warehouse_table(
        spark, settings, "vault/s_countries"
    ).select("user_hash_key", "country")
    assert to_multiset(user_countries_df) == to_multiset(
        [(expected_hash_key("ann"), "Avalon"), (expected_hash_key("bob"), "Avalon")]
    )


def test_incremental_load_counts_on_write_and_deduplicates_once(
    spark, awkward_dir, settings, as_if_medium
):
    jobs.vault_build(spark, awkward_dir, settings)
    with watching_reads() as reads, watching_writes() as writes:
        counts_df = jobs.vault_delivery_load(spark, awkward_dir, settings)
    assert_matches_job_sql(counts_df, jobs.vault_delivery_load, awkward_dir)
    # Apart from the writes, only the three lookups read data: each takes a sample to detect hot keys.
    assert ["Sample" in get_physical_plan(df) for df in reads] == [True] * 3
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        for name in ("h_users", "h_logins", "l_user_login", "s_orders"):
            (appended_df,) = writes[name]
            assert get_physical_plan(appended_df.select("*")).count("Location: ") == 2


def test_load_counts_match_tables_for_empty_edge_case_and_repeated_batches(
    spark, accounts_dir, settings, as_if_medium
):
    def load_and_check_counts(day_of_month):
        run_settings = replace(settings, run_time=day(day_of_month))
        load_summary = jobs.vault_delivery_load(
            spark, accounts_dir, run_settings
        ).collect()
        for row in load_summary:
            assert (
                row.row_count
                == read_warehouse_table(
                    spark, run_settings, f"vault/{row.table_name}"
                ).count()
            )
        return {name: counts for name, *counts, _ in load_summary if any(counts)}

    assert load_and_check_counts(20) == {}
    users = [
        ("ann", day(1), None, None),
        ("", None, "", day(9)),
        (None, None, None, None),
    ]
    operations = [
        ("a1", "deposit", day(3), None, day(9)),
        ("a1", None, day(3), None, None),
    ]
    append_input_file(accounts_dir, LANDING_USERS, users * 2)
    append_input_file(accounts_dir, LANDING_OPERATIONS, operations * 2)
    append_input_file(
        accounts_dir, LANDING_ORDERS, [("a2", day(9), None), (None, day(9), None)] * 2
    )
    assert load_and_check_counts(21) == {
        "h_users": [1, 0, 2],
        "s_users": [0, 1, 4],
        "s_operations": [0, 1, 2],
        "s_orders": [1, 0, 2],
    }
    append_input_file(accounts_dir, LANDING_USERS, [("bob", day(2), None, day(10))])
    assert load_and_check_counts(22) == {
        "h_users": [0, 0, 2],
        "s_users": [1, 0, 4],
        "s_operations": [0, 0, 2],
        "s_orders": [0, 0, 2],
    }
