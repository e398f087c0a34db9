"""Tests of job output and quarantine contents against hand-computed results. All rows are synthetic."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5
from uuid import UUID

import pytest

from tallyhouse.catalog import jobs
from tallyhouse.settings import DEFAULTS, NEXT_DAY
from tests.support import to_multiset, read_warehouse_table, write_inputs

JOBS = jobs()
NOON = datetime(2021, 1, 15, 12)
SECOND = timedelta(seconds=1)
GOOD_ID = "0123abcd-0000-0000-0000-000000000000"


def entry(row_id, amount=10, time=NOON, user="ann", loaded=NOON, kind="deposit"):
    return row_id, kind, time, user, Decimal(amount), loaded


def md5_uuid(text):
    return str(UUID(md5(text.encode()).hexdigest()))


@pytest.fixture
def result(spark, input_dir):
    return lambda job_name, *settings, **tables: to_multiset(
        JOBS[job_name](spark, write_inputs(input_dir, **tables), *settings)
    )


def test_double_bookings_report_retry_and_previous_ids(result):
    rows = [
        entry("first"),
        entry("same instant"),
        entry("retry", time=NOON + 60 * SECOND),
    ]
    rows += [
        entry("too late", time=NOON + 121 * SECOND),
        entry("other", 11),
        entry("bob", user="bob"),
    ]
    settings = replace(DEFAULTS, retry_window=60 * SECOND)
    assert result("ods_double_bookings", settings, ods_operations=rows) == to_multiset(
        [
            ("same instant", "ann", "deposit", 10, NOON, "first", 0),
            (
                "retry",
                "ann",
                "deposit",
                10,
                NOON + 60 * SECOND,
                "same instant",
                60_000_000,
            ),
        ]
    )


def test_owner_history_tracks_login_reverting_to_previous_owner(result):
    owner_by_day = {1: "ann", 2: "bob", 3: None, 4: "bob", 5: "ann"}
    extracts = [
        ("a1", owner, "real", datetime(2021, 1, day))
        for day, owner in owner_by_day.items()
    ]
    actual = result(
        "sat_owners_history", tb_logins=[("a1", "ann", "real")], landing_logins=extracts
    )
    assert actual == to_multiset(
        [
            (md5_uuid("a1"), 1, md5_uuid("ann"), None, datetime(2021, 1, 2)),
            (
                md5_uuid("a1"),
                2,
                md5_uuid("bob"),
                datetime(2021, 1, 2),
                datetime(2021, 1, 5),
            ),
            (md5_uuid("a1"), 3, md5_uuid("ann"), datetime(2021, 1, 5), None),
        ]
    )


def test_rekeyed_pairs_require_mutual_nearest_match(result):
    source = [
        entry("s1"),
        entry("s2", time=NOON + 100 * SECOND),
        entry("s3", 5),
        entry("s4", 6),
    ]
    target = [entry("t1", time=NOON + 70 * SECOND), entry("t3", 5, NOON + 300 * SECOND)]
    target.append(entry("t4", 6, NOON + 301 * SECOND))
    actual = result(
        "reconcile_rekeyed_pairs",
        tb_operations_source=source,
        tb_operations_target=target,
    )
    assert actual == to_multiset(
        [("s2", "t1", "ann", 10, -30_000_000), ("s3", "t3", "ann", 5, 300_000_000)]
    )


def test_reconciliation_break_stays_open_until_row_is_in_both_ledgers(result):
    source = [
        entry("late", 1, loaded=datetime(2021, 2, 4, 23)),
        entry("never", 20, loaded=None),
    ]
    target = [
        entry("late", 1, loaded=datetime(2021, 2, 6)),
        entry("x", 300, loaded=DEFAULTS.run_time),
    ]
    ledgers = {"tb_operations_source": source, "tb_operations_target": target}
    actual = result(
        "reconcile_open_breaks", replace(DEFAULTS, series_days=4), **ledgers
    )
    expected_by_day = {
        3: (1, 0, 20),
        4: (2, 0, 21),
        5: (2, 0, 21),
        6: (1, 0, 20),
        7: (1, 1, 320),
    }
    assert actual == to_multiset(
        [(date(2021, 2, day), *metrics) for day, metrics in expected_by_day.items()]
    )


def test_rows_between_load_periods_are_missed_until_next_user_refresh(result):
    loads = [("ann", 17), ("ann", 21.5), ("bob", 18.5), ("cat", 18.5), ("cat", 22)]
    rows = [
        entry(
            str(i),
            10**i,
            user=user,
            loaded=datetime(2021, 2, 6) + timedelta(hours=hour),
        )
        for i, (user, hour) in enumerate(loads)
    ]
    assert result("aggregate_schedule_gaps", ods_operations=rows) == to_multiset(
        [("ann", datetime(2021, 2, 6, 18), 1, 10), ("bob", None, 1, 100)]
    )


def test_operations_are_attributed_to_country_as_of_operation_time(
    result, as_if_medium
):
    timestamps = [datetime(2020, 12, 31), NOON - SECOND, NOON, datetime(2021, 2, 20)]
    rows = [entry(str(i), 10**i, timestamp) for i, timestamp in enumerate(timestamps)]
    actual = result(
        "ledger_by_country_as_of",
        ods_operations=[*rows, entry("stranger", 7, user="bob", kind="withdrawal")],
        tb_users=[("ann", None, "Avalon")],
        landing_users=[("ann", None, "Lyonesse", NOON), ("ann", None, "Ys", None)],
    )
    assert actual == to_multiset(
        [
            (date(2020, 12, 1), "Avalon", 1, 1, 0),
            (date(2021, 1, 1), "Avalon", 1, 10, 0),
            (date(2021, 1, 1), "Lyonesse", 1, 100, 0),
            (date(2021, 1, 1), None, 1, 0, 7),
            (date(2021, 2, 1), "Lyonesse", 1, 1000, 0),
        ]
    )


# Deliberately malformed rows for each landing table, mapped to the expected reject reason.
INVALID_ROWS = {
    "landing_users": {
        (None, NOON, "Avalon", NOON): "null_uid",
        ("ann", None, "Avalon", NOON): "null_registration_date",
        ("ann", NOON, "c" * 129, NOON): "country_too_long",
    },
    "landing_operations": {
        ("unlisted", "deposit", NOON, Decimal(1), NOON): "unknown_login",
        ("x" * 37, "deposit", NOON, Decimal(1), NOON): "login_too_long",
        ("a1", None, NOON, Decimal(1), NOON): "null_operation_type",
        ("a1", "deposit", None, Decimal(1), NOON): "null_operation_date",
    },
    "landing_ledger": {
        entry(None): "null_id",
        entry(GOOD_ID + " ", user=None): "bad_id",
        entry(GOOD_ID, user="ann"): "bad_user_id",
    },
}
VALID_ROWS = {
    "landing_users": ("ann", NOON, "c" * 128, NOON),
    "landing_operations": ("a1", "deposit", NOON, None, None),
    "landing_ledger": entry(GOOD_ID.upper(), user=None),
}


@pytest.mark.parametrize(
    ("name", "landing", "quarantine"),
    [
        ("sat_users_upsert", "landing_users", "s_users/{}-20210208T000000"),
        (
            "sat_operations_merge",
            "landing_operations",
            "s_operations/{}-20210208T000000",
        ),
        (
            "ods_merge_corrections",
            "landing_ledger",
            "ods_operations/{}-20210208T000000",
        ),
        ("stream_ledger_ingest", "landing_ledger", "ledger/{}-stream"),
    ],
)
def test_quarantine_contains_every_rejected_row_with_reason(
    spark, result, settings, name, landing, quarantine
):
    settings = replace(settings, run_time=NEXT_DAY.run_time)
    landing_inputs = {
        landing: [*INVALID_ROWS[landing], VALID_ROWS[landing], *INVALID_ROWS[landing]]
    }
    result(name, settings, tb_logins=[("a1", "ann", "real")], **landing_inputs)
    quarantine_df = read_warehouse_table(
        spark, settings, f"quarantine/{quarantine.format(landing)}"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [(*row, reason) for row, reason in INVALID_ROWS[landing].items()] * 2
    )
