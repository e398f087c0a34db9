"""Streaming updates for the login vault, first deposits and the conversion funnel."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_deposit
from tallyhouse.operators.constraints import accepted, rejected, with_reject_reason
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.materialize import cached
from tallyhouse.operators.narrowing import KeyBloomFilter
from tallyhouse.operators.ranking import top_n_per_group, max_row_aggregates
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.plans.reports import deposits, funnel
from tallyhouse.plans.vault.model import H_LOGINS, L_USER_LOGIN, S_LOGINS, VaultTable
from tallyhouse.run import Run
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import (
    LANDING_LOGINS,
    LOGIN_LENGTH,
    LOGINS,
    OPERATIONS,
    USERS,
)
from tallyhouse.sources.spec import COUNT, DATE, TEXT, TIME, TableSpec
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import BatchHandler
from tallyhouse.streaming.sinks import append_once, has_batch, merge_batch_idempotently

HUB = replace(H_LOGINS.spec, layer="live")
LINK = replace(L_USER_LOGIN.spec, layer="live")
SATELLITE = replace(S_LOGINS.spec, layer="live")
FIRST_DEPOSITS = TableSpec(
    "live",
    "first_deposits",
    {
        "uid": TEXT,
        "dep_number": "int",
        **OPERATIONS.types_of("login", "operation_date", "amount"),
    },
    key=("uid", "dep_number"),
    required=("uid", "dep_number"),
    bucket_by=("uid",),
)
MILESTONES = TableSpec(
    "live",
    "login_milestones",
    {"login": TEXT, "first_deposit": TIME, "first_order": TIME},
    key=("login",),
    required=("login",),
)
_METRIC_COLUMNS = {
    "users": COUNT,
    "logins": COUNT,
    "days_to_deposit": COUNT,
    "days_to_order": COUNT,
}
FUNDED_USERS = TableSpec(
    "live",
    "funded_users",
    {**USERS.columns, **_METRIC_COLUMNS},
    key=("uid",),
    required=("uid",),
)
COHORTS = TableSpec(
    "live",
    "funded_cohorts",
    {"country": TEXT, "registration_date": DATE, **_METRIC_COLUMNS},
    key=("country", "registration_date"),
)
FUNNEL = TableSpec(
    "live",
    "funnel_transition",
    {
        "country": TEXT,
        "reg_oper_date": "double",
        "oper_reg_date": "double",
        "user_count": COUNT,
    },
)


def make_login_handler(run: Run) -> BatchHandler:
    """Build a handler that merges login extracts into hub, link and satellite with their load times.

    The hub is written first, so the link and satellite never reference a missing login. Each table
    tracks its committed batches, so a failure between writes is recovered when the batch is replayed.
    """
    hub, link, satellite = (
        run.table(spec, LANDING_LOGINS) for spec in (HUB, LINK, SATELLITE)
    )
    quarantine = run.quarantine(LANDING_LOGINS, HUB, "stream")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rules = {**LANDING_LOGINS.faults(), **H_LOGINS.faults()}
        validated_df = with_reject_reason(
            batch_df, rules | {"null_load_dttm": F.isnull("load_dttm")}
        )
        accepted_df = accepted(validated_df)
        min_load_dttm = F.min("load_dttm")

        def merge_into_vault(
            table: Table, model: VaultTable, df: DataFrame, **aggregations: Column
        ) -> None:
            vault_df = model.shape(df, LANDING_LOGINS.name, F.col("load_dttm"))
            merge_batch_idempotently(
                table, vault_df, batch_id, load_dttm=min_load_dttm, **aggregations
            )

        run_concurrently(
            run.spark,
            partial(merge_into_vault, hub, H_LOGINS, accepted_df),
            partial(append_once, quarantine, rejected(validated_df), batch_id),
        )
        users = KeyBloomFilter(accepted_df.select("user_uid"))(
            run.read(USERS).selectExpr("uid AS user_uid")
        )
        user_logins = accepted_df.groupBy("user_uid", "login").agg(
            min_load_dttm.alias("load_dttm")
        )
        matched_logins = salted_join(
            user_logins,
            users,
            HotKeys.of(accepted_df, "user_uid"),
            "semi",
            spread_by=["login"],
        )
        latest_type_aggs = max_row_aggregates("update_dttm", "account_type")
        run_concurrently(
            run.spark,
            partial(merge_into_vault, link, L_USER_LOGIN, matched_logins),
            partial(
                merge_into_vault, satellite, S_LOGINS, accepted_df, **latest_type_aggs
            ),
        )

    return process_batch


def build_login_overview(
    hub: DataFrame, link: DataFrame, satellite: DataFrame
) -> DataFrame:
    """Return one row per vault login, with its account type and number of linked users."""
    join_key = "login_hash_key"
    user_counts = link.groupBy(join_key).agg(F.count("*").alias("linked_users"))
    return (
        hub.select(join_key, "login")
        .join(satellite, join_key)
        .join(user_counts, join_key, "left")
        .fillna({"linked_users": 0})
        .select(
            join_key,
            "login",
            "account_type",
            "linked_users",
            "load_dttm",
            "update_dttm",
        )
    )


def make_first_deposits_handler(run: Run, max_deposits: int = 3) -> BatchHandler:
    """Build a handler that maintains each user's first ``max_deposits`` deposits.

    A deposit that drops out of the ranking can never re-enter it, so no others are stored.
    """
    table = run.table(FIRST_DEPOSITS, USERS)

    def deduplicate_deposits(df: DataFrame, *extra_keys: str) -> DataFrame:
        grouped = df.groupBy(*extra_keys, "login", "operation_date")
        return grouped.agg(F.min("amount").alias("amount"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            return
        batch_deposits = batch_df.filter(is_deposit() & F.isnotnull("operation_date"))
        logins = KeyBloomFilter(batch_deposits.select("login"))(run.read(LOGINS))
        user_logins = logins.withColumnRenamed("user_uid", "uid")
        users = KeyBloomFilter(user_logins.select("uid"))(run.read(USERS))
        earliest_deposits = deposits.get_first_deposits_per_user(
            deduplicate_deposits(batch_deposits),
            user_logins,
            "uid",
            "login",
            max_deposits,
        )
        new_deposits = earliest_deposits.join(users, "uid", "semi")
        if not table.exists:
            table.replace(new_deposits, batch_id)
            return
        with cached(new_deposits):
            existing_deposits = table.rows_of(new_deposits.select("uid"))
            # Each user has few rows here, so one shuffle by user serves deduplication and ranking.
            candidates = deduplicate_deposits(
                new_deposits.unionByName(existing_deposits).repartition("uid"), "uid"
            )
            order_by = ["operation_date", "login"]
            table.upsert(
                top_n_per_group(
                    candidates, ["uid"], order_by, max_deposits, "dep_number"
                ),
                batch_id,
            )

    return process_batch


def build_funnel_events(operations: DataFrame, orders: DataFrame) -> DataFrame:
    """Union deposits and orders as candidates for a login's ``first_deposit`` and ``first_order``."""
    deposit_events = operations.filter(is_deposit()).selectExpr(
        "login", "operation_date AS first_deposit"
    )
    order_events = orders.selectExpr("login", "order_close_date AS first_order")
    return union_all([deposit_events, order_events]).filter(
        F.length("login") <= LOGIN_LENGTH
    )


def make_funnel_handler(run: Run) -> BatchHandler:
    """Build a handler that maintains login milestones, funded-user metrics and country aggregates.

    Milestones are minimums, so duplicates and arrival order do not affect them. Metrics are fully
    recomputed for the users who own a batch's logins, and the deltas from the stored values are
    applied exactly once to the totals per country and registration date, which feed the report.
    """
    milestones = run.table(MILESTONES, LOGINS)
    funded_users = run.table(FUNDED_USERS, USERS)
    cohorts = run.table(COHORTS)
    report = run.table(FUNNEL)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        milestone_aggs = {
            name: F.min(name) for name in ("first_deposit", "first_order")
        }
        merge_batch_idempotently(milestones, events, batch_id, **milestone_aggs)
        logins = funnel.real_logins(run.read(LOGINS))
        users = run.read(USERS)
        affected_logins = None
        if funded_users.exists:
            user_filter = KeyBloomFilter(
                KeyBloomFilter(events.select("login"))(logins).select("uid")
            )
            logins = user_filter(logins)
            users = user_filter(users)
            affected_logins = logins.select("login")
        funded_logins = milestones.read(at_least=affected_logins).filter(
            F.isnotnull("first_deposit")
        )
        with cached(
            funnel.funded_users(funded_logins.join(logins, "login"), users, "uid")
        ) as updated_metrics:
            negated_metrics = {name: -F.col(name) for name in _METRIC_COLUMNS}
            retractions = funded_users.rows_of(
                updated_metrics.select("uid")
            ).withColumns(negated_metrics)
            deltas = COHORTS.conform(union_all([updated_metrics, retractions]))
            merge_batch_idempotently(
                cohorts,
                deltas,
                batch_id,
                **{name: F.sum(name) for name in _METRIC_COLUMNS}
            )
            funded_users.upsert(updated_metrics, batch_id)
        lookback_start = funnel.lookback_start(run.settings)
        report.replace(
            funnel.compute_transition_times(
                cohorts.read().filter("users > 0"), lookback_start
            ),
            batch_id,
        )

    return process_batch
