"""Incrementally merge landing tables into the Data Vault. Only new or changed rows are written."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import Rules
from tallyhouse.operators.compare import UPDATE, change_action, join_for_comparison
from tallyhouse.operators.constraints import REJECT_REASON_COLUMN
from tallyhouse.operators.frames import literal_df
from tallyhouse.operators.materialize import WriteResult, materialize
from tallyhouse.operators.narrowing import estimate_distinct_keys
from tallyhouse.operators.ranking import max_row_per_group
from tallyhouse.plans.vault.build import rebuild, validate_business_keys
from tallyhouse.plans.vault.model import (
    H_LOGINS,
    H_USERS,
    HUBS,
    L_USER_LOGIN,
    S_LOGINS,
    S_OPERATIONS,
    S_ORDERS,
    S_USERS,
    VaultTable,
)
from tallyhouse.run import Run
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import (
    LANDING_LOGINS,
    LANDING_OPERATIONS,
    LANDING_ORDERS,
    LANDING_USERS,
)
from tallyhouse.sources.quarantine import load_accepted
from tallyhouse.sources.spec import TableSpec

_LOAD_COUNTS_SCHEMA = (
    "table_name string, inserted long, updated long, rejected long, row_count long"
)


def ensure_built(run: Run, *tables: VaultTable) -> None:
    """Build any missing tables as of the previous daily run."""
    missing_tables = [table for table in tables if not run.has_stored(table.spec)]
    previous_day_settings = run.shared_settings.earlier(timedelta(days=1))
    rebuild(Run(run.spark, run.input_dir, previous_day_settings), *missing_tables)


def merge_landing_tables(run: Run) -> DataFrame:
    """Merge all landing tables into the vault, hubs first, and return load counts per table."""

    def load_and_count(
        table: VaultTable, landing: TableSpec, load_fn: Callable[[Run], WriteResult]
    ) -> tuple:
        initial_count = run.table(table.spec).count()
        result = load_fn(run)
        updated = result.measures.get("updated", 0)
        inserted = result.row_count - updated
        rejected = run.quarantine(landing, table.spec).count()
        return table.spec.name, inserted, updated, rejected, initial_count + inserted

    def append_and_count(
        table: VaultTable, landing: TableSpec, *lookup_columns: str
    ) -> tuple:
        return load_and_count(
            table,
            landing,
            lambda ctx: append_keys(ctx, table, landing, *lookup_columns),
        )

    hub_counts = run_concurrently(
        run.spark,
        partial(append_and_count, H_USERS, LANDING_USERS),
        partial(append_and_count, H_LOGINS, LANDING_LOGINS),
    )
    link_and_satellite_counts = run_concurrently(
        run.spark,
        partial(append_and_count, L_USER_LOGIN, LANDING_LOGINS, "user_uid"),
        partial(load_and_count, S_USERS, LANDING_USERS, merge_users),
        partial(load_and_count, S_LOGINS, LANDING_LOGINS, merge_logins),
        partial(load_and_count, S_OPERATIONS, LANDING_OPERATIONS, merge_operations),
        partial(append_and_count, S_ORDERS, LANDING_ORDERS, "login"),
    )
    return literal_df(
        run.spark, hub_counts + link_and_satellite_counts, _LOAD_COUNTS_SCHEMA
    )


def append_keys(
    run: Run, table: VaultTable, landing: TableSpec, *lookup_columns: str
) -> WriteResult:
    """Append new landing keys to a table without attributes. Existing rows are never updated.

    ``lookup_columns`` names the landing columns whose values must already exist in their hub.
    """

    def append(valid_df: DataFrame, key_count: int) -> WriteResult:
        keys_df = valid_df.select(*_get_landing_key_columns(table, landing)).distinct()
        incoming_df = table.shape(keys_df, landing.name, run.time)
        return run.table(table.spec).append(incoming_df, key_count=key_count)

    return _validate_and_load(
        run, table, landing, table.faults(), lookup_columns, append
    )


def merge_users(run: Run) -> WriteResult:
    """Upsert the latest valid record for each user into the user satellite."""
    upsert = _make_satellite_upserter(
        run, S_USERS, LANDING_USERS, ["load_dttm", *S_USERS.attributes]
    )
    return _validate_and_load(
        run, S_USERS, LANDING_USERS, LANDING_USERS.faults(), (), upsert
    )


def merge_logins(run: Run) -> WriteResult:
    """Upsert the latest valid record for each login into the login satellite."""
    upsert = _make_satellite_upserter(
        run, S_LOGINS, LANDING_LOGINS, ["load_dttm", *S_LOGINS.attributes]
    )
    reject_rules = {**S_LOGINS.faults(), **S_LOGINS.overlong_attributes()}
    return _validate_and_load(run, S_LOGINS, LANDING_LOGINS, reject_rules, (), upsert)


def merge_operations(run: Run) -> WriteResult:
    """Upsert new operations and restated amounts for known logins into the operations satellite."""
    # Prefer the latest load, then the smallest amount. Null amounts rank last.
    precedence = ["load_dttm", (-F.col("amount")).alias("smallness"), "amount"]
    upsert = _make_satellite_upserter(run, S_OPERATIONS, LANDING_OPERATIONS, precedence)
    return _validate_and_load(
        run, S_OPERATIONS, LANDING_OPERATIONS, S_OPERATIONS.faults(), ["login"], upsert
    )


def detect_satellite_changes(
    table: VaultTable, existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return new rows and rows with changed attributes. Updates keep their original load time."""
    key = table.spec.key
    update_columns = [
        name for name in table.spec.columns if name not in (*key, "load_dttm")
    ]
    return (
        join_for_comparison(key, "left", new=incoming_df, old=existing_df)
        .withColumn("action", change_action(table.attributes))
        .filter(F.isnotnull("action"))
        .select(
            *key,
            *[F.col(f"new_{name}").alias(name) for name in update_columns],
            F.coalesce("old_load_dttm", "new_load_dttm").alias("load_dttm"),
            "action",
        )
    )


def _make_satellite_upserter(
    run: Run, table: VaultTable, landing: TableSpec, precedence: Sequence[Column | str]
) -> Callable[[DataFrame, int], WriteResult]:
    """Return a function that upserts the row with the highest ``precedence`` for each key."""

    def upsert(valid_df: DataFrame, key_count: int) -> WriteResult:
        satellite = run.table(table.spec)
        keys_df = table.shape(valid_df, landing.name, run.time).select(*table.spec.key)
        deduplicated_df = max_row_per_group(valid_df, landing.key, precedence)
        incoming_df = table.shape(deduplicated_df, landing.name, run.time)
        existing_df = satellite.read(at_least=keys_df, key_count=key_count)
        changes_df = detect_satellite_changes(table, existing_df, incoming_df)
        updated_count = F.count_if(F.col("action") == UPDATE)
        return satellite.upsert(changes_df, keep=["action"], updated=updated_count)

    return upsert


def _get_landing_key_columns(table: VaultTable, landing: TableSpec) -> list[str]:
    """Return the landing columns from which the table's key is derived."""
    return list(dict.fromkeys([*table.entities, *landing.key]))


def _validate_and_load(
    run: Run,
    table: VaultTable,
    landing: TableSpec,
    reject_rules: Rules,
    lookup_columns: Sequence[str],
    write_fn: Callable[[DataFrame, int], WriteResult],
) -> WriteResult:
    hub_lookups = {
        column: run.table(HUBS[entity].spec).read().select(entity.business_key)
        for column, entity in table.entities.items()
        if column in lookup_columns
    }
    validated_df = validate_business_keys(
        run.read(landing), landing, reject_rules, hub_lookups
    )
    # The validated rows are read more than once. Rescans are cheap, but repeated hub joins are not.
    if hub_lookups:
        validated_df = materialize(validated_df).rows
    accepted_key_hash = F.when(
        F.isnull(REJECT_REASON_COLUMN),
        F.xxhash64(*_get_landing_key_columns(table, landing)),
    )
    quarantine = run.quarantine(landing, table.spec)
    return load_accepted(
        validated_df,
        write_fn,
        quarantine,
        key_count=estimate_distinct_keys(accepted_key_hash),
    )
