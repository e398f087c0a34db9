"""Jobs that build and incrementally load the vault.

A hash key is the MD5 of a business key, formatted as a UUID string. Strings are never trimmed or
normalized, and invalid rows are quarantined with a reject reason. Incremental jobs first build any
missing tables they depend on, with a run time one day earlier.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import literal_df
from tallyhouse.plans.vault import build, history, merge, model
from tallyhouse.run import Run
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, NEXT_DAY, Settings
from tallyhouse.sources.inputs import LANDING_LOGINS, LANDING_USERS, LOGINS, USERS


def vault_build(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild all seven vault tables and return the loaded and rejected row counts for each.

    For exact duplicates, one row is loaded and the rest are rejected. Rows whose country or account
    type is too long are loaded, but counted in a warning and in the ``audit.vault_findings`` table.
    """
    counts = [
        (draft.table.spec.name, draft.loaded.row_count, draft.set_aside.row_count)
        for draft in build.rebuild(Run(spark, input_dir, settings), *model.TABLES)
    ]
    return literal_df(
        spark, counts, "table_name string, row_count bigint, rejected_count bigint"
    )


def hub_users(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the user hub: one hash key per user, with load time and source."""
    return _rebuild_table(Run(spark, input_dir, settings), model.H_USERS)


def hub_logins(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the login hub, quarantining logins that exceed the length limit."""
    return _rebuild_table(Run(spark, input_dir, settings), model.H_LOGINS)


def link_user_login(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the user-login link for logins owned by known users."""
    return _rebuild_table(Run(spark, input_dir, settings), model.L_USER_LOGIN)


def sat_users(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the user satellite, which stores registration date (required) and country."""
    return _rebuild_table(Run(spark, input_dir, settings), model.S_USERS)


def sat_logins(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the login satellite, which stores account type."""
    return _rebuild_table(Run(spark, input_dir, settings), model.S_LOGINS)


def sat_operations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the operations satellite for known logins."""
    return _rebuild_table(Run(spark, input_dir, settings), model.S_OPERATIONS)


def sat_orders(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the closed orders satellite for known logins."""
    return _rebuild_table(Run(spark, input_dir, settings), model.S_ORDERS)


def sat_users_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild each user's country history: one row per version, with its validity interval."""
    run = Run(spark, input_dir, settings)
    history_df = history.build_country_history(run.read(USERS), run.read(LANDING_USERS))
    return run.table(history.S_USERS_HISTORY).replace(history_df).rows


def sat_owners_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild each login's owner history: one row per version, with its validity interval.

    The link retains every user-login pair ever loaded. This satellite records when each was valid.
    """
    run = Run(spark, input_dir, settings)
    history_df = history.build_owner_history(run.read(LOGINS), run.read(LANDING_LOGINS))
    return run.table(history.S_OWNERS_HISTORY).replace(history_df).rows


def vault_hubs_append(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY
) -> DataFrame:
    """Append new users and logins to the stored hubs and return the union of both hubs."""
    run = Run(spark, input_dir, settings)
    merge.ensure_built(run, model.H_USERS, model.H_LOGINS)
    _append_hubs(run)
    users_df, logins_df = (
        run.table(hub.spec)
        .read()
        .selectExpr(
            f"'{hub.spec.name}' AS hub",
            f"{entity.business_key} AS business_key",
            f"{entity.hash_key} AS hash_key",
            "load_dttm",
            "source",
        )
        for entity, hub in model.HUBS.items()
    )
    return users_df.union(logins_df)


def vault_link_append(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY
) -> DataFrame:
    """Append new user-login pairs to the stored link, keeping the existing pairs.

    The hubs are loaded first to preserve referential integrity.
    """
    run = Run(spark, input_dir, settings)
    merge.ensure_built(run, model.H_USERS, model.H_LOGINS, model.L_USER_LOGIN)
    _append_hubs(run)
    merge.append_keys(run, model.L_USER_LOGIN, LANDING_LOGINS, "user_uid")
    return run.table(model.L_USER_LOGIN.spec).read()


def sat_users_upsert(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY
) -> DataFrame:
    """Upsert user extracts into the stored satellite. Only changed rows get a new update time."""
    run = Run(spark, input_dir, settings)
    merge.ensure_built(run, model.S_USERS)
    merge.merge_users(run)
    return run.table(model.S_USERS.spec).read().drop("source")


def sat_operations_merge(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY
) -> DataFrame:
    """Merge incoming and restated operations for known logins into the stored satellite."""
    run = Run(spark, input_dir, settings)
    merge.ensure_built(run, model.H_LOGINS, model.S_OPERATIONS)
    merge.merge_operations(run)
    return run.table(model.S_OPERATIONS.spec).read().drop("source")


def vault_delivery_load(
    spark: SparkSession, input_dir: str, settings: Settings = NEXT_DAY
) -> DataFrame:
    """Load a full landing batch into all seven vault tables and return the row counts for each.

    Satellites reject incoming rows whose country or account type is too long. The load is
    idempotent.
    """
    run = Run(spark, input_dir, settings)
    merge.ensure_built(run, *model.TABLES)
    return merge.merge_landing_tables(run)


def _rebuild_table(run: Run, table: model.VaultTable) -> DataFrame:
    (draft,) = build.rebuild(run, table)
    return draft.loaded.rows


def _append_hubs(run: Run) -> None:
    run_concurrently(
        run.spark,
        lambda: merge.append_keys(run, model.H_USERS, LANDING_USERS),
        lambda: merge.append_keys(run, model.H_LOGINS, LANDING_LOGINS),
    )
