"""Jobs that load landing data into the raw layer."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.constraints import validate_primary_key, with_reject_reason
from tallyhouse.operators.materialize import WriteResult
from tallyhouse.operators.narrowing import KeyBloomFilter
from tallyhouse.plans.raw.cleaning import clean_operations, clean_orders
from tallyhouse.run import Run
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.inputs import (
    LANDING_OPERATIONS,
    LANDING_ORDERS,
    LOGINS,
    OPERATIONS,
    ORDERS,
    USERS,
)
from tallyhouse.sources.quarantine import load_accepted
from tallyhouse.sources.spec import TableSpec


def raw_operations_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load post-registration operations for real accounts, starting from the first deposit.

    Overwrites the raw operations table with one row per key. Malformed rows are quarantined.
    """
    run = Run(spark, input_dir, settings)
    logins, users = run.read(LOGINS), run.read(USERS)
    return _load_raw_table(
        run,
        LANDING_OPERATIONS,
        OPERATIONS,
        lambda df: clean_operations(df, logins, users),
    )


def raw_orders_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load deduplicated closed orders, excluding those that precede the first deposit.

    Overwrites the raw orders table. Malformed rows are quarantined.
    """
    run = Run(spark, input_dir, settings)
    login_filter = KeyBloomFilter(run.read(LANDING_ORDERS).select("login"))
    logins = login_filter(run.read(LOGINS))
    operations = login_filter(run.read(OPERATIONS))
    return _load_raw_table(
        run, LANDING_ORDERS, ORDERS, lambda df: clean_orders(df, logins, operations)
    )


def _load_raw_table(
    run: Run,
    landing_spec: TableSpec,
    raw_spec: TableSpec,
    clean: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    table = run.table(raw_spec)

    def clean_and_publish(valid_df: DataFrame) -> WriteResult:
        draft = table.draft(clean(valid_df))
        validate_primary_key(draft.rows, raw_spec.key, raw_spec.full_name)
        return table.publish(draft)

    flagged_df = with_reject_reason(run.read(landing_spec), raw_spec.faults())
    return load_accepted(
        flagged_df, clean_and_publish, run.quarantine(landing_spec, raw_spec)
    ).rows
