"""Data quality jobs. They only report issues and never modify or reject rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.quality import account_rules, checks
from tallyhouse.plans.vault.model import H_LOGINS
from tallyhouse.run import Run
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.inputs import LANDING, LOGINS, OPERATIONS, ORDERS, STORE, USERS


def dq_duplicate_keys(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each landing table for duplicates on its target table's key, and store those keys."""
    ctx = Run(spark, input_dir, settings)
    tables = {spec: ctx.read(spec) for spec in LANDING}
    duplicates = union_all(
        checks.repeated_keys(df, spec) for spec, df in tables.items()
    )
    return checks.summarize_keys(
        tables, ctx.table(checks.DUPLICATE_KEYS).replace(duplicates).rows
    )


def dq_not_null(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nulls in every landing column, and flag those in required columns."""
    ctx = Run(spark, input_dir, settings)
    return union_all(checks.count_nulls(ctx.read(spec), spec) for spec in LANDING)


def dq_max_length(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check string columns against the length limits of their target tables."""
    ctx = Run(spark, input_dir, settings)
    table_limits = {spec: spec.max_length for spec in LANDING if spec.max_length}
    table_limits[LOGINS] = H_LOGINS.spec.max_length
    return union_all(
        checks.lengths(ctx.read(spec), spec, limits)
        for spec, limits in table_limits.items()
    )


def dq_orphans(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows that reference unknown users or logins and would be dropped from reports."""
    ctx = Run(spark, input_dir, settings)
    users = ctx.read(USERS).select("uid")
    logins = ctx.read(LOGINS).select("login")
    return union_all(
        [
            checks.count_orphan_rows(ctx.read(LOGINS), LOGINS, "user_uid", users),
            checks.count_orphan_rows(ctx.read(OPERATIONS), OPERATIONS, "login", logins),
            checks.count_orphan_rows(ctx.read(ORDERS), ORDERS, "login", logins),
            checks.count_orphan_rows(ctx.read_store(), STORE, "user_id", users),
        ]
    )


def dq_account_rules(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the logins whose stored operations or orders violate the raw layer's rules."""
    ctx = Run(spark, input_dir, settings)
    return account_rules.violations(*map(ctx.read, (USERS, LOGINS, OPERATIONS, ORDERS)))
