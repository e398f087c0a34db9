"""Reporting jobs. All reports treat a null country as a separate group.

The funnel, average deposit and first deposits reports query the vault. They use the persisted vault
if the warehouse has one, and otherwise derive it from the raw tables at read time.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.reports import accounts, deposits, flows, funnel
from tallyhouse.plans.vault import build, model
from tallyhouse.run import Run
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.inputs import LANDING_USERS, LOGINS, OPERATIONS, ORDERS, USERS
from tallyhouse.sources.spec import TableSpec


def warehouse_run(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the vault, write its three reports and return their row and user counts.

    Every table is fully overwritten, so an interrupted run can be recovered by rerunning it.
    """
    run = Run(spark, input_dir, settings)
    build.rebuild(run, *model.TABLES)
    vault = build.get_vault_reader(run)

    def publish_report(name: str, report: DataFrame, user_count: Column) -> DataFrame:
        stored = (
            run.table(TableSpec("mart", name, dict(report.dtypes))).replace(report).rows
        )
        return stored.select(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.coalesce(user_count, F.lit(0)).alias("user_count"),
        )

    transition_times = funnel.compute_vault_transition_times(
        vault, funnel.lookback_start(settings)
    )
    depositor_counts = deposits.count_large_depositors_by_country(
        vault, settings.deposit_threshold
    )
    first_deposits = deposits.get_vault_first_deposits(vault)
    control_totals = run_concurrently(
        spark,
        partial(
            publish_report, "funnel_transition", transition_times, F.sum("user_count")
        ),
        partial(
            publish_report,
            "avg_deposit_by_country",
            depositor_counts,
            F.sum("user_count"),
        ),
        partial(
            publish_report,
            "first_three_deposits",
            first_deposits,
            F.count_if(F.col("dep_number") == 1),
        ),
    )
    return union_all(control_totals)


def funnel_transition(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report mean days per country from registration to first deposit, then to first order.

    Covers the funded real accounts of users who registered within ``lookback_days``. The two means,
    ``reg_oper_date`` and ``oper_reg_date``, are over accounts; ``user_count`` counts their owners.
    """
    vault = build.get_vault_reader(Run(spark, input_dir, settings), shows_keys=False)
    return _sort_by_user_count(
        funnel.compute_vault_transition_times(vault, funnel.lookback_start(settings))
    )


def avg_deposit_by_country(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each country's depositors and those averaging at least ``deposit_threshold``.

    The second count is named ``user_dep_more_1000_count`` regardless of the threshold.
    """
    vault = build.get_vault_reader(Run(spark, input_dir, settings), shows_keys=False)
    return _sort_by_user_count(
        deposits.count_large_depositors_by_country(vault, settings.deposit_threshold)
    )


def first_three_deposits(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's first three deposits across all of their logins.

    Timestamp ties are broken by login hash key.
    """
    vault = build.get_vault_reader(Run(spark, input_dir, settings))
    return deposits.get_vault_first_deposits(vault).orderBy(
        "user_hash_key", "dep_number"
    )


def funnel_stage_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the users who reach each funnel stage, by registration week and country.

    Unlike ``funnel_transition``, this includes users who drop off.
    """
    run = Run(spark, input_dir, settings)
    return funnel.count_funnel_stages(
        *map(run.read, (USERS, LOGINS, OPERATIONS, ORDERS))
    )


def cohort_retention(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many users in each weekly first-deposit cohort close orders each week."""
    run = Run(spark, input_dir, settings)
    return funnel.compute_cohort_retention(*map(run.read, (LOGINS, OPERATIONS, ORDERS)))


def repeat_deposit_gaps(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the mean amount and gap in hours of first, second and third deposits per country."""
    run = Run(spark, input_dir, settings)
    return deposits.compute_deposit_gaps_by_country(
        *map(run.read, (USERS, LOGINS, OPERATIONS))
    )


def top_depositors_by_country(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each country's top ten depositors with their share of its total deposits."""
    run = Run(spark, input_dir, settings)
    return deposits.rank_top_depositors(*map(run.read, (USERS, LOGINS, OPERATIONS)))


def user_summary_mart(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the analysts' mart with one row of login, operation and order metrics per user."""
    run = Run(spark, input_dir, settings)
    summaries = accounts.build_user_summaries(
        *map(run.read, (USERS, LOGINS, OPERATIONS, ORDERS))
    )
    return run.table(accounts.USER_SUMMARY).replace(summaries).rows


def user_login_lists(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count logins per user and account type, and list the first five in sort order."""
    return accounts.collect_logins_by_owner(
        Run(spark, input_dir, settings).read(LOGINS)
    )


def login_overdrafts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the withdrawals that leave an account with a negative running balance."""
    return accounts.find_overdrafts(Run(spark, input_dir, settings).read(OPERATIONS))


def order_last_deposit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each closed order with its account's latest prior deposit and cumulative deposits."""
    run = Run(spark, input_dir, settings)
    return accounts.enrich_orders_with_deposits(run.read(ORDERS), run.read(OPERATIONS))


def user_daily_balance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each user's daily net flow and running balance from the operational store."""
    return flows.compute_daily_balances(Run(spark, input_dir, settings).read_store())


def country_daily_flows(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report gap-filled daily flows per country for the ``series_days`` before the run date."""
    run = Run(spark, input_dir, settings)
    run_date = settings.run_time.date()
    start_date = run_date - timedelta(settings.series_days)
    end_date = run_date - timedelta(1)
    return flows.compute_daily_flows_by_country(
        run.read_store(), run.read(USERS), start_date, end_date
    )


def ledger_by_country_as_of(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly ledger totals by each user's country as of the operation time.

    Past months are therefore not restated when a user changes country.
    """
    run = Run(spark, input_dir, settings)
    users = run.read(USERS)
    extracts = run.read(LANDING_USERS)
    return flows.compute_monthly_flows_by_country_as_of(
        run.read_store(), users, extracts
    )


def _sort_by_user_count(report: DataFrame) -> DataFrame:
    return report.orderBy(F.desc("user_count"), "country")
