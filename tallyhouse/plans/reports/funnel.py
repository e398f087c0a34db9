"""Conversion funnel from registration to first deposit to trading.

Operations and orders are aggregated per login before joining to logins, and logins per user before
joining to users. Join keys are therefore unique, which avoids skew from high-volume accounts.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal, period_start
from tallyhouse.plans.raw.cleaning import first_deposits
from tallyhouse.plans.vault.build import VaultReader
from tallyhouse.plans.vault.model import (
    L_USER_LOGIN,
    S_LOGINS,
    S_OPERATIONS,
    S_ORDERS,
    S_USERS,
)
from tallyhouse.settings import Settings
from tallyhouse.sources.inputs import REAL


def lookback_start(settings: Settings) -> datetime:
    """Return midnight on the first day of the funnel's registration lookback window."""
    return datetime.combine(
        settings.run_time.date() - timedelta(settings.lookback_days), time()
    )


def real_logins(logins: DataFrame) -> DataFrame:
    """Return ``(login, uid)`` for real-money accounts that have an owner."""
    real_accounts = logins.filter(
        (F.col("account_type") == REAL) & F.col("user_uid").isNotNull()
    )
    return real_accounts.select("login", F.col("user_uid").alias("uid"))


def compute_vault_transition_times(
    vault: VaultReader, registered_since: datetime
) -> DataFrame:
    """Apply ``compute_transition_times`` to the real-money accounts in the vault."""
    user_key = "user_hash_key"
    login_key = "login_hash_key"
    first_order = F.min("order_close_date").alias("first_order")
    accounts = (
        first_deposits(vault(S_OPERATIONS), login_key)
        .join(vault(S_LOGINS).filter(F.col("account_type") == REAL), login_key, "semi")
        .join(vault(S_ORDERS).groupBy(login_key).agg(first_order), login_key, "left")
        .join(vault(L_USER_LOGIN), login_key)
    )
    return compute_transition_times(
        funded_users(accounts, vault(S_USERS), user_key), registered_since
    )


def funded_users(accounts: DataFrame, users: DataFrame, user_key: str) -> DataFrame:
    """Return funded users with their funded login count and total days to deposit and to order.

    ``accounts`` has one row per funded login, with its ``user_key``, ``first_deposit`` and
    ``first_order``. Durations are in calendar days; a login with no orders adds 0 days to order.
    """
    per_user = accounts.groupBy(user_key).agg(
        F.count("*").alias("logins"),
        F.sum(F.unix_date(F.to_date("first_deposit"))).alias("deposit_days"),
        F.sum(F.zeroifnull(F.datediff("first_order", "first_deposit"))).alias(
            "days_to_order"
        ),
    )
    registration_days = F.col("logins") * F.unix_date(F.to_date("registration_date"))
    days_to_deposit = F.col("deposit_days") - registration_days
    metrics = {"users": F.lit(1), "days_to_deposit": days_to_deposit}
    return users.join(per_user, user_key).withColumns(metrics)


def compute_transition_times(
    user_metrics: DataFrame, registered_since: datetime
) -> DataFrame:
    """Compute mean days per country from registration to first deposit, then to first order.

    Both means are over funded logins. ``user_metrics`` is the output of ``funded_users``,
    optionally pre-aggregated by day.
    """
    return (
        user_metrics.filter(
            F.col("registration_date") >= timestamp_literal(registered_since)
        )
        .groupBy("country")
        .agg(
            (F.sum("days_to_deposit") / F.sum("logins")).alias("reg_oper_date"),
            (F.sum("days_to_order") / F.sum("logins")).alias("oper_reg_date"),
            F.sum("users").alias("user_count"),
        )
    )


def count_funnel_stages(
    users: DataFrame, logins: DataFrame, operations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count users who opened, funded and traded a real account by registration week and country."""
    last_orders = orders.groupBy("login").agg(
        F.max("order_close_date").alias("last_order")
    )
    stage_flags = (
        real_logins(logins)
        .join(first_deposits(operations), "login", "left")
        .join(last_orders, "login", "left")
        .groupBy("uid")
        .agg(
            F.bool_or(F.col("first_deposit").isNotNull()).alias("deposited"),
            F.bool_or(F.col("last_order") > F.col("first_deposit")).alias("traded"),
        )
    )
    return (
        users.filter(F.col("registration_date").isNotNull())
        .join(stage_flags, "uid", "left")
        .groupBy(
            period_start("WEEK", "registration_date").alias("registration_week"),
            "country",
        )
        .agg(
            F.count("*").alias("registered"),
            F.count("deposited").alias("with_real_login"),
            F.count_if("deposited").alias("deposited"),
            F.count_if("traded").alias("traded"),
        )
    )


def get_first_real_deposits(logins: DataFrame, operations: DataFrame) -> DataFrame:
    """Return ``(uid, first_deposit)`` across each user's real-money accounts."""
    funded_logins = real_logins(logins).join(first_deposits(operations), "login")
    return funded_logins.groupBy("uid").agg(
        F.min("first_deposit").alias("first_deposit")
    )


def compute_cohort_retention(
    logins: DataFrame, operations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count users who closed an order, by first-deposit week and weeks elapsed since then."""
    cohorts = get_first_real_deposits(logins, operations).select(
        "uid", period_start("WEEK", "first_deposit").alias("cohort_week")
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    active_weeks = (
        orders.select("login", period_start("WEEK", "order_close_date").alias("week"))
        .distinct()
        .join(real_logins(logins), "login")
        .select("uid", "week")
        .distinct()
    )
    week_number = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.join(cohorts, "uid")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", week_number.alias("week_number"))
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
    )
