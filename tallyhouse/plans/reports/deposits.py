"""Reports on depositors, deposit amounts and deposit timing."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_deposit, total
from tallyhouse.functions.times import SECONDS_PER_HOUR, seconds_between
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.plans.vault.build import VaultReader
from tallyhouse.plans.vault.model import H_USERS, L_USER_LOGIN, S_OPERATIONS, S_USERS


def get_first_deposits_per_user(
    deposits: DataFrame,
    owners: DataFrame,
    user_key: str,
    login_key: str,
    limit: int = 3,
) -> DataFrame:
    """Return each user's first ``limit`` deposits across all logins, numbered in ``dep_number``.

    Only the first ``limit`` deposits of each login can qualify, so the rest are filtered out
    before the join.
    """
    per_login = top_n_per_group(
        deposits, [login_key], ["operation_date"], limit, "dep_number"
    )
    user_deposits = per_login.drop("dep_number").join(
        owners.select(login_key, user_key), login_key
    )
    return top_n_per_group(
        user_deposits, [user_key], ["operation_date", login_key], limit, "dep_number"
    )


def get_vault_first_deposits(vault: VaultReader, limit: int = 3) -> DataFrame:
    """Return the first ``limit`` deposits of each user in the vault."""
    user_key = "user_hash_key"
    login_key = "login_hash_key"
    deposits = vault(S_OPERATIONS).filter(is_deposit())
    return (
        get_first_deposits_per_user(
            deposits, vault(L_USER_LOGIN), user_key, login_key, limit
        )
        .join(vault(H_USERS), user_key, "semi")
        .select(user_key, login_key, "operation_date", "dep_number")
    )


def count_large_depositors_by_country(
    vault: VaultReader, threshold: Decimal
) -> DataFrame:
    """Count each country's depositors and those with an average deposit of at least ``threshold``.

    The second count is null if all of the country's deposit amounts are null.
    """
    per_user = (
        vault(S_OPERATIONS)
        .filter(is_deposit())
        .groupBy("login_hash_key")
        .agg(F.sum("amount").alias("total"), F.count("amount").alias("amounts"))
        .join(vault(L_USER_LOGIN), "login_hash_key")
        .groupBy("user_hash_key")
        .agg(F.sum("total").alias("total"), F.sum("amounts").alias("amounts"))
    )
    # Multiply instead of dividing, since an average could round up to the threshold.
    meets_threshold = F.col("total") >= F.col("amounts") * Decimal(threshold)
    return (
        per_user.join(vault(S_USERS), "user_hash_key")
        .groupBy("country")
        .agg(
            F.count("*").alias("user_count"),
            F.sum(meets_threshold.cast("int")).alias("user_dep_more_1000_count"),
        )
    )


def compute_deposit_gaps_by_country(
    users: DataFrame, logins: DataFrame, operations: DataFrame
) -> DataFrame:
    """Compute the mean amount and time gap of first, second and third deposits per country.

    The gap is measured from the previous deposit, or from registration for the first deposit.
    """
    owners = logins.withColumnRenamed("user_uid", "uid")
    ranked_deposits = get_first_deposits_per_user(
        operations.filter(is_deposit()), owners, "uid", "login"
    )
    previous_time = F.lag("operation_date").over(
        Window.partitionBy("uid").orderBy("dep_number")
    )
    gap_seconds = seconds_between(
        F.coalesce("previous", "registration_date"), F.col("operation_date")
    )
    return (
        ranked_deposits.withColumn("previous", previous_time)
        .join(users, "uid")
        .groupBy("country", "dep_number")
        .agg(
            F.count("*").alias("user_count"),
            F.try_divide(F.sum("amount").cast("double"), F.count("amount")).alias(
                "avg_amount"
            ),
            F.try_divide(
                F.sum(gap_seconds).cast("double"),
                F.count(gap_seconds) * SECONDS_PER_HOUR,
            ).alias("avg_gap_hours"),
        )
    )


def rank_top_depositors(
    users: DataFrame, logins: DataFrame, operations: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each country's top ``limit`` depositors with their share of its total deposits."""
    depositors = (
        operations.filter(is_deposit() & F.col("amount").isNotNull())
        .groupBy("login")
        .agg(F.sum("amount").alias("amount"))
        .join(logins, "login")
        .groupBy(F.col("user_uid").alias("uid"))
        .agg(total("amount").alias("deposit_total"))
        .join(users, "uid")
    )
    country_totals = depositors.groupBy(F.col("country").alias("of_country")).agg(
        F.sum("deposit_total").cast("double").alias("country_total")
    )
    share = F.try_divide(F.col("deposit_total").cast("double"), "country_total")
    return (
        top_n_per_group(
            depositors, ["country"], [F.desc("deposit_total"), "uid"], limit
        )
        .join(country_totals, F.col("country").eqNullSafe(F.col("of_country")))
        .select("country", "position", "uid", "deposit_total", share.alias("share"))
    )
