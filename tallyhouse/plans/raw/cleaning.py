"""Validation rules that operations and orders must pass to be loaded into the raw layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_deposit
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.sources.inputs import OPERATIONS, ORDERS, REAL


def first_deposit() -> Column:
    """Return an aggregate expression for the timestamp of a group's earliest deposit."""
    return F.min(F.when(is_deposit(), F.col("operation_date"))).alias("first_deposit")


def first_deposits(operations: DataFrame, login_column: str = "login") -> DataFrame:
    """Return the ``first_deposit`` timestamp for each login that has a deposit."""
    deposits = operations.filter(is_deposit())
    return deposits.groupBy(login_column).agg(
        F.min("operation_date").alias("first_deposit")
    )


def clean_operations(
    incoming: DataFrame, logins: DataFrame, users: DataFrame
) -> DataFrame:
    """Keep a real account's post-registration operations if the first of them is a deposit.

    Duplicate keys keep their smallest amount. A deposit that ties with other operations for the
    earliest timestamp counts as the first operation.
    """
    real_logins = logins.filter(F.col("account_type") == REAL).withColumnRenamed(
        "user_uid", "uid"
    )
    accounts = salted_join(real_logins, users, "uid", spread_by=["login"])

    hot_keys = HotKeys.of(incoming, "login")
    deduplicated = incoming.groupBy(*OPERATIONS.key).agg(
        F.min("amount").alias("amount")
    )
    candidates = salted_join(
        deduplicated,
        accounts.select("login", "registration_date"),
        hot_keys,
        spread_by=OPERATIONS.key,
    ).filter(F.col("operation_date") > F.col("registration_date"))
    # Include the amount so both uses of the candidates read the same columns and reuse one shuffle.
    earliest = F.min(
        F.struct("operation_date", (~is_deposit()).alias("is_other"), "amount")
    )
    first_operations = candidates.groupBy("login").agg(earliest.alias("opening"))
    valid_logins = first_operations.filter(~F.col("opening.is_other"))
    valid_operations = salted_join(
        candidates, valid_logins, hot_keys, "semi", spread_by=OPERATIONS.key
    )
    return valid_operations.select(*OPERATIONS.columns)


def clean_orders(
    incoming: DataFrame, logins: DataFrame, operations: DataFrame
) -> DataFrame:
    """Return distinct orders of known logins, except those closed at or before the first deposit."""
    accounts = logins.select("login").join(first_deposits(operations), "login", "left")
    orders = incoming.select(*ORDERS.key).distinct()
    is_valid = F.col("first_deposit").isNull() | (
        F.col("order_close_date") > F.col("first_deposit")
    )
    return (
        salted_join(
            orders, accounts, HotKeys.of(incoming, "login"), spread_by=ORDERS.key
        )
        .filter(is_valid)
        .select(*ORDERS.columns)
    )
