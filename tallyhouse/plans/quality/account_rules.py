"""Find stored operations and orders that violate the raw layer's validation rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import all_matching_rules, differs
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.raw.cleaning import first_deposit
from tallyhouse.sources.inputs import REAL


def violations(
    users: DataFrame, logins: DataFrame, operations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the violation count and first violation time per known login and violated rule."""
    first_activity = operations.groupBy("login").agg(
        first_deposit(), F.min("operation_date").alias("first_operation")
    )
    user_logins = logins.withColumnRenamed("user_uid", "uid")
    accounts = (
        salted_join(user_logins, users, "uid", "left", spread_by=["login"])
        .select("login", "account_type", "registration_date")
        .join(first_activity, "login", "left")
    )
    events = operations.selectExpr(
        "login", "operation_date AS time", "false AS is_order"
    ).union(orders.selectExpr("login", "order_close_date", "true"))

    event_time = F.col("time")
    is_order = F.col("is_order")
    first_is_not_deposit = (event_time == F.col("first_operation")) & differs(
        event_time, F.col("first_deposit")
    )
    rules = {
        "operation_on_non_real": ~is_order
        & differs(F.col("account_type"), F.lit(REAL)),
        "operation_before_registration": ~is_order
        & (event_time <= F.col("registration_date")),
        "first_operation_not_deposit": ~is_order & first_is_not_deposit,
        "order_before_deposit": is_order & (event_time <= F.col("first_deposit")),
    }
    return (
        salted_join(events, accounts, "login", spread_by=["time"])
        .select("login", "time", F.explode(all_matching_rules(rules)).alias("rule"))
        .groupBy("login", "rule")
        .agg(F.count("*").alias("violations"), F.min("time").alias("first_violation"))
    )
