"""User-level and account-level reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.money import TOTAL_TYPE, is_deposit, is_withdrawal, or_zero
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.timeline import RunningAggregate, TimeSlicer
from tallyhouse.plans.raw.cleaning import first_deposit
from tallyhouse.sources.inputs import DEMO, REAL, USERS
from tallyhouse.sources.spec import COUNT, TIME, TableSpec

USER_SUMMARY = TableSpec(
    "mart",
    "user_summary",
    {
        **USERS.types_of("uid", "country", "registration_date"),
        "real_logins": COUNT,
        "demo_logins": COUNT,
        "deposit_count": COUNT,
        "deposit_total": TOTAL_TYPE,
        "withdrawal_total": TOTAL_TYPE,
        "order_count": COUNT,
        "first_deposit": TIME,
        "last_activity": TIME,
    },
    key=("uid",),
    required=("uid",),
)


def build_user_summaries(
    users: DataFrame, logins: DataFrame, operations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate logins, operations and orders per user. Missing counts and totals default to 0."""
    operation_stats = operations.groupBy("login").agg(
        F.count_if(is_deposit()).alias("deposit_count"),
        F.sum(money.deposit_amount()).alias("deposit_total"),
        F.sum(money.withdrawal_amount()).alias("withdrawal_total"),
        first_deposit(),
        F.max("operation_date").alias("last_operation"),
    )
    order_stats = orders.groupBy("login").agg(
        F.count("*").alias("order_count"), F.max("order_close_date").alias("last_order")
    )
    sum_columns = ("deposit_count", "deposit_total", "withdrawal_total", "order_count")
    per_user = (
        logins.join(operation_stats, "login", "left")
        .join(order_stats, "login", "left")
        .groupBy(F.col("user_uid").alias("uid"))
        .agg(
            F.count_if(F.col("account_type") == REAL).alias("real_logins"),
            F.count_if(F.col("account_type") == DEMO).alias("demo_logins"),
            *[F.sum(name).alias(name) for name in sum_columns],
            F.min("first_deposit").alias("first_deposit"),
            F.max(F.greatest("last_operation", "last_order")).alias("last_activity"),
        )
    )
    zero_filled = {
        name: F.coalesce(name, F.lit(0))
        for name in ("real_logins", "demo_logins", *sum_columns)
    }
    return USER_SUMMARY.conform(
        users.join(per_user, "uid", "left").withColumns(zero_filled)
    )


def collect_logins_by_owner(logins: DataFrame, max_logins: int = 5) -> DataFrame:
    """Count logins per owner and account type, and list the first ``max_logins`` in sort order."""
    group_keys = ["user_uid", "account_type"]
    owned_logins = logins.filter(F.col("user_uid").isNotNull())
    counts = owned_logins.groupBy(*group_keys).agg(F.count("*").alias("login_count"))
    # Limit each group before collect_list to bound the size of the collected array.
    first_logins = top_n_per_group(
        owned_logins, group_keys, ["login"], max_logins
    ).select(*group_keys, "login")
    return (
        union_all([counts, first_logins])
        .groupBy(*group_keys)
        .agg(
            F.sum("login_count").alias("login_count"),
            F.sort_array(F.collect_list("login")).alias("first_logins"),
        )
    )


def find_overdrafts(operations: DataFrame) -> DataFrame:
    """Return the withdrawals that leave an account with a negative running balance.

    The balance includes deposits with the same timestamp as the withdrawal.
    """
    transactions = operations.filter(is_deposit() | is_withdrawal())
    balances = TimeSlicer(transactions, ["login"], "operation_date").running(
        transactions, balance=RunningAggregate(F.sum, money.signed_amount())
    )
    return balances.filter(is_withdrawal() & (F.col("balance") < 0)).select(
        "login", "operation_date", "amount", F.col("balance").cast(TOTAL_TYPE)
    )


def enrich_orders_with_deposits(orders: DataFrame, operations: DataFrame) -> DataFrame:
    """Add the account's latest prior deposit and its prior deposit count and total to each order.

    Uses running aggregates over a union of orders and deposits to avoid a many-to-many join.
    Identical order rows are deduplicated.
    """
    order_events = orders.distinct().selectExpr(
        "login", "order_close_date AS time", "0 AS deposits"
    )
    deposit_events = operations.filter(is_deposit()).selectExpr(
        "login", "operation_date AS time", "1 AS deposits", "amount"
    )
    events = union_all([order_events, deposit_events])
    # Orders sort first on timestamp ties, so only strictly earlier deposits count.
    enriched_events = TimeSlicer(events, ["login"], "time").running(
        events,
        ["deposits"],
        latest=RunningAggregate(
            F.max, F.when(F.col("deposits") == 1, F.struct("time", "amount"))
        ),
        deposit_count=RunningAggregate(F.sum, F.col("deposits")),
        deposited_total=RunningAggregate(F.sum, F.col("amount")),
    )
    return enriched_events.filter(F.col("deposits") == 0).select(
        "login",
        F.col("time").alias("order_close_date"),
        F.col("latest.time").alias("deposit_date"),
        F.col("latest.amount").alias("deposit_amount"),
        "deposit_count",
        or_zero("deposited_total").alias("deposited_total"),
    )
