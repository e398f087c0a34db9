"""Exact decimal arithmetic for monetary amounts. Floating point is never used."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"
PERCENT_TYPE = "decimal(38,4)"

DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def or_zero(amount: Column | str) -> Column:
    """Coalesce a null amount to 0 and cast to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return or_zero(F.sum(amount))


def is_deposit() -> Column:
    return F.col("operation_type") == DEPOSIT


def is_withdrawal() -> Column:
    return F.col("operation_type") == WITHDRAWAL


def deposit_amount() -> Column:
    """Return the amount for deposits and null for other operations."""
    return F.when(is_deposit(), F.col("amount"))


def withdrawal_amount() -> Column:
    """Return the amount for withdrawals and null for other operations."""
    return F.when(is_withdrawal(), F.col("amount"))


def signed_amount() -> Column:
    """Return the balance change: ``amount`` for deposits, ``-amount`` for withdrawals, else null."""
    return deposit_amount().when(is_withdrawal(), -F.col("amount"))


def booked_amount() -> Column:
    """Return a journal row's amount, negated for retractions (negative ``sign``)."""
    return F.when(F.col("sign") < 0, -F.col("amount")).otherwise(F.col("amount"))


def deviation_percent(left: Column, right: Column) -> Column:
    """Compute ``100 - 100 * smaller / larger`` for two signed amounts, rounded to four decimals.

    Returns 0 if the amounts are equal or exactly one is null. Returns null if both are null, or
    if they differ and the larger is 0.
    """
    smaller = F.least(left, right)
    larger = F.greatest(left, right)
    # Avoid double rounding: decimal division could round the quotient up to a tie. Subtracting the
    # remainder first truncates it to exactly five decimal places, so it is rounded only once.
    scaled = (larger - smaller) * 10_000_000
    truncated = (scaled - scaled % larger) / larger * Decimal("0.00001")
    return (
        F.when(smaller == larger, 0)
        .when(larger != 0, F.round(truncated, 4))
        .cast(PERCENT_TYPE)
    )
