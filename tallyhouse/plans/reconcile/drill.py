"""Fault injection: corrupt a copy of the ledger and report what reconciliation detects."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.chance import NUM_HASH_BUCKETS, hash_bucket
from tallyhouse.plans.reconcile.matching import Comparison, join_ledgers
from tallyhouse.sources.inputs import SOURCE

# Amount ranges that determine which faults a row gets, and the maximum scale factor.
_RESCALED_BELOW = 500
_RETYPED_BETWEEN = (500, 1500)
_REDATED_BETWEEN = (1000, 3000)
_MAX_FACTOR = 20
_WRONG_TYPE = "trade"

_WIDER_AMOUNTS = {**SOURCE.columns, "amount": "decimal(20,6)"}
CORRUPTED_COPY = replace(
    SOURCE, layer="drill", name="damaged_copy", columns=_WIDER_AMOUNTS
)


def inject_faults(
    ledger: DataFrame,
    fault_timestamp: Column,
    delete_rate: float = 0.01,
    update_rate: float = 0.01,
) -> DataFrame:
    """Return a copy with some rows deleted or corrupted, sampled deterministically by id hash."""
    row_id, amount = F.col("id"), F.col("amount")
    factor = hash_bucket("factor", row_id).cast("decimal(6,0)") * (
        Decimal(_MAX_FACTOR) / NUM_HASH_BUCKETS
    )
    faults = {
        "amount": (amount < _RESCALED_BELOW, F.round(amount * factor, 6)),
        "operation_type": (amount.between(*_RETYPED_BETWEEN), F.lit(_WRONG_TYPE)),
        "operation_date": (amount.between(*_REDATED_BETWEEN), fault_timestamp),
    }
    corrupted_cols = {
        name: F.when(F.col("drawn") & condition, corrupted_value).otherwise(F.col(name))
        for name, (condition, corrupted_value) in faults.items()
    }
    return CORRUPTED_COPY.conform(
        ledger.filter(
            hash_bucket("delete", row_id) >= round(delete_rate * NUM_HASH_BUCKETS)
        )
        .withColumn(
            "drawn",
            hash_bucket("update", row_id) < round(update_rate * NUM_HASH_BUCKETS),
        )
        .withColumns(corrupted_cols)
    )


def detect_faults(
    source: DataFrame, corrupted_df: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return the source ids that are missing or mismatched in the copy, with the copy's values."""
    return (
        join_ledgers(source, corrupted_df, "left")
        .filter(~F.col("in_target") | comparison.any_break())
        .select(
            "id",
            F.when(F.col("in_target"), "differs").otherwise("missing").alias("outcome"),
            F.col("target_operation_type").alias("copy_type"),
            F.col("target_operation_date").alias("copy_date"),
            F.col("target_amount").alias("copy_amount"),
        )
    )
