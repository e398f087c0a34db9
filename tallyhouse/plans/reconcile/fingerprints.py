"""Fingerprints of id ranges, used to locate ledger differences without shuffling their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.compare import changes
from tallyhouse.sources.inputs import LEDGER_VALUE_COLUMNS
from tallyhouse.sources.spec import COUNT, TEXT, TableSpec

MAX_DEPTH = 3
_HASH_COLUMNS = ("hash_a", "hash_b")

FINGERPRINTS = TableSpec(
    "stage",
    "range_fingerprints",
    {"ledger": TEXT, "depth": "int", "prefix": TEXT, "rows": COUNT}
    | dict.fromkeys(_HASH_COLUMNS, COUNT),
    key=("ledger", "depth", "prefix"),
)


def range_fingerprints(ledgers: DataFrame) -> DataFrame:
    """Compute a row count and 128-bit checksum per ``ledger`` and id prefix at each depth.

    Row hashes are combined with XOR, which is order-independent, cannot overflow and rolls up from
    the longest prefixes to shorter ones. Ids are unique, so no duplicate rows can cancel out.
    """
    leaf_ranges = ledgers.groupBy(
        "ledger", F.left("id", F.lit(MAX_DEPTH)).alias("prefix")
    ).agg(
        F.count("*").alias("rows"),
        *[F.bit_xor(_row_hash(name)).alias(name) for name in _HASH_COLUMNS]
    )
    return (
        leaf_ranges.withColumn(
            "depth", F.explode(F.sequence(F.lit(1), F.lit(MAX_DEPTH)))
        )
        .groupBy("ledger", "depth", F.left("prefix", "depth").alias("prefix"))
        .agg(
            F.sum("rows").alias("rows"),
            *[F.bit_xor(name).alias(name) for name in _HASH_COLUMNS]
        )
    )


def find_mismatched_ranges(fingerprints: DataFrame) -> DataFrame:
    """Return the id ranges whose fingerprints differ between source and target."""
    source, target = (
        fingerprints.filter(F.col("ledger") == side) for side in ("source", "target")
    )
    return changes(
        source, target, ["depth", "prefix"], ["rows", *_HASH_COLUMNS]
    ).select(
        "depth",
        "prefix",
        F.coalesce("old_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("new_rows", F.lit(0)).alias("target_rows"),
    )


def _row_hash(seed: str) -> Column:
    # xxhash64 skips nulls, so without null flags a value could shift to a null column undetected.
    null_flags = [F.isnull(name) for name in LEDGER_VALUE_COLUMNS]
    return F.xxhash64(F.lit(seed), "id", *LEDGER_VALUE_COLUMNS, *null_flags)
