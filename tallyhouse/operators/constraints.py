"""Checks for constraints that Parquet cannot enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import Rules, any_of, first_matching_rule
from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.narrowing import KeyBloomFilter, adaptive_lookup_join

REJECT_REASON_COLUMN = "reject_reason"


class ConstraintViolation(ValueError):
    """Raised when rows violate a key, not-null or length constraint."""


def with_reject_reason(df: DataFrame, reject_rules: Rules) -> DataFrame:
    """Add ``reject_reason``: the first rule that a row matches, or null for a valid row."""
    return df.withColumn(REJECT_REASON_COLUMN, first_matching_rule(reject_rules))


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnull(REJECT_REASON_COLUMN)).drop(
        REJECT_REASON_COLUMN
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnotnull(REJECT_REASON_COLUMN))


def any_null(columns: Sequence[str]) -> Column:
    return any_of(map(F.isnull, columns))


def validate_primary_key(
    df: DataFrame,
    key_cols: Sequence[str],
    table_name: str,
    allow_exact_duplicates: bool = False,
) -> bool:
    """Raise ``ConstraintViolation`` unless the key is non-null and unique across all rows.

    With ``allow_exact_duplicates``, identical rows pass. Returns whether any such rows were found.

    Only key hashes are shuffled. They are wide enough that collisions are rare even among 10**12
    valid keys. On a collision the actual keys are compared, so there are no false positives.
    """
    hash_cols = {"_hash": F.xxhash64(*key_cols), "_second_hash": F.hash(*key_cols)}
    hashed = df.withColumns(hash_cols)
    candidate_hashes = _find_key_violations(hashed, [*hash_cols], key_cols)
    if not _take_examples(candidate_hashes):
        return False
    candidates = KeyBloomFilter(materialize(candidate_hashes).rows)(hashed)
    if allow_exact_duplicates:
        candidates = candidates.distinct()
    if examples := _take_examples(_find_key_violations(candidates, key_cols, key_cols)):
        example_keys = ", ".join(str(example.asDict()) for example in examples)
        raise ConstraintViolation(
            f"{table_name} has null or repeated keys, such as {example_keys}"
        )
    return allow_exact_duplicates


def flag_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean column that is true for all but one row in each set of exact duplicates.

    Only rows that share a hash are grouped, and duplicates are grouped per input partition, so
    even a row that makes up much of the table is not shuffled to a single task.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    duplicate_hashes = (
        hashed.groupBy("_hash").agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    partition_id = F.spark_partition_id().alias("_task")
    joined = adaptive_lookup_join(
        hashed, duplicate_hashes, "_hash", "left", spread_by=[partition_id]
    )
    partition_counts = (
        joined.filter("_rows IS NOT NULL").groupBy(*df.columns, partition_id).count()
    )
    is_first_partition = F.col("_task") == F.min("_task").over(
        Window.partitionBy(*df.columns)
    )
    numbered = (
        partition_counts.withColumn("_first", is_first_partition)
        .repartition(*df.columns, "_task")
        .withColumn("_number", F.explode(F.sequence(F.lit(1), "count")))
    )
    unique_df = joined.filter("_rows IS NULL").select(
        *df.columns, F.lit(False).alias(output_col)
    )
    return unique_df.union(
        numbered.select(*df.columns, F.expr("_number > 1 OR NOT _first"))
    )


def _find_key_violations(
    df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    is_violation = (F.count("*") > 1) | F.bool_or(any_null(key_cols))
    return (
        df.groupBy(*group_cols)
        .agg(is_violation.alias("_offends"))
        .filter("_offends")
        .select(*group_cols)
    )


def _take_examples(df: DataFrame) -> list[Row]:
    # Sorting makes take() run as one top-k job instead of scanning partitions incrementally.
    return df.orderBy(*df.columns).take(3)
