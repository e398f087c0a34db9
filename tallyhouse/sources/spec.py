"""Table specifications: schema, primary key and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import Rules
from tallyhouse.operators.constraints import validate_primary_key

TEXT = "string"
TIME = "timestamp_ntz"
DATE = "date"
COUNT = "bigint"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The definition of a table in a warehouse layer. Schemas are declared, never inferred."""

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    # Distinct events without an id can be identical, so exact duplicates do not violate their key.
    allows_copies: bool = False
    # Storage layout: partition columns, and hash buckets per partition (0 for no bucketing).
    partition_by: tuple[str, ...] = ()
    buckets: int = 0
    bucket_by: tuple[str, ...] = ()
    # Whether compaction may increase the bucket count.
    may_grow: bool = True

    @property
    def bucket_key(self) -> tuple[str, ...]:
        """The bucketing columns: ``bucket_by``, or else the required, non-partition key columns."""
        required_keys = [name for name in self.key if name in self.required]
        return self.bucket_by or tuple(
            name for name in required_keys if name not in self.partition_by
        )

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def types_of(self, *names: str) -> dict[str, str]:
        return {name: self.columns[name] for name in names}

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the declared columns in schema order, followed by ``extra_columns``."""
        casts = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts, *[f"`{name}`" for name in extra_columns])

    def faults(self) -> Rules:
        """Return row-level rules that detect not-null and length constraint violations."""
        null_rules = {f"null_{name}": F.isnull(name) for name in self.required}
        length_rules = {
            f"{n}_too_long": F.length(n) > limit for n, limit in self.max_length.items()
        }
        return null_rules | length_rules

    def check_key(self, df: DataFrame) -> bool:
        """Raise ``ConstraintViolation`` on a key violation. Return True if allowed duplicates exist."""
        return validate_primary_key(df, self.key, self.full_name, self.allows_copies)

    def same_key(self, left: DataFrame, right: DataFrame) -> list[Column]:
        """Build a join condition on the key, using null-safe equality for nullable columns."""
        return [
            (
                left[name] == right[name]
                if name in self.required
                else left[name].eqNullSafe(right[name])
            )
            for name in self.key
        ]

    def same_key_in_bucket(self, left: DataFrame, right: DataFrame) -> list[Column]:
        """Build a join condition equivalent to ``same_key`` that avoids shuffling bucketed data.

        Spark shuffles unless the data is bucketed by all equi-join keys. The remaining key columns
        are therefore compared in a single expression, applied to rows that match on the bucket key.
        """
        conditions = dict(zip(self.key, self.same_key(left, right), strict=True))
        bucket_conditions = [conditions.pop(name) for name in self.bucket_key]
        return (
            [*bucket_conditions, F.least(F.lit(True), *conditions.values())]
            if conditions
            else bucket_conditions
        )
