"""Skew handling for heavily duplicated rows, which would overload the shard they all hash to.

Each duplicate group is reduced to two representatives, so it is still detected as duplicated, and
their result is joined back to every row in the group. Rows are keyed by ``doc_id`` and ``row_key``.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.narrowing import broadcast_if_small, estimate_broadcast_size

NUM_REPRESENTATIVES = 2


@dataclass(frozen=True)
class DuplicateGroups:
    """All input ``rows``, and the ``keys`` of the heavily duplicated ones."""

    rows: DataFrame
    keys: DataFrame

    @classmethod
    def of(cls, df: DataFrame, hot_keys: DataFrame) -> Self:
        """Build from ``hot_keys``, which has each group's ``doc_id``, ``row_key`` and ``repeats`` count."""
        keys = hot_keys.select(
            F.col("doc_id").alias("crowd_id"),
            F.col("row_key").alias("crowd_key"),
            F.concat_ws("/", "doc_id", "row_key").alias("crowd"),
            F.ceil(F.sqrt("repeats")).alias("slices"),
        )
        materialized = materialize(keys, size=estimate_broadcast_size(keys))
        return cls(
            df, broadcast_if_small(materialized.rows, materialized.measures["size"])
        )

    def thinned(self) -> DataFrame:
        """Replace each duplicate group with representatives that carry only its keys and text."""
        deduplicated = (
            self._joined(self.rows, "semi")
            .select("doc_id", "row_key", "text")
            .distinct()
        )
        representatives = materialize(deduplicated).rows.withColumn(
            "n", F.explode(F.lit([*range(NUM_REPRESENTATIVES)]))
        )
        other_rows = self._joined(self.rows, "anti")
        return other_rows.unionByName(
            representatives.drop("n"), allowMissingColumns=True
        )

    def restore(self, results: DataFrame) -> DataFrame:
        """Expand results for the ``thinned`` rows to one per input row, keeping its other columns.

        The join is salted, with sqrt(n) salt values for a group of n rows. Identical rows can only
        be salted by position, so the salts are materialized first to keep task retries consistent.
        """
        salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "slices")
        members = self._joined(self.rows.drop("text"), "inner").withColumn(
            "slice", salt
        )
        members, results = materialize(members).rows, materialize(results).rows
        result_columns = [
            name for name in results.columns if name not in members.columns
        ]
        salted_results = (
            self._joined(results, "inner")
            .dropDuplicates(["crowd"])
            .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
            .select("crowd", "slice", *result_columns)
        )
        member_results = members.join(salted_results, ["crowd", "slice"]).select(
            results.columns
        )
        return self._joined(results, "anti").union(member_results)

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            self.keys, F.expr("doc_id <=> crowd_id AND row_key = crowd_key"), how
        )
