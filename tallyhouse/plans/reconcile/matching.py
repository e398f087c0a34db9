"""Join two ledgers on id and compare the matched rows.

Ids are unique in each ledger, so the join has no skew regardless of user or amount distribution.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.money import deviation_percent
from tallyhouse.functions.rules import any_of, contradicts, differs
from tallyhouse.functions.times import ISO_JSON_OPTIONS, format_iso_timestamp
from tallyhouse.operators.compare import join_for_comparison
from tallyhouse.operators.narrowing import KeyBloomFilter
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.inputs import LEDGER_COLUMNS, LEDGER_VALUE_COLUMNS, OPERATIONS
from tallyhouse.sources.spec import TIME

CLEAN = "clean"
REJECTED = "rejected"
ONLY_SOURCE = "only_source"
ONLY_TARGET = "only_target"


@dataclass(frozen=True)
class Comparison:
    """Rules for comparing rows with the same key, as expressions over ``join_ledgers`` output.

    The default is lenient: a field counts as a break only if both values are non-null and
    unequal, and the user id is not compared.
    """

    fields: tuple[str, ...] = DEFAULTS.compared_fields
    nulls_differ: bool = DEFAULTS.nulls_differ
    tolerance: Decimal = DEFAULTS.tolerance
    tolerate_measure: bool = DEFAULTS.tolerate_amounts
    key: tuple[str, ...] = ("id",)
    measure: str = "amount"

    @classmethod
    def of(cls, settings: Settings) -> Self:
        return cls(
            settings.compared_fields,
            settings.nulls_differ,
            settings.tolerance,
            settings.tolerate_amounts,
        )

    def breaks(self, field: str) -> Column:
        """Return whether the field is mismatched between source and target. Never null."""
        return (differs if self.nulls_differ else contradicts)(*both(field))

    def any_break(self) -> Column:
        return any_of(map(self.breaks, self.fields))

    def deviation(self) -> Column:
        return deviation_percent(*both(self.measure))

    def is_clean(self) -> Column:
        """Return whether there are no breaks and the deviation is below the tolerance. Never null.

        With ``tolerate_measure``, the measure fails only on its deviation, or if it is null on one
        side and ``nulls_differ`` is set.
        """
        breaks = {field: self.breaks(field) for field in self.fields}
        if self.tolerate_measure and self.measure in breaks:
            breaks[self.measure] &= ~contradicts(*both(self.measure))
        within_tolerance = F.coalesce(
            F.abs(self.deviation()) < self.tolerance, F.lit(False)
        )
        return ~any_of(breaks.values()) & within_tolerance

    def status(self) -> Column:
        return (
            F.when(~F.col("in_target"), ONLY_SOURCE)
            .when(~F.col("in_source"), ONLY_TARGET)
            .when(self.is_clean(), CLEAN)
            .otherwise(REJECTED)
        )

    def document(self) -> Column:
        """Build a JSON diff mapping each mismatched field to ``[source value, target value]``."""
        fields = [
            F.when(self.breaks(n), F.array(*both(n))).alias(n) for n in self.fields
        ]
        diff_json = F.to_json(
            F.struct(*fields), {**ISO_JSON_OPTIONS, "ignoreNullFields": "true"}
        )
        # Nearly all rows have no breaks, so skip JSON serialization for them.
        return F.when(self.any_break(), diff_json).otherwise("{}")


# Compares all ledger value columns and treats a null on only one side as a mismatch.
STRICT = Comparison(LEDGER_VALUE_COLUMNS, nulls_differ=True)


def join_ledgers(source: DataFrame, target: DataFrame, how: str = "full") -> DataFrame:
    """Join the ledgers on id, returning one row per id.

    Rows have ``source_<column>``, ``target_<column>``, ``in_source`` and ``in_target`` columns.
    """
    return join_for_comparison(["id"], how, source=source, target=target)


def both(field: str) -> tuple[Column, Column]:
    """Return the source and target columns for a field of the joined ledgers."""
    return F.col(f"source_{field}"), F.col(f"target_{field}")


def reconcile(
    source: DataFrame,
    target: DataFrame,
    comparison: Comparison,
    unmatched_metrics: Observation | None = None,
) -> DataFrame:
    """Compare any two tables by their unique key.

    For each matched key, returns the source row, the target measure, its percent deviation as
    ``tolerance``, the JSON diff as ``diff``, and ``is_clean``.

    If ``unmatched_metrics`` is given, the same join also records the unmatched key counts as
    ``only_source`` and ``only_target``.
    """
    value_cols = [name for name in source.columns if name not in comparison.key]
    how = "full" if unmatched_metrics else "inner"
    joined_df = join_for_comparison(comparison.key, how, source=source, target=target)
    if unmatched_metrics:
        joined_df = joined_df.observe(
            unmatched_metrics,
            F.count_if(~F.col("in_target")).alias(ONLY_SOURCE),
            F.count_if(~F.col("in_source")).alias(ONLY_TARGET),
        ).filter("in_source AND in_target")
    return joined_df.select(
        *comparison.key,
        *[F.col(f"source_{name}").alias(name) for name in value_cols],
        f"target_{comparison.measure}",
        comparison.deviation().alias("tolerance"),
        comparison.document().alias("diff"),
        comparison.is_clean().alias("is_clean"),
    )


def explode_mismatched_fields(
    source: DataFrame,
    target: DataFrame,
    build_detail_cols: Callable[[str], list[Column]],
) -> DataFrame:
    """Explode matched rows into one row per mismatched ``field`` under strict comparison.

    ``build_detail_cols`` takes a field name and returns the extra columns to include for it.
    """
    mismatch_structs = [
        F.when(
            STRICT.breaks(field),
            F.struct(F.lit(field).alias("field"), *build_detail_cols(field)),
        )
        for field in STRICT.fields
    ]
    return (
        join_ledgers(source, target, "inner")
        .filter(STRICT.any_break())
        .select("*", F.inline(F.array(*mismatch_structs)))
        .filter(F.isnotnull("field"))
    )


def find_field_breaks(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per id and field that fails strict comparison, with both values as strings."""

    def format_values(field: str) -> list[Column]:
        is_timestamp = LEDGER_COLUMNS[field] == TIME
        source_value, target_value = (
            format_iso_timestamp(v) if is_timestamp else v.cast("string")
            for v in both(field)
        )
        return [source_value.alias("source_value"), target_value.alias("target_value")]

    breaks_df = explode_mismatched_fields(source, target, format_values)
    return breaks_df.select("id", "field", "source_value", "target_value")


def get_recent_statuses(
    source: DataFrame, target: DataFrame, since: Column, comparison: Comparison
) -> DataFrame:
    """Return the status of each id loaded into either ledger at or after ``since``.

    The matching row in the other ledger is included regardless of its load time.
    """
    recent_id_filter = KeyBloomFilter(
        source.unionByName(target).filter(F.col("load_dttm") >= since).select("id")
    )
    return (
        join_ledgers(recent_id_filter(source), recent_id_filter(target))
        .filter(F.greatest(*both("load_dttm")) >= since)
        .select("id", comparison.status().alias("status"), *both("load_dttm"))
    )


def classify_delivered_operations(
    landing_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Classify landing account operations as ``new``, ``same`` or ``changed`` by composite key."""
    key_cols = OPERATIONS.key
    deduplicated_df = (
        landing_df.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("rows"), F.min("amount").alias("amount"))
    )
    filtered_stored_df = KeyBloomFilter(landing_df.select(*key_cols))(stored_df)
    status = (
        F.when(~F.col("in_stored"), "new")
        .when(differs(F.col("delivered_amount"), F.col("stored_amount")), "changed")
        .otherwise("same")
    )
    return join_for_comparison(
        key_cols, "left", delivered=deduplicated_df, stored=filtered_stored_df
    ).select(
        *key_cols,
        F.col("delivered_rows").alias("deliveries"),
        "delivered_amount",
        "stored_amount",
        status.alias("status"),
    )
