"""Classify breaks by likely root cause, so one faulty conversion shows up as one report row."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total_or_zero
from tallyhouse.functions.rules import Rules, any_of, first_matching_rule
from tallyhouse.functions.times import SECONDS_PER_HOUR, seconds_between
from tallyhouse.plans.reconcile.matching import both, explode_mismatched_fields

_CENT = Decimal("0.01")
_DECIMAL_SHIFTS = (10, 100, 1000)
# Maximum UTC offset of any time zone.
_MAX_TZ_OFFSET_HOURS = 14


def summarize_break_causes(source: DataFrame, target: DataFrame) -> DataFrame:
    """Aggregate the break count, gross source amount and date range by field and cause."""
    return (
        explode_mismatched_fields(
            source, target, lambda field: [classify_break_cause(field).alias("cause")]
        )
        .groupBy("field", "cause")
        .agg(
            F.count("*").alias("ids"),
            total_or_zero(F.abs("source_amount")).alias("gross_amount"),
            F.min("source_operation_date").alias("first_operation"),
            F.max("source_operation_date").alias("last_operation"),
        )
    )


def classify_break_cause(field: str) -> Column:
    """Return the first cause whose rule matches the field's differing source and target values."""
    source, target = both(field)
    build_rules = {
        "amount": _amount_cause_rules,
        "operation_date": _timestamp_cause_rules,
    }.get(field, _text_cause_rules)
    return first_matching_rule(
        {
            "lost": target.isNull(),
            "filled_in": source.isNull(),
            **build_rules(source, target),
            "other": F.lit(True),
        }
    )


def _amount_cause_rules(source: Column, target: Column) -> Rules:
    shift_matches = (
        (source * factor == target) | (target * factor == source)
        for factor in _DECIMAL_SHIFTS
    )
    return {
        "rounding": F.abs(source - target) < _CENT,
        "sign_flipped": source == -target,
        "zeroed": target == 0,
        "decimal_shift": any_of(shift_matches),
    }


def _timestamp_cause_rules(source: Column, target: Column) -> Rules:
    diff_seconds = F.abs(seconds_between(source, target))
    return {
        "precision": diff_seconds < 1,
        "time_zone": (diff_seconds % SECONDS_PER_HOUR == 0)
        & (diff_seconds <= _MAX_TZ_OFFSET_HOURS * SECONDS_PER_HOUR),
        "whole_days": diff_seconds % (24 * SECONDS_PER_HOUR) == 0,
    }


def _text_cause_rules(source: Column, target: Column) -> Rules:
    return {"case_or_blanks": F.lower(F.trim(source)) == F.lower(F.trim(target))}
