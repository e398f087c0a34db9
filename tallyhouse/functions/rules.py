"""Row-level rule evaluation and null-safe comparisons."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def first_matching_rule(rules: Rules) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    names = [F.when(condition, name) for name, condition in rules.items()]
    return F.coalesce(*names, F.lit(None).cast("string"))


def all_matching_rules(rules: Rules) -> Column:
    """Return an array of the names of all matching rules, in rule order."""
    empty_array = F.array().cast("array<string>")
    names = [
        F.when(condition, F.array(F.lit(name))).otherwise(empty_array)
        for name, condition in rules.items()
    ]
    return F.concat(*names)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are no conditions."""
    return reduce(operator.or_, conditions, F.lit(False))


def differs(one: Column, other: Column) -> Column:
    """Check null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~one.eqNullSafe(other)


def contradicts(one: Column, other: Column) -> Column:
    """Check whether two values are both non-null and unequal. Never returns null."""
    return F.coalesce(one != other, F.lit(False))
