"""Compare two DataFrames by key and detect changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import any_of, differs, first_matching_rule

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def join_for_comparison(
    key_cols: Sequence[str], how: str = "full", **sides: DataFrame
) -> DataFrame:
    """Join two named DataFrames into one row per key. Keys must be unique and non-null in each.

    For a side named ``old``, non-key columns are renamed to ``old_<column>``, and ``in_old``
    indicates whether the key is present on that side.
    """
    left, right = (_prefix_columns(df, side, key_cols) for side, df in sides.items())
    return left.join(right, list(key_cols), how).fillna(
        False, [f"in_{side}" for side in sides]
    )


def changes(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes from ``old`` to ``new``, with old and new values."""
    return (
        join_for_comparison(
            key_cols,
            old=old.select(*key_cols, *value_cols),
            new=new.select(*key_cols, *value_cols),
        )
        .withColumn("action", change_action(value_cols))
        .filter(F.isnotnull("action"))
    )


def change_action(value_cols: Sequence[str]) -> Column:
    """Classify a row of an ``old``/``new`` join as insert, update or delete; null if unchanged."""
    is_changed = any_of(
        differs(F.col(f"old_{name}"), F.col(f"new_{name}")) for name in value_cols
    )
    return first_matching_rule(
        {INSERT: ~F.col("in_old"), DELETE: ~F.col("in_new"), UPDATE: is_changed}
    )


def _prefix_columns(df: DataFrame, side: str, key_cols: Sequence[str]) -> DataFrame:
    renames = {name: f"{side}_{name}" for name in df.columns if name not in key_cols}
    return df.withColumnsRenamed(renames).withColumn(f"in_{side}", F.lit(True))
