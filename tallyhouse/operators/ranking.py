"""Select the top rows per group, reducing each group before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans a row number with a constant limit as a window group limit, so each task shuffles at
    most ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def max_row_aggregates(*order_by: str) -> dict[str, Column]:
    """Return aggregates for a group's maximum row, comparing columns in order with nulls lowest."""
    max_row = F.max(F.struct(*order_by))
    return {name: max_row[name] for name in order_by}


def max_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's keys and maximum ``order_by`` tuple, which may use aliased expressions."""
    max_row = F.max(F.struct(*order_by)).alias("_winner")
    return df.groupBy(*group_cols).agg(max_row).select(*group_cols, "_winner.*")
