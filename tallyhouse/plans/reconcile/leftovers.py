"""Find unmatched rows and detect likely rekeyed or split operations among them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.functions.times import micros_between
from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.operators.timeline import RunningAggregate, TimeSlicer
from tallyhouse.plans.reconcile.matching import (
    ONLY_SOURCE,
    ONLY_TARGET,
    both,
    join_ledgers,
)
from tallyhouse.sources.inputs import LEDGER_VALUE_COLUMNS


def find_unmatched_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows whose id exists in only one ledger, with ``side`` indicating which."""
    return (
        join_ledgers(source, target)
        .filter(F.col("in_source") != F.col("in_target"))
        .select(
            "id",
            F.when(F.col("in_source"), ONLY_SOURCE)
            .otherwise(ONLY_TARGET)
            .alias("side"),
            *[
                F.coalesce(*both(name)).alias(name)
                for name in (*LEDGER_VALUE_COLUMNS, "load_dttm")
            ],
        )
    )


def find_rekeyed_pairs(
    source: DataFrame, target: DataFrame, max_gap: timedelta = timedelta(seconds=300)
) -> DataFrame:
    """Pair unmatched rows with the same user, type and amount that are mutually nearest in time.

    Each row is compared only with the previous and next candidate in its group, so the cost stays
    linear even for bursts of identical operations. Ties are broken by the smallest id.
    """
    group_cols = ["user_id", "operation_type", "amount"]
    unmatched_df = _get_non_null_unmatched_rows(source, target)
    ids_by_timestamp = unmatched_df.groupBy(*group_cols, "operation_date").agg(
        F.min(_column_for_side(ONLY_SOURCE, "id")).alias("source_id"),
        F.min(_column_for_side(ONLY_TARGET, "id")).alias("target_id"),
    )
    neighbour_aggs = {}
    for side in ("source", "target"):
        side_id = F.col(f"{side}_id")
        event = F.when(
            side_id.isNotNull(), F.struct("operation_date", side_id.alias("id"))
        )
        neighbour_aggs[f"{side}_before"] = RunningAggregate(F.max, event)
        neighbour_aggs[f"{side}_after"] = RunningAggregate(
            F.min, event, from_the_end=True
        )
    neighbours_df = TimeSlicer(unmatched_df, group_cols, "operation_date").running(
        ids_by_timestamp, **neighbour_aggs
    )

    nearest_source = _nearest_neighbour("source")
    nearest_target = _nearest_neighbour("target")
    candidate_pairs = F.stack(
        F.lit(2),
        *(F.col("source_id"), nearest_target["id"], nearest_target["gap"]),
        *(nearest_source["id"], F.col("target_id"), -nearest_source["gap"]),
    )
    pair_cols = ["source_id", "target_id", "user_id", "amount", "gap_microseconds"]
    return (
        neighbours_df.select(
            "user_id",
            "amount",
            candidate_pairs.alias("source_id", "target_id", pair_cols[-1]),
        )
        .dropna()
        .filter(F.abs("gap_microseconds") <= max_gap // timedelta(microseconds=1))
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("chosen_by"))
        .filter(F.col("chosen_by") == 2)
        .select(*pair_cols)
    )


def find_split_groups(source: DataFrame, target: DataFrame) -> DataFrame:
    """Find groups of three or more unmatched rows with equal source and target totals.

    Rows are grouped by user, type and timestamp. Groups are filtered on their totals first, so ids
    are collected only for those in the result.
    """
    group_cols = ["user_id", "operation_type", "operation_date"]
    unmatched_df = _get_non_null_unmatched_rows(source, target)
    balanced_groups = (
        unmatched_df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("members"),
            F.sum(_column_for_side(ONLY_SOURCE, "amount")).alias("source_total"),
            F.sum(_column_for_side(ONLY_TARGET, "amount")).alias("target_total"),
        )
        .filter(
            (F.col("members") >= 3) & (F.col("source_total") == F.col("target_total"))
        )
    )
    return (
        salted_join(
            unmatched_df,
            balanced_groups,
            HotKeys.of(unmatched_df, *group_cols),
            "semi",
            spread_by=["id"],
        )
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(_column_for_side(ONLY_SOURCE, "id"))).alias(
                "source_ids"
            ),
            F.sort_array(F.collect_list(_column_for_side(ONLY_TARGET, "id"))).alias(
                "target_ids"
            ),
            total(_column_for_side(ONLY_SOURCE, "amount")).alias("total_amount"),
        )
    )


def _get_non_null_unmatched_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return unmatched rows without nulls, materialized to avoid running the ledger join twice."""
    return materialize(
        find_unmatched_rows(source, target).drop("load_dttm").dropna()
    ).rows


def _column_for_side(side: str, column: str) -> Column:
    return F.when(F.col("side") == side, F.col(column))


def _nearest_neighbour(side: str) -> Column:
    """Return the closer of the previous and next rows on ``side``, as ``(distance, id, gap)``."""

    def build_candidate(neighbour: Column) -> Column:
        gap = micros_between(F.col("operation_date"), neighbour["operation_date"])
        fields = (
            F.abs(gap).alias("distance"),
            neighbour["id"].alias("id"),
            gap.alias("gap"),
        )
        return F.when(neighbour.isNotNull(), F.struct(*fields))

    return F.least(
        build_candidate(F.col(f"{side}_before")),
        build_candidate(F.col(f"{side}_after")),
    )
