"""Skew-aware running aggregates per key, ordered by time.

A plain window sends all rows of a key to one task. Here the history of a hot key is split into
time slices of roughly equal size. Each slice is pre-aggregated, the partial aggregates provide each
slice's initial value, and the window then runs per slice. Running balances, version numbers, as-of
joins and nearest-neighbour searches are all built on this.

Rows with the same timestamp always land in the same slice. If one key may have very many rows at
the same timestamp, aggregate them first.
"""

from collections.abc import Callable, Sequence
from math import inf
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.materialize import cached
from tallyhouse.operators.skew import HotKeys, sample_for_skew
from tallyhouse.tuning import is_small

_TIMESTAMPS_PER_SLICE = 40


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of a value over the rows of a key.

    ``fold`` must give the same result when applied to its own partial aggregates, as ``F.sum``,
    ``F.min`` and ``F.max`` do. Express a count as a sum of ones, and the latest row as the maximum
    of a struct that starts with the timestamp. Including the current row also includes its ties.
    """

    fold: Callable[[str], Column]
    value: Column
    include_own_row: bool = True
    from_the_end: bool = False


class TimeSlicer:
    """Splits the rows of hot keys into time slices. Boundaries are sampled once and reused."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], time: str):
        self.keys, self.time = list(keys), time
        self.hot, self._cuts = HotKeys(tuple(keys)), []
        if not is_small(rows):
            with cached(sample_for_skew(rows.select(*keys, time))) as sample:
                self.hot = HotKeys.in_sample(sample, *keys)
                self._cuts = self._equal_cuts(sample) if self.hot else []

    def running(
        self,
        rows: DataFrame,
        tiebreakers: Sequence[str] = (),
        **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add one column per aggregate, ordered by time (nulls first) and then ``tiebreakers``."""
        rows = rows.withColumns({name: agg.value for name, agg in aggregates.items()})
        order_by = [self.time, *tiebreakers]
        if not self._cuts:
            return rows.withColumns(
                _build_window_aggregates(aggregates, self.keys, order_by)
            )

        sliced = self._slice(rows)
        slice_key = [*self.keys, "_slice"]
        partial_aggs = (
            sliced.filter(self.hot.flag())
            .groupBy(*slice_key)
            .agg(*[agg.fold(name).alias(name) for name, agg in aggregates.items()])
        )
        # Prepend a seed row to each slice, holding the aggregate of all preceding slices.
        preceding_aggs = {
            name: agg._replace(include_own_row=False)
            for name, agg in aggregates.items()
        }
        seed_rows = partial_aggs.withColumns(
            _build_window_aggregates(preceding_aggs, self.keys, ["_slice"])
        )
        return (
            union_all([sliced, seed_rows.withColumn("_opening", F.lit(True))])
            .withColumns(
                _build_window_aggregates(
                    aggregates, slice_key, order_by, F.desc_nulls_last("_opening")
                )
            )
            .filter(F.isnull("_opening"))
            .drop("_slice", "_opening")
        )

    def _position(self) -> Column:
        return F.when(self.hot.flag(), epoch_micros(F.col(self.time)).cast("double"))

    def _equal_cuts(self, sample: DataFrame) -> list[float]:
        """Estimate slice boundaries as quantiles of a few dozen hot-key timestamps per slice."""
        sample_size = _TIMESTAMPS_PER_SLICE * self.hot.slices
        positions = sample.select(self._position().alias("position")).dropna()
        downsampled = positions.sample(
            min(1.0, sample_size / self.hot.sampled_rows), seed=1
        )
        timestamps = sorted(position for (position,) in downsampled.collect())
        step = max(1, len(timestamps) // self.hot.slices)
        return sorted(set(timestamps[step::step]))

    def _slice(self, rows: DataFrame) -> DataFrame:
        """Assign slice ids by binary search. Null timestamps and non-hot keys go to slice 0."""
        splits = [-inf, *self._cuts, inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="_slice")
        with_position = rows.withColumn(
            "_position", F.coalesce(self._position(), F.lit(-inf))
        )
        return bucketizer.transform(with_position).drop("_position")


def _build_window_aggregates(
    aggregates: dict[str, RunningAggregate],
    keys: list[str],
    order_by: list[str],
    *sort_prefix: Column
) -> dict[str, Column]:
    def build_window(agg: RunningAggregate) -> WindowSpec:
        direction = F.desc_nulls_last if agg.from_the_end else F.asc_nulls_first
        window = Window.partitionBy(*keys).orderBy(
            *sort_prefix, *map(direction, order_by)
        )
        if agg.include_own_row:
            return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    return {
        name: agg.fold(name).over(build_window(agg)) for name, agg in aggregates.items()
    }
