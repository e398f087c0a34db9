"""Incrementally refresh the stored totals without shuffling the operational store.

A companion table holds sums per user and day, hash-bucketed by user. Each store row is added to it
once, on arrival. A refresh looks up the affected users in their buckets and shuffles only their
sums. This limits skew: even a user with a third of all rows has just one sum per day and load.
"""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.totals import periods, schedule
from tallyhouse.plans.totals.periods import SUM_COLUMNS, TOTALS
from tallyhouse.run import Run
from tallyhouse.settings import Settings
from tallyhouse.sources.inputs import STORE
from tallyhouse.sources.ledger import with_sign
from tallyhouse.sources.spec import TableSpec
from tallyhouse.sources.table import Table

_USER_DAY_KEY = ("user_id", "operation_date")

DAY_SUMS = TableSpec(
    "agg",
    "user_day_sums",
    TOTALS.types_of(*_USER_DAY_KEY) | SUM_COLUMNS,
    required=("user_id",),
    bucket_by=("user_id",),
)


class TotalsRefresher:
    """Maintains a warehouse's totals from a snapshot of its store taken at construction time.

    Every write records a checkpoint per period type: the last run time (the watermark) and the
    last processed entry in the store's journal. The next run resumes from that checkpoint.
    """

    def __init__(self, run: Run):
        self._run, self._store = run, run.ledger(STORE)
        self._store.catch_up()
        self.table = run.table(TOTALS, STORE)

    def last_run(self, settings: Settings) -> datetime | None:
        """Return the earliest watermark recorded for the ``period_types``, if any."""
        run_times = [
            checkpoint["run"]
            for checkpoint in self._done(settings)
            if checkpoint["run"]
        ]
        return min(map(datetime.fromisoformat, run_times), default=None)

    def start(self, settings: Settings) -> None:
        """Initialize the watermark if unset, so that a delayed first refresh misses no rows."""
        if not self.last_run(settings):
            self.table.mark(self._progress(settings, settings.recent_since))

    def rebuild(self, settings: Settings, as_of_run_time: bool = False) -> DataFrame:
        """Overwrite the table with the totals of all users and return them."""
        ledger_df = self._ledger
        if as_of_run_time:
            ledger_df = periods.filter_loaded_as_of(ledger_df, settings.run_time)
        totals_df = periods.compute_period_totals(ledger_df, settings.period_types)
        progress = self._progress(settings, settings.run_time)
        progress = {
            period_type: progress[period_type] for period_type in settings.period_types
        }
        return self.table.replace(
            _add_update_timestamp(totals_df, settings), progress
        ).rows

    def refresh(self, settings: Settings, as_of_run_time: bool = False) -> DataFrame:
        """Upsert and return the totals affected by recently loaded rows or journaled changes.

        Totals are overwritten rather than incremented, so runs can safely overlap or be repeated.
        """
        last_run = self.last_run(settings) or settings.run_time
        since = schedule.extend_load_period(settings, last_run).recent_since
        recent_df = self._ledger.filter(F.col("load_dttm") >= timestamp_literal(since))
        future_df = None
        if as_of_run_time:
            is_future = F.col("load_dttm") > timestamp_literal(settings.run_time)
            recent_df, future_df = recent_df.filter(~is_future), recent_df.filter(
                is_future
            )
        totals_df = self._recomputed(settings, recent_df, future_df)
        return self._upsert(totals_df, settings, max(last_run, settings.run_time))

    def follow_changes(self, settings: Settings) -> DataFrame:
        """Upsert and return only the totals affected by journaled inserts and replacements."""
        return self._upsert(
            self._recomputed(settings), settings, self.last_run(settings)
        )

    def _recomputed(
        self,
        settings: Settings,
        recent_df: DataFrame | None = None,
        future_df: DataFrame | None = None,
    ) -> DataFrame:
        """Recompute period sums for users with changed or recently loaded rows.

        ``refresh_scope`` selects either all periods of those users or only the affected ones.
        """
        changes_df = self._store.journal(
            after=min(checkpoint["changes"] for checkpoint in self._done(settings))
        )
        affected_df = (
            changes_df if recent_df is None else union_all([changes_df, recent_df])
        )
        users_df = affected_df.select("user_id").dropna().distinct()
        # A retracted row's day may have no sum left. A zero placeholder gets its total deleted.
        placeholders_df = changes_df.filter("sign < 0").selectExpr(
            "user_id", "date(operation_date)", "0 AS row_count"
        )
        daily_dfs = [self._day_sums.rows_of(users_df), placeholders_df]
        if future_df is not None:
            daily_dfs.append(
                periods.to_sum_deltas(with_sign(future_df, -1)).join(
                    users_df, "user_id", "semi"
                )
            )
        exploded_df = periods.explode_periods(
            union_all(daily_dfs), settings.period_types
        )
        sums_df = periods.aggregate_sums(exploded_df, *TOTALS.key)
        if settings.refresh_scope == "user":
            return sums_df
        affected_periods_df = periods.explode_periods(
            affected_df, settings.period_types
        )
        keys_df = affected_periods_df.select(
            F.struct(*TOTALS.key).alias("touched")
        ).distinct()
        return sums_df.join(keys_df, F.struct(*TOTALS.key) == F.col("touched"), "semi")

    @cached_property
    def _ledger(self) -> DataFrame:
        return self._store.read()

    @cached_property
    def _day_sums(self) -> Table:
        table = self._run.table(DAY_SUMS, STORE)
        if increment := self._store.since(table.progress):
            write = table.replace if increment.whole else table.append
            write(
                periods.aggregate_sums(
                    periods.to_sum_deltas(increment.rows), *_USER_DAY_KEY
                ),
                increment.position,
            )
        return table

    def _upsert(
        self, totals_df: DataFrame, settings: Settings, watermark: datetime | None
    ) -> DataFrame:
        progress = self._progress(settings, watermark)
        is_empty = periods.is_empty_period()
        upsert_result = self.table.upsert(
            _add_update_timestamp(totals_df, settings), progress, delete_where=is_empty
        )
        return upsert_result.rows.filter("NOT _deleted").select(*TOTALS.columns)

    def _done(self, settings: Settings) -> list[dict]:
        progress = self.table.progress or {}
        initial_checkpoint = {"run": None, "changes": 0}
        return [
            progress.get(period_type, initial_checkpoint)
            for period_type in settings.period_types
        ]

    def _progress(self, settings: Settings, watermark: datetime | None) -> dict:
        checkpoint = {
            "run": watermark and watermark.isoformat(),
            "changes": self._store.changes,
        }
        return (self.table.progress or {}) | dict.fromkeys(
            settings.period_types, checkpoint
        )


def _add_update_timestamp(totals_df: DataFrame, settings: Settings) -> DataFrame:
    return totals_df.withColumn("update_dttm", timestamp_literal(settings.run_time))
