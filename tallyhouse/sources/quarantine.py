"""Route validated rows: accepted rows to their table, rejected rows to a quarantine table."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import REJECT_REASON_COLUMN, accepted, rejected
from tallyhouse.operators.frames import empty_df
from tallyhouse.operators.materialize import (
    WriteResult,
    observe_metrics,
    write_with_metrics,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.table import Table

log = logging.getLogger(__name__)


class RoutedDraft(NamedTuple):
    """Staged writes for a table and its quarantine, not visible until published."""

    table: Table
    quarantine: Table
    loaded: WriteResult
    set_aside: WriteResult

    def publish(self) -> None:
        self.quarantine.publish(self.set_aside)
        self.table.publish(self.loaded)


def route(
    screened: DataFrame, table: Table, quarantine: Table, **measures: Column
) -> RoutedDraft:
    """Stage both tables in a single pass, so the scan and validation joins run only once.

    ``screened`` has the columns of both tables. Quarantine-only columns are null for accepted rows.
    Rejected rows stay in the table's folder and the quarantine references them, so no data is moved.
    ``measures`` are aggregated over all rows and returned with the ``loaded`` result.
    """
    is_rejected = F.isnotnull(REJECT_REASON_COLUMN)
    quarantine_only_columns = {
        name: F.when(is_rejected, F.col(name))
        for name in quarantine.spec.columns
        if name not in table.spec.columns
    }
    flagged_df = screened.withColumns(
        {**quarantine_only_columns, "rejected": is_rejected}
    )
    result = write_with_metrics(
        table.spec.conform(flagged_df, *quarantine_only_columns, "rejected"),
        table.new_folder(),
        ["rejected"],
        rejections=F.count(REJECT_REASON_COLUMN),
        **measures,
    )
    rejected_count = result.measures["rejections"]
    rejected_folder = f"{result.folder}/rejected=true"
    loaded = _make_write_result(
        table, f"{result.folder}/rejected=false", result.row_count - rejected_count
    )
    loaded.measures.update({name: result.measures[name] for name in measures})
    log.info(
        "%s: %d rows written, %d rejected",
        table.spec.full_name,
        loaded.row_count,
        rejected_count,
    )
    return RoutedDraft(
        table,
        quarantine,
        loaded,
        _make_write_result(quarantine, rejected_folder, rejected_count),
    )


def load_accepted(
    screened: DataFrame,
    load_fn: Callable[..., WriteResult],
    quarantine: Table,
    **measures: Column,
) -> WriteResult:
    """Overwrite the quarantine with the rejected rows while ``load_fn`` loads the accepted rows.

    Any ``measures`` are aggregated over all rows during the quarantine write. In that case,
    ``load_fn`` runs after that write and receives their values as keyword arguments.
    """
    if measures:
        observed_df, observation = observe_metrics(screened, **measures)
        quarantine.replace(rejected(observed_df))
        return load_fn(
            accepted(screened), **{name: observation.get[name] for name in measures}
        )
    loaded, _ = run_concurrently(
        quarantine.spark,
        lambda: load_fn(accepted(screened)),
        lambda: quarantine.replace(rejected(screened)),
    )
    return loaded


def _make_write_result(table: Table, folder: str, row_count: int) -> WriteResult:
    spark, schema = table.spark, table.spec.schema
    df = (
        spark.read.schema(schema).parquet(folder)
        if row_count
        else empty_df(spark, schema)
    )
    return WriteResult(folder, df, {"row_count": row_count})
