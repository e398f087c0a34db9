"""Stage reconciled rows and load them into the operational store."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.functions.money import PERCENT_TYPE, total_or_zero
from tallyhouse.operators.materialize import WriteResult
from tallyhouse.plans.reconcile.layout import read_current_copies
from tallyhouse.plans.reconcile.matching import Comparison, reconcile
from tallyhouse.run import Run
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import LEDGER_VALUE_COLUMNS, SOURCE, STORE, TARGET
from tallyhouse.sources.spec import TEXT, TIME, TableSpec

log = logging.getLogger(__name__)

STAGE = TableSpec(
    "stage",
    "tb_operations_result",
    {
        **SOURCE.types_of("id", *LEDGER_VALUE_COLUMNS),
        "tolerance": PERCENT_TYPE,
        "diff": TEXT,
        "load_dttm": TIME,
        "is_clean": "boolean",
    },
    key=("id",),
    required=("id",),
)


class LoadResult(NamedTuple):
    """Write results for the staged rows (``clean`` metric) and appended rows (``amount`` metric)."""

    staged: WriteResult
    added: WriteResult


def stage(
    run: Run,
    checked_files: set[str] | None = None,
    unmatched_metrics: Observation | None = None,
) -> WriteResult:
    """Validate both ledgers' primary keys, then overwrite the staging table with the matched rows.

    Validation runs first because an id duplicated in both ledgers would fan out in the join.
    Up-to-date partitioned copies are already validated and join without a shuffle. Validation is
    also skipped for a ledger whose input files equal the ``checked_files`` of an earlier pass.

    ``unmatched_metrics`` collects the unmatched id counts, as in ``reconcile``.
    """
    ledgers = read_current_copies(run)
    if not ledgers:
        ledgers = run.read(SOURCE), run.read(TARGET)
        key_checks = [
            partial(spec.check_key, df)
            for spec, df in zip((SOURCE, TARGET), ledgers, strict=True)
            if checked_files is None or checked_files != set(df.inputFiles())
        ]
        run_concurrently(run.spark, *key_checks)
    matched_df = reconcile(*ledgers, Comparison.of(run.settings), unmatched_metrics)
    table = run.table(STAGE)
    if unmatched_metrics:
        # Observed counts are exact only if no shuffle follows, so drop any bucketing from compaction.
        table.spec = STAGE
    return table.replace(
        matched_df.withColumn("load_dttm", run.time), clean=F.count_if("is_clean")
    )


def load_clean_rows(
    run: Run,
    checked_files: set[str] | None = None,
    unmatched_metrics: Observation | None = None,
) -> LoadResult:
    """Stage the matched rows and append the clean ones that are not already in the store."""
    store = run.ledger(STORE)
    staged, _ = run_concurrently(
        run.spark, lambda: stage(run, checked_files, unmatched_metrics), store.writable
    )
    added = store.append(staged.rows.filter("is_clean"), amount=total_or_zero("amount"))
    log.info(
        "%d ids matched, %d clean rows added to the store",
        staged.row_count,
        added.row_count,
    )
    return LoadResult(staged, added)
