"""Sync the target with the source and load the rows that then pass reconciliation."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.compare import DELETE, changes
from tallyhouse.operators.frames import literal_df
from tallyhouse.plans.reconcile.loading import load_clean_rows
from tallyhouse.plans.reconcile.matching import ONLY_SOURCE, ONLY_TARGET
from tallyhouse.run import Run
from tallyhouse.sources.inputs import LEDGER_VALUE_COLUMNS, SOURCE, STORE, TARGET
from tallyhouse.sources.spec import TEXT, TIME, TableSpec

REPAIR_LOG = TableSpec(
    "audit",
    "target_repairs",
    {
        "id": TEXT,
        "action": TEXT,
        **SOURCE.types_of(*LEDGER_VALUE_COLUMNS),
        "load_dttm": TIME,
    },
    key=("load_dttm", "id"),
    required=("load_dttm", "id"),
)
_PASS_COUNTS_SCHEMA = (
    "pass_number int, clean bigint, rejected bigint, only_source bigint, only_target bigint, "
    f"loaded_rows bigint, loaded_amount {TOTAL_TYPE}, store_rows bigint"
)


def compute_repairs(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the change set: inserts and updates with source values, deletes with target values."""
    value_cols = [
        F.when(F.col("in_new"), F.col(f"new_{name}"))
        .otherwise(F.col(f"old_{name}"))
        .alias(name)
        for name in LEDGER_VALUE_COLUMNS
    ]
    return changes(target, source, ["id"], LEDGER_VALUE_COLUMNS).select(
        "id", "action", *value_cols
    )


def repair_target(run: Run) -> DataFrame:
    """Write repairs to the audit log, then apply them in one upsert, so no change goes unlogged."""
    target = run.ledger(TARGET).writable()
    repairs = compute_repairs(run.read(SOURCE), target.read()).withColumn(
        "load_dttm", run.time
    )
    logged_repairs = run.table(REPAIR_LOG).upsert(repairs).rows
    target.upsert(logged_repairs, delete_where=F.col("action") == DELETE)
    return logged_repairs.drop("load_dttm")


def repair_and_reload(run: Run) -> DataFrame:
    """Load clean rows, repair the target and reload, returning control counts for both passes."""
    source_files = set(run.read(SOURCE).inputFiles())
    counts_before = _run_pass_with_counts(run)
    repair_target(run)
    counts_after = _run_pass_with_counts(run, checked_files=source_files)
    return literal_df(
        run.spark, [(1, *counts_before), (2, *counts_after)], _PASS_COUNTS_SCHEMA
    )


def _run_pass_with_counts(run: Run, checked_files: set[str] | None = None) -> tuple:
    """Run one load pass, collecting counts during the join and writes to avoid rescanning tables."""
    unmatched_metrics = Observation()
    staged, added = load_clean_rows(run, checked_files, unmatched_metrics)
    clean_count = staged.measures["clean"]
    return (
        clean_count,
        staged.row_count - clean_count,
        unmatched_metrics.get[ONLY_SOURCE],
        unmatched_metrics.get[ONLY_TARGET],
        added.row_count,
        added.measures["amount"],
        run.table(STORE).count(),
    )
