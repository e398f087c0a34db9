"""Streaming ingestion and reconciliation of ledger rows, keyed by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import accepted, rejected, with_reject_reason
from tallyhouse.operators.ranking import max_row_aggregates
from tallyhouse.plans.reconcile.controls import SIDES
from tallyhouse.plans.reconcile.matching import (
    ONLY_SOURCE,
    ONLY_TARGET,
    Comparison,
    both,
    join_ledgers,
)
from tallyhouse.plans.store import deliveries
from tallyhouse.run import Run
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import LANDING_LEDGER, LEDGER_COLUMNS, SOURCE
from tallyhouse.sources.spec import COUNT, TEXT, TableSpec
from tallyhouse.streaming.runner import BatchHandler
from tallyhouse.streaming.sinks import append_once, has_batch, merge_batch_idempotently

INGESTED = TableSpec(
    "live",
    "ledger",
    {**LEDGER_COLUMNS, "deliveries": COUNT},
    key=("id",),
    required=("id",),
)


def make_ingest_handler(run: Run) -> BatchHandler:
    """Build a handler that keeps the latest valid record and a delivery count for each id."""
    table = run.table(INGESTED, LANDING_LEDGER)
    quarantine = run.quarantine(LANDING_LEDGER, INGESTED, "stream")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = with_reject_reason(batch_df, deliveries.id_validation_rules())
        accepted_df = deliveries.normalize_uuids(accepted(validated_df)).withColumn(
            "deliveries", F.lit(1)
        )
        latest_aggs = max_row_aggregates(*deliveries.PRECEDENCE_COLUMNS)
        run_concurrently(
            run.spark,
            lambda: merge_batch_idempotently(
                table,
                accepted_df,
                batch_id,
                deliveries=F.sum("deliveries"),
                **latest_aggs,
            ),
            lambda: append_once(quarantine, rejected(validated_df), batch_id),
        )

    return process_batch


def get_compared_columns(comparison: Comparison) -> list[str]:
    """Return the ledger columns used by a comparison."""
    return sorted({comparison.measure, *comparison.fields})


def make_status_spec(comparison: Comparison) -> TableSpec:
    """Build the table spec for each id's status and the compared values from both ledgers."""
    value_columns = {
        f"{side}_{name}": LEDGER_COLUMNS[name]
        for side in SIDES
        for name in get_compared_columns(comparison)
    }
    return TableSpec(
        "live",
        "reconciliation",
        {"id": TEXT, "status": TEXT, **value_columns},
        key=("id",),
        required=("id", "status"),
        partition_by=("status",),
    )


def reconcile(run: Run, comparison: Comparison) -> BatchHandler:
    """Build a handler that updates each id's status from rows tagged with their ``ledger``.

    An id appears once per ledger, so a matched id is final. Each batch is therefore joined only to
    the stored rows that are still unmatched, which have their own partitions in the table. Unlike
    a stream-stream join, this needs no limit on how late the matching row can arrive.
    """
    status_table = run.table(make_status_spec(comparison), SOURCE)
    value_columns = get_compared_columns(comparison)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(status_table, batch_id):
            return
        existing_df = status_table.read(at_least=batch_df.select("id"))

        def get_candidates(side: str, unmatched_status: str) -> DataFrame:
            new_df = batch_df.filter(F.col("ledger") == side).select(
                "id", *value_columns, F.lit(True).alias("is_new")
            )
            unmatched_df = existing_df.filter(
                F.col("status") == unmatched_status
            ).select("id", *[f"{side}_{name}" for name in value_columns], F.lit(False))
            return new_df.union(unmatched_df)

        joined_df = join_ledgers(
            get_candidates("source", ONLY_SOURCE), get_candidates("target", ONLY_TARGET)
        )
        source_is_new, target_is_new = both("is_new")
        changed_df = joined_df.filter(source_is_new | target_is_new)
        status_table.upsert(
            changed_df.withColumn("status", comparison.status()), batch_id
        )

    return process_batch
