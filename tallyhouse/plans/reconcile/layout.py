"""Co-partitioned copies of both ledgers, bucketed by id."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.materialize import WriteResult
from tallyhouse.run import Run
from tallyhouse.session import run_concurrently
from tallyhouse.settings import Settings
from tallyhouse.sources.buckets import bucket_number
from tallyhouse.sources.inputs import SOURCE, TARGET
from tallyhouse.sources.spec import TableSpec
from tallyhouse.sources.table import Table

_LEDGERS = (SOURCE, TARGET)


def compute_partition_count(row_count: int, settings: Settings) -> int:
    """Return the number of full partitions, clamped between 1 and ``max_partitions``."""
    return max(
        1, min(row_count // settings.rows_per_partition, settings.max_partitions)
    )


def partitioned(ledger: TableSpec, num_partitions: int = 0) -> TableSpec:
    """Return the table spec for a ledger copy hash-bucketed by id, with a bucket number column."""
    name = f"{ledger.name}_by_id"
    columns = {"partition_number": "int", **ledger.columns}
    return replace(
        ledger, name=name, columns=columns, buckets=num_partitions, may_grow=False
    )


def read_current_copies(run: Run) -> list[DataFrame] | None:
    """Read both ledger copies, or return None if they are missing, stale or not co-partitioned."""
    tables = [run.table(partitioned(ledger)) for ledger in _LEDGERS]
    are_copartitioned = tables[0].spec.buckets == tables[1].spec.buckets > 0
    if are_copartitioned and [
        table.progress for table in tables
    ] == _get_ledger_fingerprints(run):
        return [table.read() for table in tables]
    return None


def write_partitioned_copies(run: Run, num_partitions: int) -> list[DataFrame]:
    """Overwrite the partitioned source and target copies and return them as DataFrames.

    Neither is published unless the written ids are non-null and unique in both.
    """

    def write_draft(ledger: TableSpec, table: Table) -> WriteResult:
        partition_number = bucket_number(ledger.key, num_partitions)
        draft = table.draft(
            run.read(ledger).withColumn("partition_number", partition_number)
        )
        ledger.check_key(draft.rows)
        return draft

    tables = [run.table(partitioned(ledger, num_partitions)) for ledger in _LEDGERS]
    fingerprints = _get_ledger_fingerprints(run)
    drafts = run_concurrently(
        run.spark, *[partial(write_draft, *pair) for pair in zip(_LEDGERS, tables)]
    )
    for table, draft, fingerprint in zip(tables, drafts, fingerprints, strict=True):
        table.publish(draft, fingerprint)
    return [table.read() for table in tables]


def _get_ledger_fingerprints(run: Run) -> list[str]:
    return [run.ledger(ledger).fingerprint for ledger in _LEDGERS]
