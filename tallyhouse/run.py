"""Context for a single job run: its Spark session, inputs, settings and warehouse."""

from dataclasses import replace
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.files import new_scratch_dir, get_size_bytes
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.constraints import REJECT_REASON_COLUMN
from tallyhouse.settings import Settings
from tallyhouse.sources.buckets import compute_bucket_count_unless_small
from tallyhouse.sources.inputs import (
    SOURCE,
    STORE,
    TARGET,
    has_input,
    input_path,
    read_input,
    stream_input,
)
from tallyhouse.sources.ledger import Ledger
from tallyhouse.sources.spec import TEXT, TableSpec
from tallyhouse.sources.table import Table


class Run:
    """Table access for a run. Inputs are read-only; all writes go to the warehouse directory."""

    def __init__(self, spark: SparkSession, input_dir: str, settings: Settings):
        self.spark = spark
        self.input_dir = str(input_dir)
        self.settings = settings
        self._warehouse_dir = settings.warehouse_dir
        self._lock = Lock()

    @property
    def time(self) -> Column:
        """The run time as a timestamp literal, for audit columns."""
        return timestamp_literal(self.settings.run_time)

    @property
    def warehouse_dir(self) -> str:
        """The configured warehouse directory, or a lazily allocated scratch directory."""
        with self._lock:
            self._warehouse_dir = self._warehouse_dir or new_scratch_dir(
                self.spark, "warehouse"
            )
            return self._warehouse_dir

    @property
    def shared_settings(self) -> Settings:
        """Settings that let other jobs share this run's warehouse."""
        return replace(self.settings, warehouse_dir=self.warehouse_dir)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an input table, falling back to the warehouse table if the input is missing.

        The store and target ledgers include all changes that jobs have applied to them.
        """
        if self.has_stored(spec):
            if spec in (STORE, TARGET):
                return self.ledger(spec).read()
            if not has_input(self.spark, self.input_dir, spec):
                return self.table(spec).read()
        return read_input(self.spark, self.input_dir, spec)

    def stream(self, spec: TableSpec) -> DataFrame:
        return stream_input(
            self.spark, self.input_dir, spec, self.settings.files_per_batch
        )

    def read_store(self) -> DataFrame:
        return self.read(STORE)

    def ledger(self, spec: TableSpec) -> Ledger:
        """Open an input ledger to modify it or consume its changes."""
        table = self.table(
            replace(spec, buckets=self.settings.ledger_buckets), spec, SOURCE
        )
        if spec is STORE:
            return Ledger(table, self.input_dir, self.settings.user_groups)
        return Ledger(table, self.input_dir, is_extract=True)

    def table(self, spec: TableSpec, *input_specs: TableSpec) -> Table:
        """Open a warehouse table. An unset bucket count is derived from its largest input."""
        table = Table(
            self.spark, f"{self.warehouse_dir}/{spec.layer}/{spec.name}", spec
        )
        if input_specs and not table.spec.buckets:
            num_buckets = compute_bucket_count_unless_small(
                self.spark, max(map(self.input_size, input_specs))
            )
            table.spec = replace(spec, buckets=num_buckets)
        return table

    def input_size(self, spec: TableSpec) -> int:
        return get_size_bytes(self.spark, input_path(self.input_dir, spec))

    def has_stored(self, spec: TableSpec) -> bool:
        return bool(self._warehouse_dir) and self.table(spec).exists

    def quarantine(
        self, source: TableSpec, target: TableSpec, label: str | None = None
    ) -> Table:
        """Open the quarantine table for ``source`` rows that ``target`` rejects, per run time."""
        label = label or f"{self.settings.run_time:%Y%m%dT%H%M%S}"
        name = f"{target.name}/{source.name}-{label}"
        return self.table(
            TableSpec(
                "quarantine", name, {**source.columns, REJECT_REASON_COLUMN: TEXT}
            )
        )
