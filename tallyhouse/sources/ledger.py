"""A ledger that presents input files and the changes made by jobs as a single table.

Until a job first modifies it, the ledger is just its input table. After that, the warehouse keeps a
copy that also ingests later input files. Changes to the copy are recorded in a journal (changelog),
where ``sign`` is 1 for an insert and -1 for a retraction. The input files plus the journal always
add up to the ledger's current state, so streams and incremental aggregations consume those two.
"""

import json
import re
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import files
from tallyhouse.operators.frames import empty_df
from tallyhouse.operators.materialize import WriteResult, write_with_metrics
from tallyhouse.operators.narrowing import KeyBloomFilter, adaptive_lookup_join
from tallyhouse.sources.inputs import (
    LEDGER_COLUMNS,
    list_input_files,
    input_path,
    read_input,
    stream_files,
    stream_input,
)
from tallyhouse.sources.spec import TableSpec
from tallyhouse.sources.table import Table, ProgressCallback

_USER_GROUP_COLUMN = "user_group"


class ChangeSet(NamedTuple):
    """Signed rows a consumer has not processed. If ``whole``, a snapshot replacing its state."""

    rows: DataFrame
    whole: bool
    position: dict


class Ledger:
    """A ledger whose new copies are bucketed by id and split into ``user_groups`` partitions.

    Set ``is_extract`` for extracts of another system: replacing the input also replaces the copy.
    """

    def __init__(
        self,
        table: Table,
        input_dir: str,
        user_groups: int = 1,
        is_extract: bool = False,
    ):
        self.table, self._spec = table, table.spec
        self._input_dir = input_dir
        self._is_extract = is_extract
        self._spark = table.spark
        self._signed = f"{table.spec.schema}, sign int"
        self._groups = (table.progress or {}).get(
            "user_groups", 1 if table.exists else user_groups
        )
        if self._groups > 1:
            table.spec = _partition_by_user_group(table.spec)

    @property
    def changes(self) -> int:
        """The sequence number of the latest journal entry."""
        return self._state["changes"]

    @property
    def fingerprint(self) -> str:
        """A hash of the input file listing and table version, for change detection."""
        state = [self._input_files, self.table.version]
        return sha256(json.dumps(state, sort_keys=True).encode()).hexdigest()

    def read(self) -> DataFrame:
        """Return the current rows, including those from input files not yet ingested."""
        return self._rows().select(*LEDGER_COLUMNS)

    def history(self, users_df: DataFrame) -> DataFrame:
        """Return all rows for the given ``user_id`` values, scanning only their partitions."""
        df = self._rows()
        users_df = users_df.select("user_id").dropna()
        if self._groups > 1:
            groups = (
                self._grouped(users_df).select(_USER_GROUP_COLUMN).distinct().collect()
            )
            df = df.filter(
                F.col(_USER_GROUP_COLUMN).isin([group for (group,) in groups])
            )
        prefiltered_df = KeyBloomFilter(users_df)(df)
        matched_df = adaptive_lookup_join(
            prefiltered_df, users_df.distinct(), "user_id", "semi", spread_by=["id"]
        )
        return matched_df.select(*LEDGER_COLUMNS)

    def stream(
        self, files_per_batch: int | None, with_journal: bool = True
    ) -> DataFrame:
        """Stream the ledger as signed rows. Input files must be retained until processed."""
        self.catch_up()
        input_stream = stream_input(
            self._spark, self._input_dir, self._spec, files_per_batch
        )
        journal_glob = f"{self.table.path}/journal/{'*' if with_journal else 'none-*'}"
        journal_stream = stream_files(
            self._spark, journal_glob, self._signed, files_per_batch
        )
        return with_sign(input_stream, 1).unionByName(journal_stream)

    def journal(self, after: int) -> DataFrame:
        """Return the signed rows from journal entries with sequence numbers above ``after``."""
        self._file_entry()
        entry_paths = [
            self._entry(sequence_number)
            for sequence_number in range(after + 1, self.changes + 1)
        ]
        if not entry_paths:
            return empty_df(self._spark, self._signed)
        return self._spark.read.schema(self._signed).parquet(*entry_paths)

    def since(self, position: dict | None) -> ChangeSet | None:
        """Return the changes since an earlier ``ChangeSet.position``, or None if there are none."""
        self.catch_up()
        processed_files = self._listed_in(position["inputs"]) if position else {}
        if position and (processed_files, position["changes"]) == (
            self._input_files,
            self.changes,
        ):
            return None
        new_position = {"inputs": self._write_listing(), "changes": self.changes}
        if not position or processed_files.items() - self._input_files.items():
            return ChangeSet(with_sign(self.read(), 1), True, new_position)
        incoming_df = with_sign(
            self._read_files(self._input_files.keys() - processed_files.keys()), 1
        )
        return ChangeSet(
            incoming_df.unionByName(self.journal(position["changes"])),
            False,
            new_position,
        )

    def writable(self, first_load: Column | None = None) -> Table:
        """Return the warehouse copy with all input files ingested, creating it if needed.

        If ``first_load`` is given, a new copy is written in two loads, with matching rows first.
        """
        if not self.table.exists and first_load is not None:
            self.table.replace(self._rows().filter(first_load), self._state)
        elif not self._has_copy():
            self.table.replace(
                self._rows(), self._state | {"inputs": self._write_listing()}
            )
        self.catch_up()
        return self.table

    def catch_up(self) -> None:
        """Ingest new input files into the warehouse copy, if any. Existing ids are not updated."""
        self._file_entry()
        if not self._has_copy() or not (new_files := self._new_files()):
            return
        progress = self._state | {"inputs": self._write_listing()}
        if manifest_name := self._state["inputs"]:
            # Consumers of the input files count these duplicates, so retract them in the journal.
            incoming_df = self._read_files(
                new_files - self._listed_in(manifest_name).keys()
            )
            duplicates_df = incoming_df.join(
                self.table.rows_of(incoming_df.select("id")), "id", "semi"
            )
            progress |= self._draft_entry(with_sign(duplicates_df, -1))
        self.table.append(self._grouped(self._read_files(new_files)), progress)
        self._file_entry()

    def append(self, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Append rows with new ids and compute ``metrics`` over the inserted rows."""
        journal_callback = self._journaling(
            lambda inserted_df: with_sign(inserted_df, 1)
        )
        result = self.writable().append(
            self._grouped(rows), journal_callback, **metrics
        )
        self._file_entry()
        return result

    def correct(self, rows: DataFrame) -> WriteResult:
        """Upsert rows. The ``replaces`` struct holds the previous row, or null for an insert."""

        def build_changes(written_df: DataFrame) -> DataFrame:
            replaced_df = written_df.filter(F.isnotnull("replaces")).select(
                "id", "replaces.*"
            )
            return with_sign(written_df, 1).unionByName(with_sign(replaced_df, -1))

        extra_columns = [name for name in rows.columns if name not in LEDGER_COLUMNS]
        result = self.writable().upsert(
            self._grouped(rows), self._journaling(build_changes), keep=extra_columns
        )
        self._file_entry()
        return result

    @property
    def _state(self) -> dict:
        defaults = {"inputs": None, "changes": 0, "user_groups": self._groups}
        return defaults | (self.table.progress or {})

    @cached_property
    def _input_files(self) -> dict[str, str]:
        return list_input_files(self._spark, self._input_dir, self._spec)

    def _has_copy(self) -> bool:
        if self.table.exists and self._is_extract and self._input_files:
            return (
                self._listed_in(self._state["inputs"]).items()
                <= self._input_files.items()
            )
        return self.table.exists

    def _rows(self) -> DataFrame:
        if self._has_copy():
            df = self.table.read()
            new_files = self._new_files()
            if new_files:
                df = df.unionByName(
                    self._grouped(self.table.lacking(self._read_files(new_files)))
                )
            return df
        if not self._input_files:
            return self._grouped(read_input(self._spark, self._input_dir, self._spec))
        return self._grouped(self._read_files(self._input_files))

    def _grouped(self, rows: DataFrame) -> DataFrame:
        if self._groups == 1:
            return rows
        return rows.withColumn(
            _USER_GROUP_COLUMN, F.pmod(F.hash("user_id"), self._groups)
        )

    def _new_files(self) -> set[str]:
        ingested_files = self._listed_in(self._state["inputs"])
        return {path for path, _ in self._input_files.items() - ingested_files.items()}

    def _read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read only the given files, so a file arriving after the listing is not ingested twice."""
        escaped_paths = [
            re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path in sorted(paths)
        ]
        if not escaped_paths:
            return empty_df(self._spark, self._spec.schema)
        root = files.qualify_path(self._spark, input_path(self._input_dir, self._spec))
        options = {"basePath": root} if escaped_paths[0].startswith(f"{root}/") else {}
        reader = self._spark.read.schema(self._spec.schema).options(**options)
        return reader.parquet(*escaped_paths).select(*LEDGER_COLUMNS)

    def _write_listing(self) -> str:
        manifest_name = f"_inputs-{uuid4().hex}.json"
        files.write_text(
            self._spark,
            f"{self.table.path}/{manifest_name}",
            json.dumps(self._input_files),
        )
        return manifest_name

    def _listed_in(self, manifest_name: str | None) -> dict[str, str]:
        return (
            json.loads(
                files.read_text(self._spark, f"{self.table.path}/{manifest_name}")
            )
            if manifest_name
            else {}
        )

    def _entry(self, sequence_number: int) -> str:
        return f"{self.table.path}/journal/{sequence_number:010d}"

    def _journaling(
        self, build_changes: Callable[[DataFrame], DataFrame]
    ) -> ProgressCallback:
        return lambda result: self._state | self._draft_entry(
            build_changes(result.rows)
        )

    def _draft_entry(self, rows: DataFrame) -> dict:
        """Stage the next entry, hidden from streams. It commits once the table references it."""
        name = f"entry-{uuid4().hex}"
        result = write_with_metrics(rows, f"{self.table.path}/{name}")
        return {"changes": self.changes + 1, "entry": name} if result.row_count else {}

    def _file_entry(self) -> None:
        """Publish the latest entry to the journal if still staged, including after a crash."""
        if self.changes and not files.exists(self._spark, self._entry(self.changes)):
            staging_path = f"{self.table.path}/{self._state['entry']}"
            files.move(self._spark, staging_path, self._entry(self.changes))


def with_sign(rows: DataFrame, sign: int) -> DataFrame:
    """Select the ledger columns and add ``sign``: 1 for inserts, -1 for retractions."""
    return rows.select(*LEDGER_COLUMNS, F.lit(sign).alias("sign"))


def _partition_by_user_group(spec: TableSpec) -> TableSpec:
    return replace(
        spec,
        columns={**spec.columns, _USER_GROUP_COLUMN: "int"},
        partition_by=(_USER_GROUP_COLUMN,),
    )
