"""Parquet tables with atomic commits.

Plain Parquet has no ``MERGE``, and an interrupted overwrite loses the table. Each change is
therefore written to a new Parquet folder, then committed with a new manifest that lists the table's
folders. A job that fails before the commit leaves the table unchanged, and files are never
overwritten or deleted.

Appends and upserts write only the changed rows. Upserts are merged on read with an anti join, which
avoids shuffling a bucketed table. Upsert and append folders are compacted once enough of them
accumulate.
"""

import logging
import math
import posixpath
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import files
from tallyhouse.functions.rules import first_matching_rule
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.frames import empty_df, union_all
from tallyhouse.operators.materialize import WriteResult, write_with_metrics
from tallyhouse.operators.narrowing import KeyBloomFilter, estimate_broadcast_size
from tallyhouse.sources.buckets import (
    find_buckets_for_keys,
    compute_bucket_count_unless_small,
    read_buckets,
    write_buckets,
)
from tallyhouse.sources.manifest import DataFolder, Manifest, Progress
from tallyhouse.sources.spec import TableSpec
from tallyhouse.tuning import BROADCAST_BYTES

log = logging.getLogger(__name__)

MAX_PENDING_UPSERTS = 8
# Compact this many similarly sized append folders into one, which limits write amplification.
FOLDERS_PER_MERGE = 8
# Rewrite the base data only once pending upserts reach this fraction of its row count.
REWRITE_THRESHOLD = 0.25

# Called with a staged write just before the commit; returns the progress to commit with it.
ProgressCallback = Callable[[WriteResult], Progress]


class Table:
    """A snapshot of a table taken when it was opened, plus the changes made through this object.

    Write methods enforce the not-null and length constraints and return the written rows, with any
    ``measures`` aggregated over them during the write. Their ``progress`` is committed atomically
    with the data, so a restarted writer knows exactly what it has processed. If ``spec`` sets no
    bucket count, the stored count is used.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self._manifest = Manifest.newest(spark, self.path)
        self.spec = replace(
            spec, buckets=spec.buckets or self._manifest.spec.get("buckets", 0)
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the spec stored in its latest manifest."""
        stored_spec = Manifest.newest(spark, path).spec
        if not stored_spec:
            raise FileNotFoundError(f"there is no table in {path}")
        fields = {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in stored_spec.items()
        }
        return cls(spark, path, TableSpec(**fields))

    @property
    def version(self) -> int:
        return self._manifest.version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def progress(self) -> Progress:
        return self._manifest.progress

    @property
    def size(self) -> int:
        """The total size of the table's active folders, in bytes."""
        active_folders = self._manifest.settled + self._manifest.upserts
        return sum(
            files.get_size_bytes(self.spark, f"{self.path}/{folder.name}")
            for folder in active_folders
        )

    def count(self) -> int:
        """Return the current row count, scanning the data only if upserts are pending."""
        return (
            self.read().count()
            if self._manifest.upserts
            else _total_row_count(self._manifest.settled)
        )

    def read(
        self, at_least: DataFrame | None = None, key_count: int | None = None
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet.

        ``at_least`` holds a subset of the key columns. Rows that do not match it may be pruned at
        the scan, which keeps them out of the downstream shuffle. An estimated ``key_count`` saves
        a pass over those keys.
        """
        key_filter, bucket_ids = self._narrowing(at_least, key_count)
        rows = key_filter(self._scan(self._manifest.settled, bucket_ids))
        if upserts := self._manifest.upserts:
            upserts_df = key_filter(self._scan_upserts(bucket_ids))
            keys = upserts_df.select(*self.spec.key)
            join_condition = self.spec.same_key
            if sum(folder.key_bytes for folder in upserts) <= BROADCAST_BYTES.of(
                self.spark
            ):
                keys = F.broadcast(keys)
            elif self.spec.buckets:
                join_condition = self.spec.same_key_in_bucket
            unchanged_df = rows.join(keys, join_condition(rows, keys), "anti")
            rows = unchanged_df.unionByName(
                self._latest(upserts_df).filter("_deleted IS NOT TRUE")
            )
        return rows.select(*self.spec.columns)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return only the current rows that match a row of ``keys`` on all of its columns."""
        rows = self.read(at_least=keys)
        is_exact = self.spec.buckets and tuple(keys.columns) == self.spec.bucket_key
        return rows if is_exact else rows.join(keys, keys.columns, "semi")

    def draft(
        self, rows: DataFrame, keep: Sequence[str] = (), **measures: Column
    ) -> WriteResult:
        """Stage rows in a new folder without committing it to the table."""
        spec = self.spec
        conformed_df = self.spec.conform(rows, *keep)
        folder = self.new_folder()
        measures["fault"] = F.min(first_matching_rule(spec.faults()))
        if spec.buckets:
            result = write_buckets(conformed_df, folder, spec, **measures)
        else:
            result = write_with_metrics(
                conformed_df, folder, spec.partition_by, **measures
            )
        if result.measures["fault"]:
            raise ConstraintViolation(f"{spec.full_name}: {result.measures['fault']}")
        log.info("%s: %d rows written", spec.full_name, result.row_count)
        return result

    def publish(
        self, staged_write: WriteResult, progress: Progress = None
    ) -> WriteResult:
        """Commit a staged write, replacing the table's contents."""
        self._commit(progress, settled=self._listed(staged_write), upserts=())
        return staged_write

    def replace(
        self, rows: DataFrame, progress: Progress = None, **measures: Column
    ) -> WriteResult:
        """Replace the table's contents with ``rows``."""
        return self.publish(self.draft(rows, **measures), progress)

    def append(
        self,
        rows: DataFrame,
        progress: Progress | ProgressCallback = None,
        *,
        key_count: int | None = None,
        **measures: Column,
    ) -> WriteResult:
        """Append rows. If the table has a key, skip rows whose key already exists."""
        rows = self.lacking(rows, key_count)
        if self._manifest.upserts:
            # A pending upsert may have deleted one of the keys, so these rows must apply after it.
            return self.upsert(rows, progress, **measures)
        result = self.draft(rows, **measures)
        progress = progress(result) if callable(progress) else progress
        self._commit(progress, settled=self._manifest.settled + self._listed(result))
        self._fold_appends()
        return result

    def lacking(self, rows: DataFrame, key_count: int | None = None) -> DataFrame:
        """Return the rows whose key is not in the table. See ``read`` for ``key_count``."""
        if not (self.spec.key and self.exists):
            return rows
        # Pending upserts prevent a bucketed join, so in that case pre-filter the existing rows.
        use_bucketed_join = self.spec.buckets and not self._manifest.upserts
        existing_df = self.read(
            None if use_bucketed_join else rows.select(*self.spec.key), key_count
        )
        join_condition = (
            self.spec.same_key_in_bucket if use_bucketed_join else self.spec.same_key
        )
        return rows.join(existing_df, join_condition(rows, existing_df), "anti")

    def upsert(
        self,
        rows: DataFrame,
        progress: Progress | ProgressCallback = None,
        *,
        delete_where: Column | None = None,
        keep: Sequence[str] = (),
        **measures: Column,
    ) -> WriteResult:
        """Upsert rows, at most one per key, and delete the keys of those matching ``delete_where``.

        ``keep`` lists extra columns that describe the change. They are returned with the result,
        along with ``key_bytes``, the estimated broadcast size of the keys.
        """
        if not self.spec.key:
            raise ValueError(f"{self.spec.full_name} has no key to upsert by")
        measures["key_bytes"] = estimate_broadcast_size(rows.select(*self.spec.key))
        if delete_where is not None:
            rows = rows.withColumn("_deleted", delete_where)
            keep = [*keep, "_deleted"]
            measures["deletions"] = F.count_if("_deleted")
        result = self.draft(rows, keep, **measures)
        progress = progress(result) if callable(progress) else progress
        table_is_empty = not (self._manifest.settled or self._manifest.upserts)
        if table_is_empty and not result.measures.get("deletions"):
            return self.publish(result, progress)
        self._commit(progress, upserts=self._manifest.upserts + self._listed(result))
        if len(self._manifest.upserts) >= MAX_PENDING_UPSERTS:
            self._fold_upserts()
        return result

    def mark(self, progress: Progress) -> None:
        """Commit progress without changing any data."""
        self._commit(progress)

    def compact(self) -> WriteResult:
        """Rewrite the table as one folder, which any Parquet reader can use directly.

        The bucket count is increased if the table has outgrown it.
        """
        target_buckets = compute_bucket_count_unless_small(self.spark, self.size)
        if (
            self.spec.bucket_key
            and self.spec.may_grow
            and target_buckets > 2 * self.spec.buckets
        ):
            self.spec = replace(self.spec, buckets=target_buckets)
        return self.replace(self.read())

    def new_folder(self) -> str:
        """Return a unique folder path for the next staged write."""
        return f"{self.path}/{self._next_prefix()}-{uuid4().hex[:12]}"

    def unused_folders(self) -> list[str]:
        """List folders left by earlier versions and failed writes, for a retention job to delete.

        Partitions of rejected rows written alongside the table's data belong to a quarantine and
        are excluded.
        """
        active_folders = self._manifest.settled + self._manifest.upserts
        unused = set(files.list_names(self.spark, f"{self.path}/write=*"))
        unused -= {folder.name.partition("/")[0] for folder in active_folders}
        folders = [
            f"{self.path}/{name}"
            for name in sorted(unused)
            if name < self._next_prefix()
        ]
        exists = partial(files.exists, self.spark)
        deletable_paths = [
            f"{path}/rejected=false" if exists(f"{path}/rejected=true") else path
            for path in folders
        ]
        return list(filter(exists, deletable_paths))

    def _narrowing(
        self, keys: DataFrame | None, key_count: int | None
    ) -> tuple[Callable, list[int] | None]:
        """Return a row pre-filter for ``keys``, and their bucket ids if they span few buckets."""
        bucket_columns = list(self.spec.bucket_key)
        if keys is None or not self.exists:
            return (lambda rows: rows), None
        if not (self.spec.buckets and set(bucket_columns) <= set(keys.columns)):
            return KeyBloomFilter(keys, key_count), None
        distinct_keys = keys.select(bucket_columns).distinct()
        return (
            lambda rows: rows.join(distinct_keys, bucket_columns, "semi")
        ), find_buckets_for_keys(keys, self.spec)

    def _scan(
        self, folders: Sequence[DataFolder], bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        spark = self.spark
        spec = self.spec
        schema = f"{self.spec.schema}, _deleted boolean"
        scans = []
        for bucket_count in sorted({folder.buckets for folder in folders}):
            names = [
                folder.name for folder in folders if folder.buckets == bucket_count
            ]
            if bucket_count:
                # A single scan over a glob preserves bucketing, which a union would lose.
                folder_glob = (
                    names[0] if len(names) == 1 else "{" + ",".join(names) + "}"
                )
                scan_spec = replace(spec, buckets=bucket_count)
                scan_bucket_ids = bucket_ids if bucket_count == spec.buckets else None
                scans.append(
                    read_buckets(
                        spark,
                        f"{self.path}/{folder_glob}",
                        schema,
                        scan_spec,
                        scan_bucket_ids,
                    )
                )
            else:
                # Partition discovery needs one base path, and treats write folders as partitions.
                options = {"basePath": self.path} if spec.partition_by else {}
                paths = [f"{self.path}/{name}" for name in names]
                reader = spark.read.schema(schema).options(**options)
                scans.append(reader.parquet(*paths).drop("write"))
        return union_all(scans or [empty_df(spark, schema)])

    def _scan_upserts(self, bucket_ids: Collection[int] | None = None) -> DataFrame:
        return union_all(
            self._scan([folder], bucket_ids).withColumn("_age", F.lit(age))
            for age, folder in enumerate(reversed(self._manifest.upserts))
        )

    def _latest(self, upserts_df: DataFrame) -> DataFrame:
        if len(self._manifest.upserts) > 1:
            min_age = F.min("_age").over(Window.partitionBy(*self.spec.key))
            upserts_df = upserts_df.withColumn("_youngest", min_age).filter(
                "_age = _youngest"
            )
        return upserts_df.drop("_age", "_youngest")

    def _fold_appends(self) -> None:
        size_tiers = defaultdict(list)
        for folder in self._manifest.settled:
            size_tiers[int(math.log(folder.rows, FOLDERS_PER_MERGE))].append(folder)
        candidates = max(size_tiers.values(), key=len, default=[])
        if len(candidates) >= FOLDERS_PER_MERGE:
            remaining = tuple(
                folder for folder in self._manifest.settled if folder not in candidates
            )
            rows = self._scan(candidates)
            compacted = self.draft(
                rows if self.spec.buckets else rows.hint("rebalance")
            )
            self._commit(None, settled=remaining + self._listed(compacted))

    def _fold_upserts(self) -> None:
        if _total_row_count(
            self._manifest.upserts
        ) >= REWRITE_THRESHOLD * _total_row_count(self._manifest.settled):
            self.compact()
            return
        latest_df = self._latest(self._scan_upserts())
        key_bytes = estimate_broadcast_size(latest_df.select(*self.spec.key))
        compacted = self.draft(latest_df, ["_deleted"], key_bytes=key_bytes)
        self._commit(None, upserts=self._listed(compacted))

    def _next_prefix(self) -> str:
        return f"write={self._manifest.version + 1:010d}"

    def _listed(self, result: WriteResult) -> tuple[DataFolder, ...]:
        """Return a tuple with the write's manifest entry, or an empty tuple if it has no rows."""
        if not result.row_count:
            return ()
        name = posixpath.relpath(result.folder, self.path)
        key_bytes = result.measures.get("key_bytes", 0)
        return (DataFolder(name, result.row_count, result.buckets, key_bytes),)

    def _commit(self, progress: Progress, **folders: tuple[DataFolder, ...]) -> None:
        version = self._manifest.version + 1
        progress = self.progress if progress is None else progress
        manifest = replace(
            self._manifest, version=version, progress=progress, **folders
        )
        manifest = replace(manifest, spec=asdict(self.spec))
        manifest.save(self.spark, self.path)
        self._manifest = manifest


def _total_row_count(folders: Sequence[DataFolder]) -> int:
    return sum(folder.rows for folder in folders)
