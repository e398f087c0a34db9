"""Versioned manifest files that list the Parquet folders of a table."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from typing import Any, Self

from pyspark.sql import SparkSession

from tallyhouse import files

# A writer's progress marker: a streaming batch id, or the input that a batch job has processed.
Progress = int | str | dict[str, Any] | None


class ConcurrentWriteError(RuntimeError):
    """Another job committed after this one opened the table. Rerun against the latest version."""


@dataclass(frozen=True)
class DataFolder:
    """The output folder of a single write, named relative to the table root."""

    name: str
    rows: int
    buckets: int
    # Upserts only: the estimated broadcast size of their keys.
    key_bytes: int


@dataclass(frozen=True)
class Manifest:
    version: int = 0
    # Base folders with disjoint keys, then upserts that replace or delete rows, oldest first.
    settled: tuple[DataFolder, ...] = ()
    upserts: tuple[DataFolder, ...] = ()
    progress: Progress = None
    spec: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def newest(cls, spark: SparkSession, table_path: str) -> Self:
        """Load the table's latest manifest, or version 0 if the table was never written.

        Versions are contiguous, so exponential search finds the latest without a directory listing.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(spark, _manifest_path(table_path, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        values = (
            json.loads(files.read_text(spark, _manifest_path(table_path, version)))
            if version
            else {}
        )
        for folder_type in ("settled", "upserts"):
            values[folder_type] = tuple(
                DataFolder(**folder) for folder in values.get(folder_type, ())
            )
        return cls(**values)

    def save(self, spark: SparkSession, table_path: str) -> None:
        if not files.create_once(
            spark, _manifest_path(table_path, self.version), json.dumps(asdict(self))
        ):
            raise ConcurrentWriteError(
                f"{table_path} has a version {self.version} already"
            )


def _manifest_path(table_path: str, version: int) -> str:
    return f"{table_path}/_version-{version:010d}.json"
