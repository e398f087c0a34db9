"""Materialize intermediate results to storage that survives executor loss."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.files import new_scratch_dir, temporary_folder


class WriteResult(NamedTuple):
    """A DataFrame read back from its output folder, with the metrics collected during the write."""

    folder: str
    rows: DataFrame
    measures: dict[str, Any]
    buckets: int = 0

    @property
    def row_count(self) -> int:
        return self.measures["row_count"]


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``row_count`` and ``metrics`` on the next action."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.count("*").alias("row_count"), *metric_cols),
        observation,
    )


def write_with_metrics(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **metrics: Column
) -> WriteResult:
    """Write rows to a new Parquet folder, collecting the row count and ``metrics`` in one pass."""
    observed, observation = observe_metrics(rows, **metrics)
    observed.write.parquet(folder, partitionBy=list(partition_by))
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return WriteResult(
        folder, stored.select(rows.columns) if partition_by else stored, observation.get
    )


def materialize(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Compute a DataFrame once and truncate its lineage by writing it to shared scratch storage."""
    return write_with_metrics(
        rows, new_scratch_dir(rows.sparkSession, "step"), **metrics
    )


@contextmanager
def temporary_steps(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], WriteResult]]:
    """Yield a ``materialize`` variant for large intermediate results, which are deleted on exit."""
    with temporary_folder(spark, "steps") as folder:
        yield lambda rows: write_with_metrics(rows, f"{folder}/{uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
