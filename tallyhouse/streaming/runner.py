"""Run a streaming query, either as a single scheduled run or indefinitely."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.run import Run
from tallyhouse.sources.spec import TableSpec

BatchHandler = Callable[[DataFrame, int], None]


def keep_current(
    run: Run, spec: TableSpec, rows: DataFrame, handle: BatchHandler
) -> DataFrame:
    """Pass each micro-batch of new or updated rows to ``handle``, and return the target table.

    The query resumes from a checkpoint in that table's folder. It processes the available data and
    stops, unless a trigger interval is configured. After a failure, the last batch is replayed with
    the same batch id.
    """
    writer = rows.writeStream.outputMode("update").foreachBatch(handle)
    if interval := run.settings.trigger_interval:
        writer = writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{run.table(spec).path}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return run.table(spec).read()
