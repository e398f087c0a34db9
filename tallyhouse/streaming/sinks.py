"""Idempotent sinks that write each micro-batch exactly once, even if it is replayed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.sources.table import Table


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed. A stream only ever replays its last batch."""
    if table.progress is not None and batch_id < table.progress:
        raise ValueError(
            f"{table.spec.full_name} is at batch {table.progress}, but its stream at {batch_id}:"
            " the checkpoint was lost or belongs to another table"
        )
    return batch_id == table.progress


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    if not has_batch(table, batch_id):
        table.append(rows, batch_id)


def merge_batch_idempotently(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    delete_where: Column | None = None,
    **aggregations: Column,
) -> None:
    """Aggregate a batch with the existing rows for its keys, and upsert the result.

    ``batch_df`` has the table's columns and any number of rows per key. ``aggregations`` maps column
    names to aggregate expressions; all other columns must be functionally dependent on the key.
    """
    if has_batch(table, batch_id):
        return
    spec = table.spec
    rows = batch_df.select(*spec.columns, F.lit(True).alias("_arrived"))
    if table.exists:
        rows = union_all([rows, table.read(at_least=batch_df.select(*spec.key))])
    merged_df = rows.groupBy(
        *[name for name in spec.columns if name not in aggregations]
    ).agg(
        F.bool_or("_arrived").alias("_arrived"),
        *[agg_expr.alias(name) for name, agg_expr in aggregations.items()],
    )
    table.upsert(merged_df.filter("_arrived"), batch_id, delete_where=delete_where)
