"""Helpers to write small input tables and to compare results."""

import re
from collections import Counter, defaultdict
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from math import nan
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse import files
from tallyhouse.catalog import get_equivalent_sql
from tallyhouse.sources.inputs import INPUTS, input_path
from tallyhouse.sources.table import Table
from tallyhouse.tuning import BROADCAST_BYTES, ROWS_PER_SLICE, SMALL_INPUT_BYTES

# Session settings under which small tables take the paths of larger ones. Medium tables are sampled
# and narrowed by broadcast keys. In large ones, most keys are hot and nothing is broadcast.
MEDIUM_INPUT_CONF = {
    SMALL_INPUT_BYTES.name: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
LARGE_INPUT_CONF = MEDIUM_INPUT_CONF | {
    ROWS_PER_SLICE.name: "3",
    BROADCAST_BYTES.name: "0",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
}
_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def append_input_file(folder, spec, rows):
    """Add one file of rows, given as tuples, to an input table."""
    schema = pa.schema(
        {name: _ARROW_TYPES[kind] for name, kind in spec.columns.items()}
    )
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    table_dir = Path(input_path(folder, spec))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid4().hex}.parquet"
    )


def write_inputs(folder, **tables):
    """Write all input tables; those that are not named are empty."""
    assert set(tables) <= {spec.name for spec in INPUTS}
    for spec in INPUTS:
        append_input_file(folder, spec, tables.get(spec.name, []))
    return str(folder)


def query(folder, sql):
    """Run DuckDB SQL on views of a folder's input tables."""
    connection = duckdb.connect()
    for spec in INPUTS:
        path = Path(input_path(folder, spec))
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(spec.name)
    return connection.execute(sql)


def read_warehouse_table(spark, settings, name):
    """The rows of a warehouse table, such as ``vault/h_users``."""
    return Table.open(spark, f"{settings.warehouse_dir}/{name}").read()


def to_multiset(rows):
    """The rows of a DataFrame or a list, without their order."""
    rows = rows if isinstance(rows, list) else rows.collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_matches_job_sql(result, job, folder):
    assert_equals_sql(result, get_equivalent_sql(job), folder)


def assert_equals_sql(result, sql, folder):
    """Check a result's columns, types and rows against SQL on a folder's input tables."""
    cursor = query(folder, sql)
    kinds = [(name, str(kind).lower()) for name, kind, *_ in cursor.description]
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(kind, kind)) for name, kind in kinds
    ]

    found = result.collect()
    expected = cursor.fetchall()
    inexact = [index for index, (_, kind) in enumerate(kinds) if kind == "double"]

    def exact_part(row):
        return [value for index, value in enumerate(row) if index not in inexact]

    def doubles(rows):
        in_order = sorted(rows, key=lambda row: repr(exact_part(row)))
        return [nan if row[i] is None else row[i] for row in in_order for i in inexact]

    found_bag, expected_bag = (
        to_multiset([*map(exact_part, rows)]) for rows in (found, expected)
    )
    surplus = found_bag - expected_bag
    lacking = expected_bag - found_bag
    assert (
        not surplus and not lacking
    ), f"surplus {[*surplus][:5]}, lacking {[*lacking][:5]}"
    assert doubles(found) == pytest.approx(
        doubles(expected), rel=1e-9, abs=1e-9, nan_ok=True
    )


@contextmanager
def configured(spark, conf):
    """Change session settings for a block."""
    before = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Stands for the application being killed."""


@contextmanager
def stopping_after(changes):
    """Let a job publish this many table changes, and stop it just before any further one."""
    attempts, create_once = count(), files.create_once

    def create_or_stop(*arguments):
        if next(attempts) >= changes:
            raise Stopped
        return create_once(*arguments)

    with patch.object(files, "create_once", create_or_stop):
        yield


def get_physical_plan(rows):
    """The text of a DataFrame's physical plan."""
    with redirect_stdout(StringIO()) as text:
        rows.explain("formatted")
    return text.getvalue()


def count_shuffles(rows):
    """The number of shuffles in a DataFrame's plan."""
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(rows), re.MULTILINE))


def most_rows_shuffled(rows):
    """Evaluate a DataFrame, and return how many rows its largest shuffle wrote."""

    def written(node):
        own = node.metrics().get("shuffleRecordsWritten")
        below = [
            written(node.children().apply(n)) for n in range(node.children().size())
        ]
        return max(0, own.get().value() if own.isDefined() else 0, *below)

    with configured(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        fresh = rows.select("*")
        fresh.collect()
        return written(fresh._jdf.queryExecution().executedPlan())


@contextmanager
def watching_writes():
    """Collect, by table name, the DataFrames that a block writes."""
    writes, draft = defaultdict(list), Table.draft

    def note_and_draft(table, rows, *arguments, **measures):
        writes[table.spec.name].append(rows)
        return draft(table, rows, *arguments, **measures)

    with patch.object(Table, "draft", note_and_draft):
        yield writes


@contextmanager
def watching_reads():
    """Collect the DataFrames that a block counts or fetches rows of."""
    reads = []

    def noting(action):
        def note_and_act(rows):
            reads.append(rows)
            return action(rows)

        return patch.object(DataFrame, action.__name__, note_and_act)

    with noting(DataFrame.count), noting(DataFrame.collect):
        yield reads


def max_partition_fraction(rows):
    """The share of the rows that the busiest task holds, with the shuffle left unmerged."""
    spread_out = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with configured(rows.sparkSession, spread_out):
        tasks = Counter(
            row[-1] for row in rows.select("*", F.spark_partition_id()).collect()
        )
    return max(tasks.values()) / tasks.total()
