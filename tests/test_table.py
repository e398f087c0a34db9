"""Tests for table reads after updates, failed writes and concurrent writes."""

import random
import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import files
from tallyhouse.operators.constraints import (
    REJECT_REASON_COLUMN,
    ConstraintViolation,
    with_reject_reason,
)
from tallyhouse.operators.frames import literal_df
from tallyhouse.sources import table as tables
from tallyhouse.sources.manifest import ConcurrentWriteError
from tallyhouse.sources.quarantine import route
from tallyhouse.sources.spec import TEXT, TableSpec
from tallyhouse.sources.table import Table
from tallyhouse.tuning import BROADCAST_BYTES
from tests.support import (
    MEDIUM_INPUT_CONF,
    Stopped,
    to_multiset,
    configured,
    get_physical_plan,
    count_shuffles,
    stopping_after,
)

STOCK = TableSpec(
    "test",
    "stock",
    {"item": TEXT, "size": "int", "site": TEXT, "count": "int"},
    key=("item", "size", "site"),
    required=("item", "site"),
    max_length={"item": 5},
    partition_by=("site",),
)
BOLTS = ("bolt", None, "east", 1)
NUTS = ("nut", 4, "west", 2)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "stock")


@pytest.fixture
def rows(spark):
    return lambda *values: literal_df(spark, values, STOCK.schema)


@pytest.fixture
def stock(spark, path, rows):
    table = Table(spark, path, STOCK)
    table.replace(rows(BOLTS, NUTS), progress=7)
    return table


def test_unwritten_table_is_empty(spark, path):
    table = Table(spark, path, STOCK)
    assert not table.exists
    assert (table.read().columns, table.read().count()) == (list(STOCK.columns), 0)
    with pytest.raises(FileNotFoundError):
        Table.open(spark, path)


@pytest.mark.parametrize(
    "spec",
    [STOCK, replace(STOCK, partition_by=(), buckets=3), replace(STOCK, buckets=3)],
    ids=["partitioned", "bucketed", "both"],
)
def test_random_writes_match_dict_reference_model(spark, path, rows, monkeypatch, spec):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    rng = random.Random(5)
    keys = [
        (item, size, site)
        for item in "abc"
        for size in (None, 1)
        for site in ("x", "y")
    ]
    expected = {(f"n{i}", 0, "x"): 0 for i in range(60)}
    table = Table(spark, path, spec)
    initial_write = table.replace(
        rows(*[(*key, count) for key, count in expected.items()])
    )
    compacted_without_rewrite = False
    for step in range(1, 13):
        batch = {key: rng.choice([step, step, None]) for key in rng.sample(keys, 4)}
        changes_df = rows(*[(*key, count) for key, count in batch.items()])
        if step % 4 == 1:
            table.append(changes_df)
            expected = batch | expected
        else:
            table.upsert(changes_df, delete_where=F.isnull("count"))
            expected = {
                k: v
                for k, v in (expected | batch).items()
                if batch.get(k, 0) is not None
            }
        assert to_multiset(Table.open(spark, path).read()) == to_multiset(
            [(*k, v) for k, v in expected.items()]
        )
        unused = table.unused_folders()
        compacted_without_rewrite |= bool(unused) and initial_write.folder not in unused
    assert compacted_without_rewrite
    assert initial_write.folder in table.unused_folders()


def test_read_combines_folders_with_different_bucket_counts(
    spark, path, rows, as_if_large
):
    for num_buckets in (0, 2, 3):
        table = Table(
            spark,
            path,
            replace(STOCK, key=("item",), partition_by=(), buckets=num_buckets),
        )
        table.append(rows(BOLTS, (f"n{num_buckets}", 1, "east", 1)))
    assert sorted(row.item for row in table.read().collect()) == [
        "bolt",
        "n0",
        "n2",
        "n3",
    ]


def test_read_with_small_key_set_filters_out_other_keys(stock, rows, as_if_medium):
    stock.append(rows(*[("pin", size, "east", 0) for size in range(20)]))
    stock.upsert(rows((*BOLTS[:3], 9), ("pin", 0, "east", 5)))
    keys_df = rows(BOLTS, NUTS).select(*STOCK.key)
    assert to_multiset(stock.read(at_least=keys_df)) == to_multiset(
        [(*BOLTS[:3], 9), NUTS]
    )
    assert stock.append(rows(NUTS, ("cog", 1, "west", 1))).row_count == 1


def test_upsert_writes_only_input_rows_and_preserves_progress(spark, path, stock, rows):
    write_result = stock.upsert(
        rows((*BOLTS[:3], 9)).withColumn("why", F.lit("audit")), keep=["why"]
    )
    assert to_multiset(write_result.rows) == to_multiset([(*BOLTS[:3], 9, "audit")])
    reopened = Table.open(spark, path)
    assert (to_multiset(reopened.read()), reopened.progress) == (
        to_multiset([(*BOLTS[:3], 9), NUTS]),
        7,
    )


@pytest.mark.parametrize("change", [Table.replace, Table.append, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, path, stock, rows, change):
    with pytest.raises(ConstraintViolation, match="null_item"):
        change(stock, rows((None, 1, "east", 1)))
    with pytest.raises(ConstraintViolation, match="item_too_long"):
        change(stock, rows(("washer", 1, "east", 1)))
    pins_df = rows(("pin", 1, "east", 0))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        change(stock, pins_df.withColumn("count", 1 / F.col("count")))
    with stopping_after(0), pytest.raises(Stopped):
        change(stock, pins_df, 8)
    reopened = Table.open(spark, path)
    assert (to_multiset(reopened.read()), reopened.progress) == (
        to_multiset([BOLTS, NUTS]),
        7,
    )


def test_stale_writer_raises_concurrent_write_error(spark, path, stock, rows):
    stale_writer = Table.open(spark, path)
    stock.replace(rows(BOLTS))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.upsert(rows(NUTS))
    assert to_multiset(Table.open(spark, path).read()) == to_multiset([BOLTS])


def test_reads_are_snapshot_isolated(stock, rows):
    snapshot_df = stock.read()
    stock.replace(rows())
    assert (to_multiset(snapshot_df), stock.read().count()) == (
        to_multiset([BOLTS, NUTS]),
        0,
    )


def test_compaction_produces_single_plain_parquet_folder(
    spark, path, stock, rows, tmp_path
):
    stock.upsert(rows(NUTS), delete_where=F.lit(True))
    assert to_multiset(
        spark.read.parquet(stock.compact().folder).select(*STOCK.columns)
    ) == to_multiset([BOLTS])
    unused = [Path(folder).name for folder in stock.unused_folders()]
    assert len(unused) == 2
    copy_path = shutil.copytree(
        path, tmp_path / "copy", ignore=shutil.ignore_patterns(*unused)
    )
    assert to_multiset(Table.open(spark, str(copy_path)).read()) == to_multiset([BOLTS])


def test_partition_filter_is_pushed_down_to_every_scan(stock, rows):
    stock.upsert(rows(BOLTS))
    stock.upsert(rows(NUTS))
    plan = get_physical_plan(stock.read().filter("site = 'east'"))
    pruned_scans = [
        line
        for line in plan.splitlines()
        if "PartitionFilters" in line and "east" in line
    ]
    assert len(pruned_scans) == plan.count("Location: ") > 0


@pytest.mark.parametrize(("limit", "broadcasts"), [("300", True), ("200", False)])
def test_upserted_keys_are_broadcast_only_within_threshold(
    spark, stock, rows, limit, broadcasts
):
    stock.upsert(rows(BOLTS))
    stock.upsert(rows(NUTS))
    with configured(spark, MEDIUM_INPUT_CONF | {BROADCAST_BYTES.name: limit}):
        assert ("BroadcastHashJoin" in get_physical_plan(stock.read())) == broadcasts


def test_read_after_large_upsert_avoids_shuffle(spark, path, rows, as_if_large):
    table = Table(spark, path, replace(STOCK, buckets=4))
    table.replace(rows(BOLTS, NUTS, ("bolt", 5, "east", 3)))
    table.upsert(rows((*BOLTS[:3], 9)))
    assert to_multiset(table.read()) == to_multiset(
        [(*BOLTS[:3], 9), NUTS, ("bolt", 5, "east", 3)]
    )
    assert count_shuffles(table.read()) == 0 and "Broadcast" not in get_physical_plan(
        table.read()
    )


def test_small_key_lookup_prunes_buckets(spark, path, rows):
    table = Table(spark, path, replace(STOCK, buckets=16))
    write_result = table.replace(
        rows(BOLTS, *[(f"n{i}", 1, "east", 0) for i in range(50)])
    )
    matching_file = (
        write_result.rows.filter("item = 'bolt'").select(F.input_file_name()).first()[0]
    )
    # Corrupt all other files so that the lookup fails if it opens any of them.
    for file in Path(path).rglob("*.parquet"):
        if not matching_file.endswith(file.name):
            file.write_text("not Parquet")
    assert to_multiset(table.rows_of(rows(BOLTS).select("item"))) == to_multiset(
        [BOLTS]
    )


def test_appended_folders_of_similar_size_are_compacted(spark, path, rows, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 3)
    table = Table(spark, path, replace(STOCK, key=()))
    for _ in range(10):
        table.append(rows(BOLTS))
    assert (to_multiset(table.read()), len(table.read().inputFiles())) == (
        to_multiset([BOLTS] * 10),
        2,
    )


def test_compaction_buckets_table_above_size_threshold(
    spark, path, stock, as_if_medium
):
    stock.compact()
    reopened = Table(spark, path, STOCK)
    assert reopened.spec.buckets > 0 and to_multiset(reopened.read()) == to_multiset(
        [BOLTS, NUTS]
    )


def test_latest_version_lookup_uses_few_existence_checks(spark, path):
    table = Table(spark, path, STOCK)
    for progress in range(70):
        table.mark(progress)
        with patch.object(files, "exists", wraps=files.exists) as exists_spy:
            assert Table(spark, path, STOCK).progress == progress
        assert exists_spy.call_count <= 14


@pytest.mark.parametrize("items", [["bolt", "washer"], ["bolt"], ["washer"], []])
def test_route_splits_rows_between_table_and_quarantine(spark, tmp_path, rows, items):
    spec = replace(STOCK, partition_by=())
    table = Table(spark, str(tmp_path / "table"), spec)
    quarantine_spec = TableSpec(
        "test", "refused", {"item": TEXT, REJECT_REASON_COLUMN: TEXT}
    )
    quarantine = Table(spark, str(tmp_path / "quarantine"), quarantine_spec)
    input_df = rows(*[(item, *BOLTS[1:]) for item in items])
    routed = route(with_reject_reason(input_df, spec.faults()), table, quarantine)
    assert not table.exists and not quarantine.exists
    routed.publish()
    assert to_multiset(table.read()) == to_multiset([BOLTS] * items.count("bolt"))
    assert to_multiset(quarantine.read()) == to_multiset(
        [("washer", "item_too_long")] * items.count("washer")
    )
    assert len(table.unused_folders()) == (not items)
    table.replace(rows(NUTS))
    unused = table.unused_folders()
    assert len(unused) == (items != ["washer"])
    assert "washer" not in items or all(
        folder.endswith("/rejected=false") for folder in unused
    )
