"""Tests for reconciliation: hand-written row pairs, each comparison rule and partitioned copies."""

import re
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.reconcile import jobs, layout, loading, repair
from tallyhouse.plans.reconcile.matching import Comparison, reconcile
from tallyhouse.run import Run
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.buckets import compute_bucket_count
from tallyhouse.sources.inputs import SOURCE, STORE, TARGET, read_input
from tests.support import (
    assert_matches_job_sql,
    to_multiset,
    append_input_file,
    count_shuffles,
    read_warehouse_table,
    watching_reads,
    watching_writes,
    write_inputs,
)

NOON = datetime(2021, 1, 31, 12)


def entry(row_id, amount="1000", kind="deposit", time=NOON, user="ann"):
    """Build a test ledger row."""
    return row_id, kind, time, user, amount and Decimal(amount), NOON


# Maps each id to its (source, target) overrides of the default row, a deposit of 1000.
PAIRS = {
    "equal": ({}, {}),
    "near": ({}, {"amount": "996.1"}),
    "on_the_limit": ({}, {"amount": "996"}),
    "retyped": ({}, {"kind": 'a"\\\t'}),
    "redated": ({}, {"time": NOON.replace(microsecond=1)}),
    "other_user": ({}, {"user": "bob"}),
    "lost_amount": ({}, {"amount": None}),
    "no_amounts": ({"amount": None}, {"amount": None}),
    "zeros": ({"amount": "0"}, {"amount": "0"}),
    "negatives": ({"amount": "-10"}, {"amount": "-5"}),
    "below_zero": ({"amount": "-10"}, {"amount": "0"}),
}


@pytest.fixture(scope="module")
def pairs_dir(tmp_path_factory):
    source, target = (
        [entry(name, **PAIRS[name][side]) for name in PAIRS] for side in (0, 1)
    )
    return write_inputs(
        tmp_path_factory.mktemp("pairs"),
        tb_operations_source=[*source, entry("only_here")],
        tb_operations_target=[*target, entry("only_there")],
    )


def test_matched_rows_report_deviation_and_json_diff(spark, pairs_dir):
    staged_rows = jobs.reconcile_matched(spark, pairs_dir).collect()
    assert {row.id: (row.tolerance, row.diff) for row in staged_rows} == {
        "equal": (0, "{}"),
        "near": (Decimal("0.39"), '{"amount":[1000.000000,996.100000]}'),
        "on_the_limit": (Decimal("0.4"), '{"amount":[1000.000000,996.000000]}'),
        "retyped": (0, r'{"operation_type":["deposit","a\"\\\t"]}'),
        "redated": (
            0,
            '{"operation_date":["2021-01-31T12:00:00.000000","2021-01-31T12:00:00.000001"]}',
        ),
        "other_user": (0, "{}"),
        "lost_amount": (0, "{}"),
        "no_amounts": (None, "{}"),
        "zeros": (0, "{}"),
        "negatives": (-100, '{"amount":[-10.000000,-5.000000]}'),
        "below_zero": (None, '{"amount":[-10.000000,0.000000]}'),
    }


@pytest.mark.parametrize(
    ("rules", "also_clean"),
    [
        ({}, {"other_user", "lost_amount"}),
        ({"nulls_differ": True}, {"other_user"}),
        ({"tolerate_amounts": True}, {"other_user", "lost_amount", "near"}),
        (
            {
                "tolerate_amounts": True,
                "nulls_differ": True,
                "tolerance": Decimal("0.41"),
            },
            {"other_user", "near", "on_the_limit"},
        ),
        (
            {"compared_fields": ("amount", "user_id")},
            {"lost_amount", "retyped", "redated"},
        ),
    ],
)
def test_comparison_settings_determine_loaded_rows(spark, pairs_dir, rules, also_clean):
    settings = replace(DEFAULTS, **rules)
    loaded_ids = {
        row.id
        for row in jobs.reconcile_load_clean(spark, pairs_dir, settings).collect()
    }
    assert loaded_ids == {"equal", "zeros"} | also_clean
    assert jobs.reconcile_summary(spark, pairs_dir, settings).first().clean == len(
        loaded_ids
    )


def test_breaks_are_classified_by_cause(spark, input_dir):
    overrides_by_cause = {
        ("amount", "rounding"): {"amount": "1000.009999"},
        ("amount", "other"): {"amount": "1000.01"},
        ("amount", "sign_flipped"): {"amount": "-1000"},
        ("amount", "zeroed"): {"amount": "0"},
        ("amount", "decimal_shift"): {"amount": "10"},
        ("operation_date", "precision"): {
            "time": NOON + timedelta(microseconds=999_999)
        },
        ("operation_date", "time_zone"): {"time": NOON - timedelta(hours=14)},
        ("operation_date", "other"): {"time": NOON + timedelta(hours=15)},
        ("operation_date", "whole_days"): {"time": NOON + timedelta(days=2)},
        ("operation_type", "case_or_blanks"): {"kind": "Deposit "},
        ("user_id", "lost"): {"user": None},
    }
    write_inputs(
        input_dir,
        tb_operations_source=[entry(str(cause)) for cause in overrides_by_cause],
        tb_operations_target=[
            entry(str(cause), **overrides)
            for cause, overrides in overrides_by_cause.items()
        ],
    )
    result_df = jobs.reconcile_break_causes(spark, input_dir)
    assert to_multiset(result_df) == to_multiset(
        [(*cause, 1, 1000, NOON, NOON) for cause in overrides_by_cause]
    )


def test_reconcile_supports_arbitrary_keyed_tables(spark):
    schema = "depot string, item int, price decimal(9,2), note string"
    source_df = spark.createDataFrame(
        [("a", 1, Decimal(8), "x"), ("a", 2, Decimal(1), "x")], schema
    )
    target_df = spark.createDataFrame(
        [("a", 1, Decimal(10), "x"), ("b", 2, Decimal(1), "x")], schema
    )
    comparison = Comparison(("price", "note"), key=("depot", "item"), measure="price")
    assert to_multiset(reconcile(source_df, target_df, comparison)) == to_multiset(
        [("a", 1, 8, "x", 10, 20, '{"price":[8.00,10.00]}', False)]
    )


@pytest.mark.parametrize("job", [jobs.reconcile_load_clean, jobs.reconcile_partitioned])
@pytest.mark.parametrize("ids", [["a", "a"], ["a", None]])
def test_rejects_ledger_with_duplicate_or_null_key(
    spark, input_dir, settings, job, ids
):
    rows = [entry(row_id) for row_id in ids]
    write_inputs(input_dir, tb_operations_source=rows[:1], tb_operations_target=rows)
    with pytest.raises(ConstraintViolation, match="tb_operations_target"):
        job(spark, input_dir, settings)
    for table in ("stage/tb_operations_result", "raw/tb_operations_source_by_id"):
        with pytest.raises(FileNotFoundError):
            read_warehouse_table(spark, settings, table)


def test_checksums_detect_values_swapped_between_rows_or_columns(spark, input_dir):
    unchanged_row = entry("ccc")
    write_inputs(
        input_dir,
        tb_operations_source=[
            *[entry("aaa1", "1"), entry("aaa2", "2")],
            *[entry("bbb", kind="x", time=None, user=None), unchanged_row],
        ],
        tb_operations_target=[
            *[entry("aaa1", "2"), entry("aaa2", "1")],
            *[entry("bbb", kind=None, time=None, user="x"), unchanged_row],
        ],
    )
    ranges = jobs.reconcile_checksum_ranges(spark, input_dir).collect()
    assert {row.prefix for row in ranges} == {"a", "aa", "aaa", "b", "bb", "bbb"}


@pytest.mark.parametrize(
    ("rows", "partitions"), [(0, 1), (1_999_999, 1), (9_000_000, 9), (10**9, 100)]
)
def test_partition_count(rows, partitions):
    assert layout.compute_partition_count(rows, DEFAULTS) == partitions


def test_partitioned_copies_are_complete_and_co_partitioned_by_id(spark, any_dir):
    settings = replace(DEFAULTS, rows_per_partition=50, max_partitions=5)
    rows = jobs.ledger_partitioned_copy(spark, any_dir, settings).collect()
    for side, spec in {"source": SOURCE, "target": TARGET}.items():
        ledger_rows = [row[2:] for row in rows if row.ledger == side]
        assert to_multiset(ledger_rows) == to_multiset(read_input(spark, any_dir, spec))
    assert len({(row.id, row.partition_number) for row in rows}) == len(
        {r.id for r in rows}
    )
    assert {row.partition_number for row in rows} == set(range(5) if rows else ())


def test_partitioned_reconciliation_matches_unpartitioned(spark, any_dir):
    assert_matches_job_sql(
        jobs.reconcile_partitioned(spark, any_dir), jobs.reconcile_matched, any_dir
    )


def test_partitioned_copies_join_without_shuffle(
    spark, sample_dir, settings, as_if_large
):
    jobs.ledger_partitioned_copy(
        spark, sample_dir, replace(settings, rows_per_partition=1000)
    )
    source_df, target_df = (
        read_warehouse_table(spark, settings, f"raw/{s.name}_by_id")
        for s in (SOURCE, TARGET)
    )
    assert count_shuffles(reconcile(source_df, target_df, Comparison())) == 0
    for partition_number, file in (
        source_df.select("partition_number", F.input_file_name()).distinct().collect()
    ):
        assert partition_number == int(re.search(r"_(\d{5})\.", file)[1])
    assert not spark.catalog.listTables()


def test_partitioned_copies_are_reused_until_ledger_changes(
    spark, input_dir, settings, as_if_large
):
    rows = [entry("a"), entry("b")]
    write_inputs(input_dir, tb_operations_source=rows, tb_operations_target=rows[:1])
    jobs.ledger_partitioned_copy(
        spark, input_dir, replace(settings, rows_per_partition=1)
    )
    with watching_writes() as writes:
        assert jobs.reconcile_partitioned(spark, input_dir, settings).count() == 1
        assert jobs.reconcile_load_clean(spark, input_dir, settings).count() == 1
    assert set(writes) == {"tb_operations_result", "ods_operations"}
    assert [
        count_shuffles(staged_df) for staged_df in writes["tb_operations_result"]
    ] == [0, 0]
    append_input_file(input_dir, TARGET, rows[1:])
    assert jobs.reconcile_partitioned(spark, input_dir, settings).count() == 2


@pytest.mark.parametrize(("rows", "buckets"), [(10**10, 1491), (10**12, 100_000)])
def test_bucket_count_scales_with_size_up_to_spark_limit(spark, rows, buckets):
    assert compute_bucket_count(spark, 40 * rows) == buckets


def test_bucketed_ods_is_not_shuffled_by_later_loads(
    spark, sample_dir, settings, as_if_large
):
    ods_df = jobs.reconcile_load_clean(
        spark, sample_dir, replace(settings, ledger_buckets=6)
    )
    assert_matches_job_sql(ods_df, jobs.reconcile_load_clean, sample_dir)
    assert (
        count_shuffles(read_input(spark, sample_dir, TARGET).join(ods_df, "id", "anti"))
        == 1
    )


def test_bucketed_target_is_repaired_and_read_without_shuffle(
    spark, sample_dir, settings, as_if_large
):
    jobs.reconcile_repair_target(spark, sample_dir, replace(settings, ledger_buckets=6))
    repaired_df = read_warehouse_table(spark, settings, "raw/tb_operations_target")
    source_df = read_input(spark, sample_dir, SOURCE)
    assert to_multiset(repaired_df.drop("load_dttm")) == to_multiset(
        source_df.drop("load_dttm")
    )
    assert count_shuffles(repaired_df) == 0


def test_settle_breaks_avoids_count_only_scans(spark, pairs_dir, as_if_large):
    with watching_reads() as reads:
        passes_df = jobs.reconcile_settle_breaks(spark, pairs_dir)
    assert_matches_job_sql(passes_df, jobs.reconcile_settle_breaks, pairs_dir)
    # Apart from file listings, the only reads are key checks on source, target and repaired target.
    assert [df.columns[0] for df in reads if "path" not in df.columns] == ["_hash"] * 3


@pytest.mark.parametrize("filled", [SOURCE, TARGET], ids=["source", "target"])
def test_settle_breaks_counts_unmatched_ids_when_one_ledger_is_empty(
    spark, input_dir, filled
):
    write_inputs(
        input_dir, **{filled.name: [entry("a"), entry("", None, None, None, None)]}
    )
    passes_df = jobs.reconcile_settle_breaks(spark, input_dir)
    assert_matches_job_sql(passes_df, jobs.reconcile_settle_breaks, input_dir)


def test_settle_breaks_counts_disjoint_ledgers_after_staging_table_was_bucketed(
    spark, pairs_dir, input_dir, settings
):
    staged = loading.stage(Run(spark, pairs_dir, settings))
    Run(spark, pairs_dir, settings).table(replace(loading.STAGE, buckets=3)).replace(
        staged.rows
    )
    write_inputs(
        input_dir, tb_operations_source=[entry("a")], tb_operations_target=[entry("b")]
    )
    passes_df = jobs.reconcile_settle_breaks(spark, input_dir, settings)
    assert_matches_job_sql(passes_df, jobs.reconcile_settle_breaks, input_dir)
    assert not Run(spark, input_dir, settings).table(loading.STAGE).spec.buckets


def test_settle_breaks_counts_are_exact_with_pending_ods_upserts(
    spark, input_dir, settings
):
    rows = [entry(row_id, "999999999999.999999") for row_id in "abcd"]
    write_inputs(
        input_dir,
        ods_operations=rows[:1],
        tb_operations_source=rows,
        tb_operations_target=rows[:3],
    )
    ods_table = Run(spark, input_dir, settings).ledger(STORE).writable()
    ods_table.upsert(ods_table.read())
    passes_df = jobs.reconcile_settle_breaks(spark, input_dir, settings)
    assert_matches_job_sql(passes_df, jobs.reconcile_settle_breaks, input_dir)


@pytest.mark.parametrize("row_id", ["a", None])
def test_settle_breaks_rejects_key_violation_arriving_between_passes(
    spark, input_dir, monkeypatch, row_id
):
    write_inputs(
        input_dir, tb_operations_source=[entry("a")], tb_operations_target=[entry("a")]
    )
    late_rows = [entry(row_id)]
    monkeypatch.setattr(
        repair,
        "repair_target",
        lambda ctx: append_input_file(input_dir, SOURCE, late_rows),
    )
    for _ in range(2):
        with pytest.raises(ConstraintViolation, match="tb_operations_source"):
            jobs.reconcile_settle_breaks(spark, input_dir)
