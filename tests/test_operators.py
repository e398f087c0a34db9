"""Tests for the generic operators: correctness against plain Python, and skew handling."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.constraints import ConstraintViolation, validate_primary_key
from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.narrowing import KeyBloomFilter, adaptive_lookup_join
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.operators.timeline import RunningAggregate, TimeSlicer
from tallyhouse.tuning import BROADCAST_BYTES, ROWS_PER_SLICE
from tests.support import (
    MEDIUM_INPUT_CONF,
    to_multiset,
    configured,
    max_partition_fraction,
    get_physical_plan,
)


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame (1/3 hot key, 1/6 null keys) with the slice size scaled to match."""
    with configured(spark, MEDIUM_INPUT_CONF | {ROWS_PER_SLICE.name: "100"}):
        yield spark.range(12_000).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN string(id % 997) END AS key",
            "TIMESTAMP_NTZ '2021-01-01' + make_dt_interval(0, 0, 0, id) AS time",
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_removes_skew(spark, skewed, how):
    lookup_df = spark.sql(
        "SELECT if(id = 0, 'hot', string(id)) AS key, id AS name FROM range(500)"
    )
    plain_df = skewed.join(lookup_df, "key", how)
    salted_df = salted_join(skewed, lookup_df, "key", how, spread_by=["id"])
    assert to_multiset(salted_df) == to_multiset(plain_df)
    assert max_partition_fraction(plain_df) > 0.33
    assert max_partition_fraction(salted_df) < 0.1


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, "key", "full", spread_by=["id"])


def test_hot_keys_flags_only_frequent_keys(skewed):
    flagged_df = (
        skewed.filter(HotKeys.of(skewed, "key").flag()).select("key").distinct()
    )
    assert to_multiset(flagged_df) == to_multiset([("hot",), (None,)])


def test_time_slicer_splits_hot_key_across_partitions(skewed):
    result_df = TimeSlicer(skewed, ["key"], "time").running(
        skewed, so_far=RunningAggregate(F.sum, F.lit(1))
    )
    assert result_df.filter("key = 'hot' AND so_far <> id / 3 + 1").isEmpty()
    assert max_partition_fraction(result_df) < 0.1


def test_running_aggregates_match_brute_force_reference(spark, as_if_large):
    rng = random.Random(3)
    times = [
        None,
        *(datetime(2021, 1, 1) + timedelta(microseconds=n) for n in range(60)),
    ]
    rows = [
        (key, times[position], position, rng.choice([None, *range(-5, 6)]))
        for key, size in {"hot": 61, None: 25, "warm": 9, "cold": 1}.items()
        for position in rng.sample(range(61), size)
    ]
    events_df = spark.createDataFrame(
        rows, "key string, time timestamp_ntz, place int, value int"
    )
    result_df = TimeSlicer(events_df, ["key"], "time").running(
        events_df,
        so_far=RunningAggregate(F.sum, F.col("value")),
        before=RunningAggregate(F.max, F.col("value"), include_own_row=False),
        after=RunningAggregate(
            F.min, F.col("value"), include_own_row=False, from_the_end=True
        ),
    )

    def agg(func, key, positions):
        values = [
            v
            for k, _, pos, v in rows
            if k == key and pos in positions and v is not None
        ]
        return func(values) if values else None

    expected = [
        (key, time, n, value)
        + (
            agg(sum, key, range(n + 1)),
            agg(max, key, range(n)),
            agg(min, key, range(n + 1, 61)),
        )
        for key, time, n, value in rows
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_key_filter_handles_duplicate_and_null_keys(spark, skewed):
    keys_df = spark.sql("SELECT explode(array('5', '5', NULL, 'absent')) AS key")
    filtered_df = KeyBloomFilter(keys_df)(skewed)
    assert to_multiset(filtered_df) == to_multiset(
        skewed.filter("key = '5' OR key IS NULL")
    )
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df)


@pytest.mark.parametrize(
    ("limit", "let_through"), [(10**6, 0.005), (64_000, 0.17), (63_000, 1)]
)
def test_key_filter_fits_broadcast_limit_without_false_negatives(
    spark, limit, let_through
):
    df = spark.range(116_000).selectExpr("string(id) AS key", "id < 16000 AS wanted")
    with configured(spark, MEDIUM_INPUT_CONF | {BROADCAST_BYTES.name: str(limit)}):
        filtered_df = KeyBloomFilter(df.filter("wanted").select("key"))(df)
        counts = dict(filtered_df.groupBy("wanted").count().collect())
    assert counts[True] == 16_000
    assert counts[False] / 100_000 == pytest.approx(let_through, rel=0.2)


@pytest.mark.parametrize(("limit", "broadcasts"), [("1000", True), ("100", False)])
def test_adaptive_lookup_join_is_exact_with_and_without_broadcast(
    spark, skewed, limit, broadcasts
):
    keys_df = spark.sql("SELECT explode(array('5', 'hot', NULL)) AS key")
    with configured(spark, {BROADCAST_BYTES.name: limit}):
        result_df = adaptive_lookup_join(skewed, keys_df, "key", spread_by=["id"])
    assert to_multiset(result_df.select("id")) == to_multiset(
        skewed.filter("key IN ('5', 'hot')").select("id")
    )
    assert ("BroadcastHashJoin" in get_physical_plan(result_df)) == broadcasts


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return [(node, root) for node, root in labels.items() if node != root]


@pytest.mark.parametrize("edges_per_task", [40, 100_000])
def test_connected_components_on_chain_star_and_random_graph(spark, edges_per_task):
    rng = random.Random(4)
    nodes = [f"{rng.choice('aZ￮😀')}{n}" for n in rng.sample(range(500), 500)]
    chain_edges = list(zip(nodes[:199], nodes[1:200], strict=True))
    star_edges = [(max(nodes[200:350]), node) for node in nodes[200:350]]
    random_edges = [tuple(rng.choices(nodes[350:], k=2)) for _ in range(90)]
    edges = chain_edges + star_edges + random_edges + random_edges[:10]
    result_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task
    )
    assert to_multiset(result_df) == to_multiset(reference_connected_components(edges))


@pytest.mark.parametrize(
    ("rows", "allow_copies", "complaint"),
    [
        ([("a", "b", 1), ("b", "a", 1), ("ab", "", 1)], False, None),
        ([("a", "b", 1), ("a", "b", 1)], False, "'one': 'a'"),
        ([("a", "b", 1), ("a", "b", 1)], True, None),
        ([("a", "b", 1), ("a", "b", None)], True, "'one': 'a'"),
        ([("a", None, 1)], True, "'other': None"),
    ],
)
def test_validate_primary_key(spark, rows, allow_copies, complaint):
    df = spark.createDataFrame(rows, "one string, other string, value int")
    if complaint:
        with pytest.raises(ConstraintViolation, match=complaint):
            validate_primary_key(df, ["one", "other"], "pairs", allow_copies)
    else:
        validate_primary_key(df, ["one", "other"], "pairs", allow_copies)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    result = materialize(spark.range(10), largest=F.max("id"))
    assert (result.row_count, result.measures["largest"], result.rows.count()) == (
        10,
        9,
        10,
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in result.rows.inputFiles()
    )


def test_materialize_writes_and_counts_retried_tasks_once(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(1000, numPartitions=2)
    result = materialize(
        df.mapInArrow(fail_first_attempt, df.schema), total=F.sum("id")
    )
    assert result.measures == {"row_count": 1000, "total": 499_500}
    assert to_multiset(result.rows) == to_multiset(df)
