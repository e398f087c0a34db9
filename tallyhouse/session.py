"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Performance tuning only: none of these settings affect results.
_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # For joins on unique ids, let AQE choose shuffled hash over sort-merge if partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Tables have few partitions, so concurrent writers avoid a sort on the partition columns.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Buckets are written sorted by key, so joins between bucketed tables can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streaming aggregations keep state per user and open day, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with tuning defaults, unless the cluster or ``conf`` sets them."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(conf or {}))
        .getOrCreate()
    )
    default_conf = dict(_DEFAULT_SPARK_CONF)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # The default 200 shuffle partitions add overhead to every micro-batch, however small.
        default_conf["spark.sql.shuffle.partitions"] = str(2 * sc.defaultParallelism)
    for name, value in default_conf.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks overlap with other work.

    Results are returned in order. A failure is raised after all actions have finished.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
