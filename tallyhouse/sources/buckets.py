"""Read and write hash-bucketed Parquet directories, so joins on the bucket key avoid a shuffle.

Spark tracks bucketing only in its catalog, so a directory is temporarily registered as an external
table while it is written or opened. Dropping that table never deletes the files.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.operators.materialize import WriteResult, observe_metrics
from tallyhouse.sources.spec import TableSpec
from tallyhouse.tuning import BUCKET_BYTES, SMALL_INPUT_BYTES

# Spark encodes the bucket id in the file name, e.g. part-00003-<id>_00042.c000.snappy.parquet.
_BUCKET_ID_EXPR = "int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]c', 1))"


def compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the bucket count for a table size: at least one per core, capped at Spark's limit."""
    num_buckets = max(
        ceil(size_bytes / BUCKET_BYTES.of(spark)), spark.sparkContext.defaultParallelism
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def compute_bucket_count_unless_small(spark: SparkSession, size_bytes: int) -> int:
    return (
        compute_bucket_count(spark, size_bytes)
        if size_bytes > SMALL_INPUT_BYTES.of(spark)
        else 0
    )


def scale_bucket_count(spark: SparkSession, num_buckets: int, factor: int) -> int:
    """Multiply the bucket count by ``factor``, capped at Spark's limit."""
    return min(
        num_buckets * factor,
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def bucket_number(key_columns: Sequence[str], num_buckets: int) -> Column:
    """Return the bucket id that Spark assigns to each row."""
    return F.pmod(F.hash(*key_columns), num_buckets)


def find_buckets_for_keys(keys_df: DataFrame, spec: TableSpec) -> list[int] | None:
    """Return the bucket ids for the given keys, or None if they span over half of the buckets."""
    max_buckets = spec.buckets // 2
    bucket_rows = (
        keys_df.select(bucket_number(spec.bucket_key, spec.buckets))
        .distinct()
        .take(max_buckets + 1)
    )
    return (
        [bucket_id for (bucket_id,) in bucket_rows]
        if len(bucket_rows) <= max_buckets
        else None
    )


def write_buckets(
    rows: DataFrame, path: str, spec: TableSpec, **metrics: Column
) -> WriteResult:
    """Write rows to a new directory as sorted buckets, collecting metrics during the write."""
    spark = rows.sparkSession
    key = spec.bucket_key
    num_buckets = spec.buckets
    output_df = rows.withColumns(
        {_partition_column_alias(name): F.col(name) for name in spec.partition_by}
    )
    if num_buckets > 1:
        # Repartition to a multiple of the bucket count so each task writes one file for one bucket.
        tasks_per_bucket = max(1, spark.sparkContext.defaultParallelism // num_buckets)
        output_df = output_df.repartition(tasks_per_bucket * num_buckets, *key)
    observed_df, observation = observe_metrics(output_df, **metrics)
    writer = (
        observed_df.write.partitionBy(*spec.partition_by)
        .bucketBy(num_buckets, *key)
        .sortBy(*key)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)
    written_df = spark.read.schema(rows.schema).parquet(path).select(rows.columns)
    return WriteResult(path, written_df, observation.get, num_buckets)


def read_buckets(
    spark: SparkSession,
    path_glob: str,
    schema: str,
    spec: TableSpec,
    bucket_ids: Collection[int] | None = None,
) -> DataFrame:
    """Read the directories matching a glob, exposing their bucketing to the query planner.

    If ``bucket_ids`` is given, files in all other buckets are pruned.
    """
    aliases = {name: _partition_column_alias(name) for name in spec.partition_by}
    table_schema = StructType.fromDDL(schema)
    file_schema = StructType(
        [StructField(aliases.get(f.name, f.name), f.dataType) for f in table_schema]
    )
    location = (
        (path_glob + "/*=*" * len(aliases)).replace("\\", "\\\\").replace("'", "\\'")
    )
    key = ", ".join(spec.bucket_key)
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({file_schema.toDDL()}) USING parquet CLUSTERED BY ({key})"
            f" SORTED BY ({key}) INTO {spec.buckets} BUCKETS LOCATION '{location}'"
        )
        df = spark.table(table_name)
    if bucket_ids is not None:
        df = df.filter(
            f"{_BUCKET_ID_EXPR} IN ({', '.join(map(str, bucket_ids)) or -1})"
        )
    return df.toDF(*table_schema.names)


def _partition_column_alias(partition_column: str) -> str:
    """Return a partition column's in-file alias, as multi-directory scans lack partition values."""
    return f"_{partition_column}"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tallyhouse_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
