"""Metrics for table constraint violations. Each check reads only the columns it needs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import differs
from tallyhouse.functions.times import ISO_JSON_OPTIONS
from tallyhouse.operators.constraints import any_null
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.spec import COUNT, TEXT, TableSpec

DUPLICATE_KEYS = TableSpec(
    "audit",
    "repeated_keys",
    {"table_name": TEXT, "key": TEXT, "row_count": COUNT, "conflicting": "boolean"},
    key=("table_name", "key"),
)


def repeated_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return duplicate keys as JSON, flagging those whose rows differ in more than load time."""
    value_columns = [
        name for name in spec.columns if name not in (*spec.key, "load_dttm")
    ]
    values = F.struct(*value_columns)
    has_conflict = (
        differs(F.min(values), F.max(values)) if value_columns else F.lit(False)
    )
    return (
        df.dropna(subset=spec.key)
        .groupBy(*spec.key)
        .agg(F.count("*").alias("row_count"), has_conflict.alias("conflicting"))
        .filter(F.col("row_count") > 1)
        .select(
            _table_name(spec),
            F.to_json(F.struct(*spec.key), ISO_JSON_OPTIONS).alias("key"),
            "row_count",
            "conflicting",
        )
    )


def summarize_keys(
    tables: Mapping[TableSpec, DataFrame], duplicates: DataFrame
) -> DataFrame:
    """Return row and key counts per table, using ``duplicates`` to avoid a distinct count."""
    row_counts = union_all(
        df.select(
            _table_name(spec),
            F.count("*").alias("row_count"),
            F.count_if(any_null(spec.key)).alias("null_key_rows"),
        )
        for spec, df in tables.items()
    )
    duplicate_counts = duplicates.groupBy("table_name").agg(
        F.sum(F.col("row_count") - 1).alias("surplus_rows"),
        F.count("*").alias("repeated_keys"),
        F.count_if("conflicting").alias("conflicting_keys"),
    )
    return (
        row_counts.join(duplicate_counts, "table_name", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "row_count",
            "null_key_rows",
            "row_count - null_key_rows - surplus_rows AS distinct_keys",
            "repeated_keys",
            "conflicting_keys",
        )
    )


def count_nulls(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count nulls per column and check them against the not-null constraints."""
    metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.lit(name in spec.required).alias("required"),
        )
        for name in spec.columns
    ]
    passed = ~F.col("required") | (F.col("null_count") == 0)
    return _aggregate_per_column(df, spec, metrics).withColumn("passed", passed)


def lengths(df: DataFrame, spec: TableSpec, limits: Mapping[str, int]) -> DataFrame:
    """Return the maximum character length and over-limit row count per column in ``limits``."""
    metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limit).alias("length_limit"),
            F.max(F.length(name)).alias("max_length"),
            F.count_if(F.length(name) > limit).alias("over_limit"),
        )
        for name, limit in limits.items()
    ]
    return _aggregate_per_column(df, spec, metrics)


def count_orphan_rows(
    df: DataFrame, spec: TableSpec, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    """Count the rows whose foreign key is null or unmatched. Only distinct values are looked up."""
    key_counts = df.groupBy(F.col(foreign_key).alias("value")).agg(
        F.count("*").alias("rows")
    )
    known_keys = parent_keys.toDF("value").withColumn("known", F.lit(True))
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & F.col("known").isNull()
    return (
        key_counts.join(known_keys, "value", "left")
        .select(
            _table_name(spec),
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_null, F.col("rows"))).alias("null_rows"),
            F.sum(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
        .fillna(0)
    )


def _table_name(spec: TableSpec) -> Column:
    return F.lit(spec.name).alias("table_name")


def _aggregate_per_column(
    df: DataFrame, spec: TableSpec, aggregates: list[Column]
) -> DataFrame:
    aggregated = df.agg(F.array(*aggregates).alias("columns"))
    return aggregated.select(_table_name(spec), F.inline("columns"))
