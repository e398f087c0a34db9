"""Expose warehouse tables as temporary views for Spark SQL queries."""

from pyspark.sql import SparkSession

from tallyhouse import files
from tallyhouse.sources.manifest import Manifest
from tallyhouse.sources.table import Table


def register_views(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Register each stored table as a temporary view ``<layer>_<table>`` and return the names.

    Each view is a snapshot; register again to see later changes. Quarantine tables, which are
    nested one directory deeper, are skipped.
    """
    view_names = []
    for layer in files.list_names(spark, f"{warehouse_dir}/*"):
        for name in files.list_names(spark, f"{warehouse_dir}/{layer}/*"):
            path = f"{warehouse_dir}/{layer}/{name}"
            if Manifest.newest(spark, path).version:
                Table.open(spark, path).read().createOrReplaceTempView(
                    f"{layer}_{name}"
                )
                view_names.append(f"{layer}_{name}")
    return view_names
