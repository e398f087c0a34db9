"""Deterministic, bounded-size sampling for fitting small models."""

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest key hashes, ordered by hash.

    Rows are pre-filtered on the hash so that the scan emits little more than the sample.
    """
    row_count = df.count()
    unit_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2**53
    fraction = (max_rows + 5 * sqrt(max_rows)) / max(row_count, 1)
    return df.filter(unit_hash < fraction).orderBy(unit_hash).limit(max_rows)
