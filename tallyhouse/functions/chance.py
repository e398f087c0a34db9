"""Deterministic pseudo-random values derived by hashing a row's columns.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_HASH_BUCKETS = 1_000_000


def uniform(seed: int | str, *columns: Column | str) -> Column:
    """Return a uniform value in [0, 1). Different seeds give independent samples."""
    mantissa = F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), *columns), 11)
    return mantissa / float(2**53)


def hash_bucket(salt: str, key: Column) -> Column:
    """Return a bucket id in ``[0, NUM_HASH_BUCKETS)``, reproducible on any system with MD5."""
    hex_prefix = F.substring(F.md5(F.concat(F.lit(f"{salt}:"), key)), 1, 8)
    return (F.conv(hex_prefix, 16, 10).cast("bigint") % NUM_HASH_BUCKETS).cast("int")
