"""Spark session settings that control task partitioning and memory usage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Keys with more rows than this are hot keys and are split into slices of about this size.
ROWS_PER_SLICE = ConfigLimit("spark.tallyhouse.rowsPerSlice", 20_000)
# Maximum broadcast size, checked against the size measured before broadcasting.
BROADCAST_BYTES = ConfigLimit("spark.tallyhouse.broadcastBytes", 128 * 1024**2)
# Target size of each hash bucket in a stored table.
BUCKET_BYTES = ConfigLimit("spark.tallyhouse.bucketBytes", 256 * 1024**2)
# Up to this size, sampling, measuring or bucketing an input costs more time than it saves.
SMALL_INPUT_BYTES = ConfigLimit("spark.tallyhouse.smallInputBytes", 4 * 1024**2)
# A stream stops tracking, and then ignores, files this much older than its latest file.
MAX_FILE_AGE_DAYS = ConfigLimit("spark.tallyhouse.fileMemoryDays", 366)


def is_small(df: DataFrame) -> bool:
    """Return whether the optimizer's file-based size estimate is small, without running a job."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= SMALL_INPUT_BYTES.of(df.sparkSession)
