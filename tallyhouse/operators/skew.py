"""Hot key detection and salted joins to avoid straggler tasks on skewed data."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil, log2
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.tuning import ROWS_PER_SLICE, is_small

_SAMPLED_ROWS_PER_SLICE = 40
# Maximum slices per table; very large tables get larger slices instead. A key is split when it
# exceeds one slice, so this also caps the number of hot keys.
_SLICES_PER_TABLE = 65_536


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of the key columns, estimated from a sample.

    Hot keys only affect how rows are distributed across tasks, never the results. Keys are stored
    as 64-bit hashes, so memory use is bounded and null is handled like any other key.
    """

    columns: tuple[str, ...]
    # Maps each hot key's hash to its size in slices.
    sizes: Mapping[int, float] = field(default_factory=dict)
    sampled_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> Self:
        """Detect hot keys by sampling. This triggers a job, so pass a plain scan where possible."""
        if is_small(df):
            return cls(columns)
        return cls.in_sample(sample_for_skew(df.select(*columns)), *columns)

    @classmethod
    def in_sample(cls, sample: DataFrame, *columns: str) -> Self:
        """Detect hot keys in a sample returned by ``sample_for_skew``."""
        min_threshold = ROWS_PER_SLICE.of(sample.sparkSession) * _sample_fraction(
            sample
        )
        counts = sample.groupBy(F.xxhash64(*columns).alias("hash")).agg(
            F.count("*").alias("rows")
        )
        threshold = F.greatest(
            F.lit(min_threshold), counts.agg(F.sum("rows")).scalar() / _SLICES_PER_TABLE
        )
        hot_keys = (
            counts.withColumn("size", F.col("rows") / threshold)
            .filter("size > 1")
            .collect()
        )
        return cls(
            columns,
            {key.hash: key.size for key in hot_keys},
            sum(key.rows for key in hot_keys),
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def slices(self) -> int:
        """The total size of all hot keys, in slices."""
        return ceil(sum(self.sizes.values()))

    def flag(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return self._among(self.sizes) if self else F.lit(False)

    def salts(self) -> Column:
        """Return the salt count for a row's key: its size in slices, rounded up to a power of two."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, size in self.sizes.items():
            hashes_by_salt_count[2 ** ceil(log2(size))].append(key_hash)
        return F.coalesce(
            *[
                F.when(self._among(hashes), n)
                for n, hashes in hashes_by_salt_count.items()
            ],
            F.lit(1),
        )

    def _among(self, hashes: Iterable[int]) -> Column:
        columns = ", ".join(f"`{name}`" for name in self.columns)
        return F.expr(
            f"xxhash64({columns}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
        )


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample at a rate that yields a few dozen rows per slice of a hot key."""
    return df.sample(_sample_fraction(df), seed=0)


def _sample_fraction(df: DataFrame) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_SLICE / ROWS_PER_SLICE.of(df.sparkSession))


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | HotKeys,
    how: str = "inner",
    *,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Join an arbitrarily skewed fact table to a dimension with few rows per key.

    Fact rows with hot keys are salted by a hash of ``spread_by``, which should vary within a key.
    Only the dimension rows for those keys are replicated per salt. Adaptive query execution splits
    a skewed join only between two plain shuffles; salting also works next to aggregations and
    other joins.

    ``on`` is the join key column, or ``HotKeys`` sampled from a source cheaper than ``facts``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot keep unmatched dimension rows: {how!r}")
    hot_keys = on if isinstance(on, HotKeys) else HotKeys.of(facts, on)
    if not hot_keys:
        return facts.join(dimension, list(hot_keys.columns), how)
    salt_count = hot_keys.salts()
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), salt_count))
    replicated_dim = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_facts.join(replicated_dim, [*hot_keys.columns, "_salt"], how).drop(
        "_salt"
    )
