"""Map-side joins and filters that avoid shuffling a large table to match a few keys.

Adaptive query execution only detects that one side of a join is small after shuffling both. These
operators measure that side first, and broadcast it only if it fits the broadcast limit.
"""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.tuning import BROADCAST_BYTES, is_small

# Memory overhead of a broadcast hash table, excluding string data.
_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 16
_BYTES_PER_WORD = 64

# The Bloom filter's false positive rate is 0.5% at its target load and 17% at its maximum load.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16


def estimate_broadcast_size(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the broadcast size in bytes. Assumes a flat schema."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    fixed_size = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns))
    row_size = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols), fixed_size
    )
    return F.coalesce(F.sum(row_size), F.lit(0))


def estimate_distinct_keys(hashes: Column) -> Column:
    """Return an aggregate that estimates the number of distinct non-null key hashes, erring high."""
    return F.least(F.count(hashes), F.ceil(1.2 * F.approx_count_distinct(hashes)))


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast one side of a unique-key join, falling back to a shuffle if it is too large."""
    return (
        F.broadcast(rows)
        if size_bytes <= BROADCAST_BYTES.of(rows.sparkSession)
        else rows
    )


def adaptive_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Join facts to a dimension, broadcasting it if it fits and falling back to ``salted_join``."""
    if is_small(facts):
        return facts.join(dimension, on, how)
    materialized = materialize(dimension, size=estimate_broadcast_size(dimension))
    if materialized.measures["size"] <= BROADCAST_BYTES.of(facts.sparkSession):
        return facts.join(F.broadcast(materialized.rows), on, how)
    return salted_join(facts, materialized.rows, on, how, spread_by=spread_by)


class KeyBloomFilter:
    """A join pre-filter that keeps all rows matching ``keys``, plus some false positives.

    This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets a few bits in
    one 64-bit word, and the words are broadcast. Its size is capped by the broadcast limit; if there
    are too many keys to fit, all rows are kept. Spark's own runtime filters cannot be requested
    explicitly, and by default are only considered for inputs of a few megabytes.

    ``keys`` may contain duplicates. It is read twice, so it should be a plain scan, unless
    ``key_count`` was precomputed with ``estimate_distinct_keys``. That count only sizes the filter.
    """

    def __init__(self, keys: DataFrame, key_count: int | None = None):
        self._keys, self._key_count = keys, key_count

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows if is_small(rows) or not self._words else self._joined(rows, "semi")

    def mark(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row passes the filter."""
        if is_small(rows) or not self._words:
            return rows.withColumn(output_col, F.lit(True))
        flagged = self._joined(rows, "left").withColumn(
            output_col, F.isnotnull("_set_word")
        )
        return flagged.drop("_set_word", "_set_bits")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        words = self._placed(self._keys).groupBy("_word").agg(F.bit_or("_bits"))
        might_contain = F.expr("_word = _set_word AND (_bits & ~_set_bits) = 0")
        bloom_filter = F.broadcast(words.toDF("_set_word", "_set_bits"))
        return (
            self._placed(rows)
            .join(bloom_filter, might_contain, how)
            .drop("_word", "_bits")
        )

    @cached_property
    def _words(self) -> int:
        """The filter size in words, or 0 if the size limit would cause too many false positives."""
        max_words = BROADCAST_BYTES.of(self._keys.sparkSession) // _BYTES_PER_WORD
        key_count = self._key_count
        if key_count is None:
            key_count = self._keys.agg(
                estimate_distinct_keys(F.xxhash64(*self._keys.columns))
            ).first()[0]
        return (
            min(max_words, key_count // _KEYS_PER_WORD + 1)
            if key_count <= max_words * _MAX_KEYS_PER_WORD
            else 0
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        key_cols = self._keys.columns
        one = F.lit(1).cast("bigint")
        # No mask is needed: a 64-bit shift uses only the low six bits of the shift amount.
        shifts = [F.shiftright(F.hash(*key_cols), 6 * n) for n in range(_BITS_PER_KEY)]
        bit_masks = [F.call_function("shiftleft", one, shift) for shift in shifts]
        return rows.withColumns(
            {
                # Spark treats pmod as nullable; coalesce avoids a null check that recomputes each key.
                "_word": F.coalesce(
                    F.pmod(F.xxhash64(*key_cols), self._words), F.lit(0)
                ),
                "_bits": reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks),
            }
        )
