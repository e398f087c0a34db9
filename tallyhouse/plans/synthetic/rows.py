"""Generators for synthetic users, logins, operations, orders and ledger rows.

Every value is derived from a hash of the seed and the row's key, so the same seed produces the same
tables on any cluster and retried tasks write identical rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.chance import uniform
from tallyhouse.functions.keys import hash_key
from tallyhouse.functions.money import AMOUNT_TYPE, DEPOSIT, WITHDRAWAL
from tallyhouse.functions.rules import first_matching_rule
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.plans.raw.cleaning import clean_operations, clean_orders
from tallyhouse.sources.inputs import DEMO, REAL

# Relative frequencies of the generated values.
COUNTRIES = {
    "Canada": 0.1,
    "Cyprus": 0.18,
    "Egypt": 0.216,
    "Georgia": 0.2016,
    "Indonesia": 0.1512,
    "Kenya": 0.0907,
    "Brazil": 0.0423,
    "France": 0.0145,
    "Australia": 0.0033,
    "Great Britain": 0.0004,
}
ACCOUNT_TYPES = {REAL: 0.5, DEMO: 0.5}
OPERATION_TYPES = {DEPOSIT: 0.6, WITHDRAWAL: 0.4}
AMOUNT_CEILINGS = {"2000": 0.4, "2500": 0.6}

MAX_LOGINS_PER_USER = 5
ATTEMPTS_PER_LOGIN = 5
ACCOUNT_HISTORY = timedelta(hours=2500)
LEDGER_HISTORY = timedelta(days=58)
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SyntheticDataGenerator:
    """Generates deterministic synthetic rows with event times before ``end``."""

    spark: SparkSession
    end: datetime
    seed: int

    def users(
        self, count: int, country_weights: Mapping[str, float] = COUNTRIES
    ) -> DataFrame:
        return self._numbers(count).select(
            self._uid(F.col("n")).alias("uid"),
            self._time(ACCOUNT_HISTORY, "registration", "n").alias("registration_date"),
            self._choice(country_weights, "country", "n").alias("country"),
        )

    def logins(self, users: DataFrame) -> DataFrame:
        """Generate zero to five logins per user."""
        login_count = F.floor(self._draw("logins", "uid") * (MAX_LOGINS_PER_USER + 1))
        return (
            _repeat_rows(users, MAX_LOGINS_PER_USER)
            .filter(F.col("n") <= login_count)
            .select(
                F.md5(F.concat_ws(":", "uid", "n")).alias("login"),
                F.col("uid").alias("user_uid"),
                self._choice(ACCOUNT_TYPES, "account", "uid", "n").alias(
                    "account_type"
                ),
            )
        )

    def operations(self, users: DataFrame, logins: DataFrame) -> DataFrame:
        """Generate random operations and keep those that pass the raw layer's cleaning rules."""
        attempts = _repeat_rows(
            logins.filter(F.col("account_type") == REAL), ATTEMPTS_PER_LOGIN
        )
        candidates = attempts.select(
            "login", *self._movement(ACCOUNT_HISTORY, "login", "n")
        )
        return clean_operations(candidates, logins, users)

    def orders(self, logins: DataFrame, operations: DataFrame) -> DataFrame:
        """Generate random closed orders and keep those that pass the raw layer's cleaning rules."""
        close_time = self._time(ACCOUNT_HISTORY, "close", "login", "n").alias(
            "order_close_date"
        )
        candidates = _repeat_rows(logins, ATTEMPTS_PER_LOGIN).select(
            "login", close_time
        )
        return clean_orders(candidates, logins, operations)

    def ledger(
        self, count: int, user_count: int, lookback: timedelta = LEDGER_HISTORY
    ) -> DataFrame:
        """Generate ledger rows distributed uniformly over the first ``user_count`` users."""
        return self._numbers(count).select(
            hash_key(F.lit(f"{self.seed}:row:"), F.col("n")).alias("id"),
            *self._movement(lookback, "n"),
            self._uid(F.floor(self._draw("owner", "n") * user_count)).alias("user_id"),
            timestamp_literal(self.end).alias("load_dttm"),
        )

    def _numbers(self, count: int) -> DataFrame:
        num_partitions = max(
            count // _ROWS_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        return self.spark.range(count, numPartitions=num_partitions).toDF("n")

    def _uid(self, user_index: Column) -> Column:
        return hash_key(F.lit(f"{self.seed}:user:"), user_index)

    def _draw(self, salt: str, *key_columns: str) -> Column:
        return uniform(f"{self.seed}:{salt}", *key_columns)

    def _choice(
        self, weights: Mapping[str, float], salt: str, *key_columns: str
    ) -> Column:
        upper_bounds = dict(zip(weights, accumulate(weights.values()), strict=True))
        sample = self._draw(salt, *key_columns) * max(upper_bounds.values())
        return first_matching_rule(
            {value: sample <= bound for value, bound in upper_bounds.items()}
        )

    def _time(self, lookback: timedelta, salt: str, *key_columns: str) -> Column:
        return timestamp_literal(self.end) - F.lit(lookback) * self._draw(
            salt, *key_columns
        )

    def _movement(self, lookback: timedelta, *key_columns: str) -> list[Column]:
        max_amount = self._choice(AMOUNT_CEILINGS, "ceiling", *key_columns).cast("int")
        return [
            self._choice(OPERATION_TYPES, "type", *key_columns).alias("operation_type"),
            self._time(lookback, "date", *key_columns).alias("operation_date"),
            (self._draw("amount", *key_columns) * max_amount)
            .cast(AMOUNT_TYPE)
            .alias("amount"),
        ]


def _repeat_rows(df: DataFrame, times: int) -> DataFrame:
    return df.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(times))))
