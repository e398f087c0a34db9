"""History satellites (SCD Type 2) storing each attribute version with its validity interval."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import hash_key
from tallyhouse.functions.rules import differs
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.timeline import RunningAggregate, TimeSlicer
from tallyhouse.sources.inputs import LOGIN_LENGTH
from tallyhouse.sources.spec import TEXT, TIME, TableSpec


@dataclass(frozen=True)
class TrackedAttribute:
    """A ``value`` column tracked per ``key`` across a base table and later extracts."""

    key: str
    value: str

    def observations(self, base_df: DataFrame, extracts_df: DataFrame) -> DataFrame:
        """Return one observed value per key and ``valid_from``.

        The base table supplies the initial values, with a null ``valid_from``. If extracts share a
        key and load time, the maximum value is used so that their order does not affect the result.
        """
        deduplicated_df = (
            extracts_df.dropna(subset=[self.key, "load_dttm"])
            .groupBy(self.key, F.col("load_dttm").alias("valid_from"))
            .agg(F.max(self.value).alias(self.value))
        )
        initial_df = base_df.select(
            self.key, timestamp_literal(None).alias("valid_from"), self.value
        )
        return initial_df.union(deduplicated_df)

    def versions(self, base_df: DataFrame, extracts_df: DataFrame) -> DataFrame:
        """Return the observations that change the value, adding ``version`` and ``valid_to``.

        Reverting to an earlier value creates a new version.
        """
        load_times_df = extracts_df.withColumnRenamed("load_dttm", "valid_from")
        slicer = TimeSlicer(load_times_df, [self.key], "valid_from")
        observations_df = slicer.running(
            self.observations(base_df, extracts_df),
            previous=RunningAggregate(
                F.max, F.struct("valid_from", self.value), include_own_row=False
            ),
        )
        previous = F.col("previous")
        is_changed = previous.isNull() | differs(
            previous[self.value], F.col(self.value)
        )
        return slicer.running(
            observations_df.filter(is_changed).drop("previous"),
            version=RunningAggregate(F.sum, F.lit(1)),
            valid_to=RunningAggregate(
                F.min, F.col("valid_from"), include_own_row=False, from_the_end=True
            ),
        )


def _make_history_spec(name: str, key: str, value: str) -> TableSpec:
    columns = {
        key: TEXT,
        "version": "int",
        value: TEXT,
        "valid_from": TIME,
        "valid_to": TIME,
    }
    return TableSpec(
        "vault", name, columns, key=(key, "version"), required=(key, "version")
    )


COUNTRY = TrackedAttribute("uid", "country")
OWNER = TrackedAttribute("login", "user_uid")

S_USERS_HISTORY = _make_history_spec("s_users_history", "user_hash_key", "country")
S_OWNERS_HISTORY = _make_history_spec(
    "s_owners_history", "login_hash_key", "user_hash_key"
)


def build_country_history(users_df: DataFrame, extracts_df: DataFrame) -> DataFrame:
    """Build the country history for each user."""
    return COUNTRY.versions(users_df, extracts_df).withColumn(
        "user_hash_key", hash_key("uid")
    )


def build_owner_history(logins_df: DataFrame, extracts_df: DataFrame) -> DataFrame:
    """Build the owner history for each login the hub accepts, ignoring rows with a null owner."""
    is_valid_pair = F.isnotnull("user_uid") & (F.length("login") <= LOGIN_LENGTH)
    hash_keys = {
        "login_hash_key": hash_key("login"),
        "user_hash_key": hash_key("user_uid"),
    }
    return OWNER.versions(
        logins_df.filter(is_valid_pair), extracts_df.filter(is_valid_pair)
    ).withColumns(hash_keys)
