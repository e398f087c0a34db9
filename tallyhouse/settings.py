"""Job settings and parsing of the JSON parameter file."""

import json
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any, Self

from tallyhouse.functions.times import PERIOD_TYPES
from tallyhouse.sources.inputs import LEDGER_VALUE_COLUMNS


@dataclass(frozen=True)
class Settings:
    """All job parameters except the input directory."""

    # Root directory for stored tables. If unset, each job uses its own scratch directory.
    warehouse_dir: str | None = None
    # Used as the load timestamp and as "now". The default is fixed so that calls without
    # settings are reproducible; the CLI uses the current time instead.
    run_time: datetime = datetime(2021, 2, 7)

    # Reports: the funnel's lookback window and the threshold for a large average deposit.
    lookback_days: int = 90
    deposit_threshold: Decimal = Decimal(1000)
    # Daily series start this many days before the run date.
    series_days: int = 59

    # Reconciliation: the fields to compare, and whether null versus non-null is a mismatch.
    compared_fields: tuple[str, ...] = ("amount", "operation_date", "operation_type")
    nulls_differ: bool = False
    # Rows whose amounts differ by at least this percentage are rejected. Smaller differences
    # are also rejected unless tolerate_amounts is set.
    tolerance: Decimal = Decimal("0.4")
    tolerate_amounts: bool = False
    # Partition sizing for ledger copies that are partitioned by id.
    rows_per_partition: int = 1_000_000
    max_partitions: int = 100
    # Number of id hash buckets for the store and the repaired target. 0 derives it from their size.
    ledger_buckets: int = 0
    # Number of user hash partitions in a new store, to speed up lookups of a few users.
    user_groups: int = 1
    # An operation that repeats another within this window is a potential duplicate.
    retry_window: timedelta = timedelta(hours=24)

    # Totals: the periods to aggregate by, and how long a loaded row counts as recent.
    period_types: tuple[str, ...] = ("DAY", "MONTH")
    extra_period_types: tuple[str, ...] = ("WEEK", "QUARTER", "YEAR")
    load_period: timedelta = timedelta(hours=2)
    # Whether a recent row refreshes all totals for its "user" or only those for its "period".
    refresh_scope: str = "user"
    # How often the refresh is scheduled, and the maximum number of missed runs to backfill.
    schedule_interval: timedelta = timedelta(hours=1)
    catch_up_runs: int = 2

    # Streaming: without a trigger interval, a query processes the available data and stops.
    trigger_interval: timedelta | None = None
    files_per_batch: int | None = 1000

    # Random seed for sampling, models and synthetic data.
    seed: int = 42

    def __post_init__(self) -> None:
        _validate_choices("compared_fields", self.compared_fields, LEDGER_VALUE_COLUMNS)
        _validate_choices("period_types", self.period_types, PERIOD_TYPES)
        _validate_choices("extra_period_types", self.extra_period_types, PERIOD_TYPES)
        _validate_choices("refresh_scope", [self.refresh_scope], ("user", "period"))
        if self.run_time.tzinfo:
            raise ValueError("run_time is a wall-clock time, without a zone")
        if min(self.load_period, self.schedule_interval) <= timedelta(0):
            raise ValueError("load_period and schedule_interval must be positive")
        if min(self.rows_per_partition, self.max_partitions, self.user_groups) < 1:
            raise ValueError(
                "rows_per_partition, max_partitions and user_groups must be positive"
            )
        if self.tolerance <= 0 or self.series_days < 1:
            raise ValueError("tolerance and series_days must be positive")
        if min(self.catch_up_runs, self.lookback_days, self.ledger_buckets) < 0:
            raise ValueError(
                "catch_up_runs, lookback_days and ledger_buckets cannot be negative"
            )

    @property
    def recent_since(self) -> datetime:
        """The earliest load time that counts as recent."""
        return self.run_time - self.load_period

    def earlier(self, offset: timedelta) -> Self:
        """Return a copy with the run time shifted back by ``offset``."""
        return replace(self, run_time=self.run_time - offset)

    @classmethod
    def parse(cls, values: Mapping[str, Any]) -> Self:
        """Parse JSON values such as ``{"load_period": "2 hours", "tolerance": 0.4}``."""
        unknown = sorted(set(values) - {field.name for field in fields(cls)})
        if unknown:
            raise ValueError(f"unknown parameters: {', '.join(unknown)}")
        parsed = {}
        for name, value in values.items():
            if value is not None:
                try:
                    parsed[name] = _PARSERS.get(name, int)(value)
                except (ArithmeticError, LookupError, TypeError, ValueError) as error:
                    raise ValueError(f"parameter {name} cannot be {value!r}") from error
        return cls(**parsed)


def read_parameter_file(path: str) -> dict[str, Any]:
    """Read a JSON parameter file into a dict for ``Settings.parse``."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _validate_choices(
    name: str, values: Sequence[str], allowed: Collection[str]
) -> None:
    if not values or len(set(values) & set(allowed)) < len(values):
        raise ValueError(
            f"{name} takes {', '.join(allowed)}, each at most once; not {values}"
        )


def _parse_duration(text: str) -> timedelta:
    match = re.fullmatch(r" *(\d+) *(second|minute|hour|day|week)s? *", text)
    if not match:
        raise ValueError("expected a duration such as '2 hours'")
    return timedelta(**{match[2] + "s": int(match[1])})


def _parse_naive_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_decimal(number: float | str) -> Decimal:
    return Decimal(str(number))


def _parse_bool(value: bool | str) -> bool:
    return {"true": True, "false": False}[str(value).lower()]


def _parse_names(names: str | list[str]) -> tuple[str, ...]:
    return tuple(names.split(",") if isinstance(names, str) else names)


# Parameters not listed here are parsed as integers.
_PARSERS = {
    "warehouse_dir": str,
    "run_time": _parse_naive_datetime,
    "deposit_threshold": _parse_decimal,
    "compared_fields": _parse_names,
    "nulls_differ": _parse_bool,
    "tolerance": _parse_decimal,
    "tolerate_amounts": _parse_bool,
    "retry_window": _parse_duration,
    "period_types": _parse_names,
    "extra_period_types": _parse_names,
    "load_period": _parse_duration,
    "refresh_scope": str,
    "schedule_interval": _parse_duration,
    "trigger_interval": _parse_duration,
}

DEFAULTS = Settings()
# Landing data is merged the day after its target tables were built.
NEXT_DAY = Settings(run_time=DEFAULTS.run_time + timedelta(days=1))
