"""Job registry and lookup of each job's equivalent SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "plans.raw",
    "plans.vault",
    "plans.reports",
    "plans.reconcile",
    "plans.store",
    "plans.totals",
    "plans.quality",
    "plans.estimates",
    "plans.models",
    "streaming",
)


def jobs() -> dict[str, Job]:
    """Return the public functions of every ``jobs`` module, keyed by name."""
    modules = [import_module(f"tallyhouse.{package}.jobs") for package in _PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job run with default settings.

    The query reads views of the input tables and is the specification the job is tested against.
    Returns None for estimate and model jobs, which have no SQL equivalent.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
