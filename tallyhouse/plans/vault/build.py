"""Build the vault from the raw tables and provide read access to it."""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import Rules
from tallyhouse.operators.constraints import (
    REJECT_REASON_COLUMN,
    accepted,
    flag_duplicates,
    with_reject_reason,
)
from tallyhouse.operators.frames import literal_df
from tallyhouse.operators.materialize import cached
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.vault.model import TABLES, VaultTable
from tallyhouse.run import Run
from tallyhouse.session import run_concurrently
from tallyhouse.sources.quarantine import RoutedDraft, route
from tallyhouse.sources.spec import COUNT, TEXT, TIME, TableSpec

log = logging.getLogger(__name__)

# Counts of loaded rows with attribute length violations, per vault table and affected build.
FINDINGS = TableSpec(
    "audit",
    "vault_findings",
    {"load_dttm": TIME, "table_name": TEXT, "finding": TEXT, "row_count": COUNT},
    key=("load_dttm", "table_name", "finding"),
)

# Returns the DataFrame for a given vault table. Reports read the vault through this interface.
VaultReader = Callable[[VaultTable], DataFrame]


def rebuild(run: Run, *tables: VaultTable) -> list[RoutedDraft]:
    """Rebuild vault tables and their quarantine tables from the raw tables.

    Hash keys need no hub lookup, so all tables are written concurrently while the raw tables' keys
    are validated. Nothing is published unless every write and check succeeds. If a check finds
    exact duplicates, the affected tables are rewritten with the duplicates quarantined.
    """
    source_specs = dict.fromkeys(table.origin for table in tables)
    with _read_raw_tables(run, tables) as raw:
        checks = [partial(spec.check_key, raw[spec]) for spec in source_specs]
        writes = [partial(_write_draft, run, raw, table) for table in tables]
        results = run_concurrently(run.spark, *checks, *writes)
        has_duplicates = dict(zip(source_specs, results))
        drafts = [
            (
                _write_draft(run, raw, table, without_copies=True)
                if has_duplicates[table.origin]
                else draft
            )
            for table, draft in zip(tables, results[len(checks) :], strict=True)
        ]
    for draft in drafts:
        draft.publish()
    _report_length_violations(run, dict(zip(tables, drafts, strict=True)))
    return drafts


def validate_business_keys(
    rows: DataFrame,
    source_spec: TableSpec,
    reject_rules: Rules,
    known_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Add a reject reason to rows that match ``reject_rules`` or have an unknown business key."""
    # A row may be duplicated any number of times, so include the input partition ID in the salt.
    salt_columns = [*source_spec.key, F.spark_partition_id()]
    flagged_df, unknown_key_rules = rows, {}
    for column, keys_df in known_keys.items():
        lookup_df = keys_df.toDF(column).withColumn(f"_known_{column}", F.lit(True))
        flagged_df = salted_join(
            flagged_df, lookup_df, column, "left", spread_by=salt_columns
        )
        unknown_key_rules[f"unknown_{column}"] = F.isnull(f"_known_{column}")
    return with_reject_reason(flagged_df, {**reject_rules, **unknown_key_rules}).select(
        *rows.columns, REJECT_REASON_COLUMN
    )


def get_vault_reader(run: Run, shows_keys: bool = True) -> VaultReader:
    """Return a reader for the stored vault, or for views over raw tables if it is incomplete.

    If ``shows_keys`` is false, the views use business keys in place of hash keys.
    """
    if all(run.has_stored(table.spec) for table in TABLES):
        return lambda table: run.table(table.spec).read()
    return partial(_build_view, run, hashed=shows_keys)


def _build_view(run: Run, table: VaultTable, hashed: bool) -> DataFrame:
    """Build an unmaterialized view of a vault table without validating its keys against the hubs.

    Reports join users to satellites through the link, which drops unknown keys anyway.
    """
    valid_df = accepted(with_reject_reason(run.read(table.origin), table.faults()))
    vault_df = table.stamp(valid_df, table.origin.full_name, run.time)
    unhashed_keys = {
        name: F.concat(*key_columns) for name, key_columns in table.hash_keys.items()
    }
    return table.spec.conform(
        vault_df if hashed else vault_df.withColumns(unhashed_keys)
    )


@contextmanager
def _read_raw_tables(
    run: Run, tables: Sequence[VaultTable]
) -> Iterator[dict[TableSpec, DataFrame]]:
    """Yield a build's raw tables, caching those that feed several vault tables to avoid rescans."""
    consumer_counts = Counter(table.origin for table in tables)
    lookup_specs = [
        entity.origin for table in tables for entity in table.entities.values()
    ]
    raw = {spec: run.read(spec) for spec in {*consumer_counts, *lookup_specs}}
    with ExitStack() as cache_stack:
        for spec in consumer_counts:
            if consumer_counts[spec] > 1:
                cache_stack.enter_context(cached(raw[spec]))
        yield raw


def _write_draft(
    run: Run,
    raw: Mapping[TableSpec, DataFrame],
    table: VaultTable,
    without_copies: bool = False,
) -> RoutedDraft:
    source_spec = table.origin
    known_keys = {
        column: raw[entity.origin].select(entity.business_key)
        for column, entity in table.entities.items()
        if entity.origin is not source_spec
    }
    source_df = raw[source_spec]
    reject_rules = table.faults()
    if without_copies:
        log.warning(
            "%s holds exact copies of some rows; one of each is loaded",
            source_spec.full_name,
        )
        source_df = flag_duplicates(source_df, "_copy")
        reject_rules = {**reject_rules, "exact_copy": F.col("_copy")}
    vault_df = table.stamp(
        validate_business_keys(source_df, source_spec, reject_rules, known_keys),
        source_spec.full_name,
        run.time,
    )
    length_metrics = {
        finding: F.count_if(is_too_long & F.isnull(REJECT_REASON_COLUMN))
        for finding, is_too_long in table.overlong_attributes().items()
    }
    return route(
        vault_df,
        run.table(table.spec),
        run.quarantine(source_spec, table.spec),
        **length_metrics,
    )


def _report_length_violations(
    run: Run, drafts: Mapping[VaultTable, RoutedDraft]
) -> None:
    findings = [
        (table.spec.name, finding, count)
        for table, draft in drafts.items()
        for finding in table.overlong_attributes()
        if (count := draft.loaded.measures[finding])
    ]
    for finding in findings:
        log.warning("vault.%s: %s in %d rows, which were loaded all the same", *finding)
    if findings:
        findings_df = literal_df(
            run.spark, findings, "table_name string, finding string, row_count bigint"
        )
        run.table(FINDINGS).upsert(findings_df.withColumn("load_dttm", run.time))
