"""Validation of delivered ledger rows and change detection against the store."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import is_uuid
from tallyhouse.functions.rules import (
    Rules,
    all_matching_rules,
    differs,
    first_matching_rule,
)
from tallyhouse.operators.compare import join_for_comparison
from tallyhouse.operators.constraints import (
    REJECT_REASON_COLUMN,
    accepted,
    with_reject_reason,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.narrowing import KeyBloomFilter, adaptive_lookup_join
from tallyhouse.operators.ranking import max_row_per_group
from tallyhouse.sources.inputs import LEDGER_COLUMNS, LEDGER_VALUE_COLUMNS, STORE
from tallyhouse.sources.spec import TEXT

_UUID_COLUMNS = ("id", "user_id")

# The delivered_* columns preserve the original value of any UUID that was not already lowercase.
ACCEPTED_DELIVERIES = replace(
    STORE,
    layer="stage",
    name="accepted_deliveries",
    columns=LEDGER_COLUMNS | {f"delivered_{name}": TEXT for name in _UUID_COLUMNS},
)

# Deduplication keeps the latest load per id. The other columns are deterministic tie-breakers.
PRECEDENCE_COLUMNS = (
    "load_dttm",
    "amount",
    "operation_date",
    "operation_type",
    "user_id",
)


def id_validation_rules() -> Rules:
    """Return rules that require ``id`` to be a UUID and ``user_id`` to be a UUID or null."""
    return {
        "null_id": F.col("id").isNull(),
        "bad_id": ~is_uuid(F.col("id")),
        "bad_user_id": ~is_uuid(F.col("user_id")),
    }


def normalize_uuids(valid_rows: DataFrame) -> DataFrame:
    """Lowercase the UUID columns of valid rows."""
    return valid_rows.withColumns({name: F.lower(name) for name in _UUID_COLUMNS})


def validate_deliveries(delivered: DataFrame) -> DataFrame:
    """Validate rows for ``ACCEPTED_DELIVERIES``, rejecting all otherwise valid rows sharing an id.

    UUIDs are lowercased in accepted rows. Rejected rows keep their original values.
    """
    validated = with_reject_reason(delivered, id_validation_rules()).withColumn(
        "folded_id", F.lower("id")
    )
    duplicate_ids = (
        accepted(validated)
        .groupBy("folded_id")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    # Include the source partition id in the salt, since nothing else distinguishes identical rows.
    salt_columns = [*LEDGER_COLUMNS, F.spark_partition_id()]
    joined = adaptive_lookup_join(
        validated, duplicate_ids, "folded_id", "left", spread_by=salt_columns
    )
    duplicate_reason = F.when(F.isnotnull("copies"), "repeated_id")
    flagged = joined.withColumn(
        REJECT_REASON_COLUMN, F.coalesce(REJECT_REASON_COLUMN, duplicate_reason)
    )
    uuid_exprs = {}
    for name in _UUID_COLUMNS:
        uuid_exprs[name] = F.when(
            F.isnull(REJECT_REASON_COLUMN), F.lower(name)
        ).otherwise(F.col(name))
        uuid_exprs[f"delivered_{name}"] = F.nullif(F.col(name), uuid_exprs[name])
    return flagged.withColumns(uuid_exprs)


def verdicts(accepted_rows: DataFrame, rejected_rows: DataFrame) -> DataFrame:
    """Return accepted and quarantined rows with their original values and validation result."""
    original_uuids = {
        name: F.coalesce(f"delivered_{name}", name) for name in _UUID_COLUMNS
    }
    accepted_exprs = {
        **original_uuids,
        "canonical_id": F.col("id"),
        "verdict": F.lit("accepted"),
    }
    rejected_exprs = {
        "canonical_id": F.when(is_uuid(F.col("id")), F.lower("id")),
        "verdict": F.col(REJECT_REASON_COLUMN),
    }
    combined = union_all(
        [
            accepted_rows.withColumns(accepted_exprs),
            rejected_rows.withColumns(rejected_exprs),
        ]
    )
    return combined.select(*LEDGER_COLUMNS, "canonical_id", "verdict")


def compute_upserts(stored: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Return each id's latest row if it is new (``inserted``) or newer than stored (``updated``).

    For updates, ``replaces`` holds the stored row being replaced.
    """
    latest_rows = max_row_per_group(
        normalize_uuids(valid_rows), ["id"], PRECEDENCE_COLUMNS
    )
    new_load = F.col("new_load_dttm")
    old_load = F.col("old_load_dttm")
    action = first_matching_rule(
        {
            "inserted": ~F.col("in_old"),
            "updated": (new_load > old_load)
            | (new_load.isNotNull() & old_load.isNull()),
        }
    )
    new_columns, old_columns = (
        [F.col(f"{side}_{n}").alias(n) for n in PRECEDENCE_COLUMNS]
        for side in ("new", "old")
    )
    replaced_row = F.when(F.col("in_old"), F.struct(*old_columns))
    return (
        join_for_comparison(["id"], "left", new=latest_rows, old=stored)
        .select(
            "id", *new_columns, action.alias("action"), replaced_row.alias("replaces")
        )
        .filter(F.isnotnull("action"))
    )


def find_reload_conflicts(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the source ids that already exist in the store, with any fields that differ."""
    change_rules = {
        name: differs(F.col(f"source_{name}"), F.col(f"stored_{name}"))
        for name in sorted(LEDGER_VALUE_COLUMNS)
    }
    return (
        join_for_comparison(
            ["id"],
            "inner",
            source=source,
            stored=KeyBloomFilter(source.select("id"))(stored),
        )
        .withColumn("changed_fields", all_matching_rules(change_rules))
        .select(
            "id",
            F.when(F.size("changed_fields") == 0, "same")
            .otherwise("changed")
            .alias("status"),
            "changed_fields",
            "stored_amount",
            "source_amount",
            "stored_load_dttm",
        )
    )
