"""Jobs that load, query and audit the operational store."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.narrowing import broadcast_if_small
from tallyhouse.plans.store import deliveries, profile
from tallyhouse.plans.store.merging import merge_deliveries
from tallyhouse.run import Run
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.inputs import LANDING_LEDGER, SOURCE, STORE
from tallyhouse.sources.quarantine import route

AUDIT_RATE = 0.01

_USER_GROUP_SETTINGS = replace(DEFAULTS, user_groups=8)


def ledger_landing_validate(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Route delivered ledger rows to the accepted table or quarantine and return each outcome.

    The accepted table has lowercase UUIDs and unique ids.
    """
    run = Run(spark, input_dir, settings)
    validated = deliveries.validate_deliveries(run.read(LANDING_LEDGER))
    table = run.table(deliveries.ACCEPTED_DELIVERIES)
    routed = route(validated, table, run.quarantine(LANDING_LEDGER, table.spec))
    routed.publish()
    return deliveries.verdicts(routed.loaded.rows, routed.set_aside.rows)


def ods_merge_corrections(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert delivered rows and corrections into the store, keeping the latest load per id.

    Returns the whole store, each row marked ``inserted``, ``updated`` or ``kept``. Rows with
    malformed ids are quarantined.
    """
    run = Run(spark, input_dir, settings)
    existing_rows = run.ledger(STORE).writable().read()
    merge_result = merge_deliveries(run)
    changed_ids = broadcast_if_small(
        merge_result.rows.select("id"), merge_result.measures["key_bytes"]
    )
    unchanged_rows = existing_rows.join(changed_ids, "id", "anti").select(
        *STORE.columns, F.lit("kept")
    )
    return merge_result.rows.select(*STORE.columns, "action").union(unchanged_rows)


def ods_user_history(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = _USER_GROUP_SETTINGS,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return all stored rows for ``users``, defaulting to users with a ``recent`` row.

    If the store does not exist yet, it is created with ``user_groups`` partitions by user.
    Non-recent rows are written first, then recent rows as a separate load. Later loads keep this
    partitioning, and only the partitions of the requested users are read.
    """
    store = Run(spark, input_dir, settings).ledger(STORE)
    is_recent = F.col("load_dttm") >= timestamp_literal(settings.recent_since)
    store.writable(first_load=~is_recent.eqNullSafe(True))
    users = store.read().filter(is_recent) if users is None else users
    return store.history(users).withColumn("recent", is_recent.eqNullSafe(True))


def ods_reload_conflicts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify source rows whose ids are already stored as unchanged or changed before a reload."""
    run = Run(spark, input_dir, settings)
    return deliveries.find_reload_conflicts(run.read(SOURCE), run.read_store())


def ods_double_bookings(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find possible duplicate operations: same user, type and amount within ``retry_window``.

    Each row includes its id, the id of the previous matching operation and the time between them.
    Reconciliation cannot detect these retries because they appear in both ledgers.
    """
    store = Run(spark, input_dir, settings).read_store()
    return profile.find_duplicate_operations(store, settings.retry_window)


def ledger_audit_sample(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a 1% random sample of the store for audit. The ``seed`` makes it reproducible."""
    store = Run(spark, input_dir, settings).read_store()
    return profile.sample_by_id(store, AUDIT_RATE, settings.seed)


def load_lateness_profile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile arrival delays per load day to help choose the load interval and daily cutoff."""
    return profile.profile_arrival_delays(Run(spark, input_dir, settings).read_store())
