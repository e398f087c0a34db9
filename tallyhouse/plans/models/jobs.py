"""Model training and scoring jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.models import anomalies, clusters, conversion, segments
from tallyhouse.run import Run
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.inputs import (
    LANDING_LOGINS,
    LOGINS,
    OPERATIONS,
    SOURCE,
    TARGET,
    USERS,
)

# Operations from the last few hours may not have arrived yet, so labels exclude that period.
LATE_ARRIVAL_MARGIN = timedelta(hours=4)


def shared_login_clusters(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster users who share logins, directly or transitively, under their smallest uid.

    Such a cluster is likely one person or firm. Every owner gets a row, including those with no
    shared logins.
    """
    ctx = Run(spark, input_dir, settings)
    return clusters.cluster_owners(
        union_all([ctx.read(LOGINS), ctx.read(LANDING_LOGINS)])
    )


def deposit_conversion_model(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Model who deposits within 14 days of registering, and score all users past that horizon.

    A quarter of the users, flagged ``holdout``, are excluded from training to evaluate the model.
    """
    tables = map(Run(spark, input_dir, settings).read, (USERS, LOGINS, OPERATIONS))
    return conversion.score_conversions(
        *tables, settings.run_time - LATE_ARRIVAL_MARGIN
    )


def user_segments(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster users into five segments by deposit and withdrawal behaviour.

    Each user's row includes the counts and totals used to assign ``segment``; 0 is least active.
    """
    return segments.segment_users(
        Run(spark, input_dir, settings).read_store(), settings.seed
    )


def ledger_anomaly_scores(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score operations that match in both ledgers against their user's usual amounts and hours.

    Reconciliation cannot catch a bad operation that was replicated correctly. Each operation gets
    an ``amount_score`` and a ``timing_score`` based on the user's ``history_rows`` in the store,
    and ``score`` is their sum. ``unusual`` flags operations that are a thousand times less likely
    than the user's norm, occur at a rare hour, or have a non-positive amount. ``reason`` says which.
    """
    ctx = Run(spark, input_dir, settings)
    return anomalies.score_anomalies(
        ctx.read(SOURCE), ctx.read(TARGET), ctx.read_store()
    )
