"""Jobs that compute approximate metrics."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.estimates import sketches
from tallyhouse.plans.reconcile.matching import Comparison
from tallyhouse.run import Run
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.inputs import LOGINS, OPERATIONS, SOURCE, TARGET, USERS

HEAVY_HITTER_SHARE = Decimal("0.005")
BREAK_SAMPLE_RATE = 0.1


def approx_active_users(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write daily user sketches, and estimate active users per day, per month and overall.

    The sketches can be merged over any date range without rescanning the store. ``operation_count``
    is exact, and ``active_users`` has a standard error of under 1%.
    """
    ctx = Run(spark, input_dir, settings)
    daily_sketches = sketches.daily_user_sketches(ctx.read_store())
    return sketches.active_users(
        ctx.table(sketches.DAILY_USERS).replace(daily_sketches).rows
    )


def approx_amount_quantiles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper percentiles of deposits and withdrawals per month.

    ``p50``, ``p90`` and ``p99`` are observed amounts, with a rank error well under 0.5%.
    """
    return sketches.estimate_amount_quantiles(
        Run(spark, input_dir, settings).read_store()
    )


def approx_funnel_percentiles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate time-to-deposit percentiles per country, to complement the funnel's means.

    ``p50_hours`` and ``p90_hours`` run from registration to the first deposit on a real account.
    """
    ctx = Run(spark, input_dir, settings)
    return sketches.estimate_wait_percentiles(
        *map(ctx.read, (USERS, LOGINS, OPERATIONS))
    )


def approx_heavy_users(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find users who account for at least 0.5% of the store's rows and so dominate every refresh.

    Only candidate selection is approximate: ``estimated_rows`` and ``total_rows`` are exact.
    """
    return sketches.find_heavy_hitters(
        Run(spark, input_dir, settings).read_store(), HEAVY_HITTER_SHARE
    )


def approx_break_rate(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the source's reconciliation break rate from a 10% sample of ids.

    A sampled id counts as ``broken`` if it is not clean, including when it is missing from the
    target. This shows whether a full run is worth starting, at a tenth of the shuffle cost.
    """
    ctx = Run(spark, input_dir, settings)
    ledgers = ctx.read(SOURCE), ctx.read(TARGET)
    return sketches.break_rate(
        *ledgers, Comparison.of(settings), BREAK_SAMPLE_RATE, settings.seed
    )
