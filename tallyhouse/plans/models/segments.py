"""K-means segmentation of users by deposit and withdrawal behaviour."""

import logging
from functools import partial
from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import deposit_amount, total_or_zero, withdrawal_amount
from tallyhouse.operators.materialize import WriteResult, cached, materialize
from tallyhouse.session import run_concurrently

log = logging.getLogger(__name__)

FEATURE_COLUMNS = (
    "deposit_count",
    "withdrawal_count",
    "deposit_total",
    "withdrawal_total",
)

# K-means may converge to a local optimum, so keep the best of several restarts. k-means||
# initialization is rarely bad but tends to give similar solutions; random finds those it misses.
_INIT_MODES = ("k-means||", "random") * 4
# A fit has converged once no centroid moves more than this fraction of the data's standard deviation.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200
_POINTS_PER_TASK = 50_000


def build_behaviour_features(ledger: DataFrame) -> DataFrame:
    """Return each user's deposit and withdrawal counts and totals, over positive amounts only."""
    deposit, withdrawal = (
        F.when(F.col("amount") > 0, amount)
        for amount in (deposit_amount(), withdrawal_amount())
    )
    aggregates = (
        F.count(deposit),
        F.count(withdrawal),
        *map(total_or_zero, (deposit, withdrawal)),
    )
    return (
        ledger.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *[
                agg.alias(name)
                for agg, name in zip(aggregates, FEATURE_COLUMNS, strict=True)
            ]
        )
    )


def segment_users(ledger: DataFrame, seed: int, num_segments: int = 5) -> DataFrame:
    """Return each user's features and ``segment``, using k-means on the log-transformed features.

    Segments are numbered from least to most active. For training, users with identical features
    are deduplicated into one point, weighted by their count.
    """
    users = materialize(build_behaviour_features(ledger)).rows
    point_counts = (
        users.select(*_log_features())
        .toDF(*FEATURE_COLUMNS)
        .groupBy(*FEATURE_COLUMNS)
        .count()
    )
    weighted_points = materialize(
        point_counts, spread=F.sqrt(sum(map(F.var_pop, FEATURE_COLUMNS)))
    )
    if weighted_points.row_count < 2:
        return users.withColumn("segment", F.lit(0))
    model = _fit_best_kmeans(
        weighted_points, min(num_segments, weighted_points.row_count), seed
    )

    activity = [centroid.sum() for centroid in model.clusterCenters()]
    ranked_clusters = sorted(range(len(activity)), key=activity.__getitem__)
    segment = (
        F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast("int") - 1
    )
    points = users.withColumn("features", array_to_vector(F.array(*_log_features())))
    return model.transform(points).select(
        "user_id", *FEATURE_COLUMNS, segment.alias("segment")
    )


def _log_features() -> list[Column]:
    return [F.log1p(F.col(name).cast("double")) for name in FEATURE_COLUMNS]


def _fit_best_kmeans(
    weighted_points: WriteResult, num_segments: int, seed: int
) -> KMeansModel:
    # Initial centroids are sampled by row position, so partition and sort deterministically.
    points = (
        weighted_points.rows.repartition(
            ceil(weighted_points.row_count / _POINTS_PER_TASK), *FEATURE_COLUMNS
        )
        .sortWithinPartitions(*FEATURE_COLUMNS)
        .select(array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features"), "count")
    )
    # One init step per segment finds enough distinct centroids even with extreme outliers.
    kmeans = KMeans(
        k=num_segments,
        initSteps=num_segments,
        weightCol="count",
        maxIter=_MAX_ITERATIONS,
    )
    kmeans.setTol(_TOLERANCE * weighted_points.measures["spread"])
    fits = [
        partial(kmeans.fit, points, {kmeans.initMode: mode, kmeans.seed: seed + i})
        for i, mode in enumerate(_INIT_MODES)
    ]
    with cached(points):
        models = run_concurrently(points.sparkSession, *fits)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "the segments have not converged after %d iterations", _MAX_ITERATIONS
        )
    return best_model
