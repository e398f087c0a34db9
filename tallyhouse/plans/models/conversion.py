"""Predict which newly registered users will deposit within the conversion horizon.

The model is a logistic regression on a user's login types and exact country. Both are categorical,
so one aggregation reduces any number of users to a contingency table that is sufficient for the
fit. The model is therefore independent of how the input is partitioned.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from math import ceil, sqrt

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_deposit
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.frames import literal_df, union_all
from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.narrowing import adaptive_lookup_join
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.inputs import REAL

log = logging.getLogger(__name__)

HORIZON = timedelta(days=14)

# Each feature's SQL condition and the precision of the normal prior on its weight. The prior
# shrinks the weight of a rare feature or country towards zero, and matters less as the data grows.
_FEATURES = {
    "one_real": ("real_logins >= 1", 0.05),
    "two_real": ("real_logins >= 2", 2.0),
    "three_real": ("real_logins >= 3", 2.0),
    "other_kinds": ("logins > real_logins", 2.0),
}
_COUNTRY_PRECISION = 2.0
# Pseudo-count added to each class, so that the model can be fitted even if one class is absent.
_PRIOR_USERS = 0.1
_MAX_ITERATIONS = 500
_CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class ConversionModel:
    """Fitted weights. ``countries`` has a ``country_weight`` per ``place`` seen in training."""

    intercept: float
    trait_weights: dict[str, float]
    countries: DataFrame


def score_conversions(
    users: DataFrame, logins: DataFrame, operations: DataFrame, watermark: datetime
) -> DataFrame:
    """Train on the non-holdout users and predict every labelled user's conversion probability."""
    labelled = materialize(label_users(users, logins, operations, watermark)).rows
    model = fit(labelled.filter(~F.col("holdout")))
    return with_conversion_probability(labelled, model).select(
        "uid", "converted", "holdout", "probability"
    )


def label_users(
    users: DataFrame, logins: DataFrame, operations: DataFrame, watermark: datetime
) -> DataFrame:
    """Return users whose horizon has elapsed, with their label, holdout flag and login counts."""
    eligible_users = users.filter(
        F.col("registration_date") <= timestamp_literal(watermark - HORIZON)
    )
    user_logins = logins.withColumnRenamed("user_uid", "uid")
    accounts = salted_join(user_logins, eligible_users, "uid", spread_by=["login"])
    registered_at = F.col("registration_date")
    converted_users = (
        salted_join(
            operations.filter(is_deposit()),
            accounts,
            "login",
            spread_by=["operation_date"],
        )
        .filter(
            F.col("operation_date").between(
                registered_at, registered_at + F.lit(HORIZON)
            )
        )
        .select("uid")
        .distinct()
        .withColumn("converted", F.lit(True))
    )
    login_counts = user_logins.groupBy("uid").agg(
        F.count("*").alias("logins"),
        F.count_if(F.col("account_type") == REAL).alias("real_logins"),
    )
    return (
        eligible_users.join(login_counts, "uid", "left")
        .join(converted_users, "uid", "left")
        .fillna({"logins": 0, "real_logins": 0, "converted": False})
        .withColumn("holdout", F.md5("uid") < "4")
    )


def fit(training: DataFrame) -> ConversionModel:
    """Fit maximum a posteriori (MAP) weights on labelled users, including one per country."""
    features = _scaled_features()
    counts = training.withColumns(features).groupBy(*features, "converted").count()
    prior_rows = [(label, _PRIOR_USERS, "imagined") for label in (False, True)]
    pseudo_counts = literal_df(
        training.sparkSession,
        prior_rows,
        "converted boolean, count double, place string",
    )
    cells = materialize(
        union_all([counts, pseudo_counts]).fillna(0), users=F.sum("count")
    )
    # Floating-point sums are order-dependent, so partition and sort the cells deterministically.
    partitioned = (
        cells.rows.repartition(ceil(cells.row_count / _CELLS_PER_TASK), "place")
        .sortWithinPartitions(*features, "converted")
        .withColumn("label", F.col("converted").cast("double"))
    )
    stages = [
        StringIndexer(inputCol="place", outputCol="number", handleInvalid="keep"),
        OneHotEncoder(inputCol="number", outputCol="countries"),
        VectorAssembler(inputCols=[*_FEATURES, "countries"], outputCol="features"),
        LogisticRegression(
            weightCol="count",
            regParam=_COUNTRY_PRECISION / round(cells.measures["users"], 1),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-9,
        ),
    ]
    indexer, *_, regression = Pipeline(stages=stages).fit(partitioned).stages
    if regression.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "the conversion model has not converged after %d iterations",
            _MAX_ITERATIONS,
        )
    weights = regression.coefficients.toArray().tolist()
    country_weights = pa.table(
        {"place": indexer.labels, "country_weight": weights[len(_FEATURES) :]}
    )
    country_weights_df = training.sparkSession.createDataFrame(country_weights)
    return ConversionModel(
        regression.intercept, dict(zip(_FEATURES, weights)), country_weights_df
    )


def with_conversion_probability(users: DataFrame, model: ConversionModel) -> DataFrame:
    """Add each user's conversion probability, using only the country and login features."""
    features = users.withColumns(_scaled_features())
    joined = adaptive_lookup_join(
        features, model.countries, "place", "left", spread_by=users.columns
    )
    weighted_sum = sum(
        F.col(name) * weight for name, weight in model.trait_weights.items()
    )
    log_odds = model.intercept + weighted_sum + F.zeroifnull("country_weight")
    probability = F.round(1 / (1 + F.exp(-log_odds)), 6)
    return joined.select(*users.columns, probability.alias("probability"))


def _scaled_features() -> dict[str, Column]:
    """Build the features, scaling up those with weaker priors because all share one L2 penalty."""
    login_features = {
        name: F.expr(condition).cast("double") * sqrt(_COUNTRY_PRECISION / precision)
        for name, (condition, precision) in _FEATURES.items()
    }
    return {
        "place": F.coalesce(F.concat(F.lit("in "), "country"), F.lit("nowhere")),
        **login_features,
    }
