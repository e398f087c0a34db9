"""Check models against holdout users, injected patterns and plain Python references."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from hashlib import md5
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.models import conversion, jobs
from tallyhouse.plans.models.segments import FEATURE_COLUMNS, segment_users
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.inputs import LOGINS, OPERATIONS, STORE, USERS, read_input
from tests.support import to_multiset, query, write_inputs


def test_shared_login_clusters_match_connected_components(spark, any_dir, as_if_large):
    pairs = query(
        any_dir,
        """
        SELECT login, user_uid FROM (FROM tb_logins UNION ALL BY NAME FROM landing_logins)
        WHERE login IS NOT NULL AND user_uid IS NOT NULL
        """,
    ).fetchall()
    cluster_by_user, first_owner = {user: {user} for _, user in pairs}, {}
    for login, user in pairs:
        merged = (
            cluster_by_user[user] | cluster_by_user[first_owner.setdefault(login, user)]
        )
        cluster_by_user |= dict.fromkeys(merged, merged)
    expected = [
        (user, min(cluster), len(cluster)) for user, cluster in cluster_by_user.items()
    ]
    assert to_multiset(jobs.shared_login_clusters(spark, any_dir)) == to_multiset(
        expected
    )


def test_conversion_labels(spark, any_dir, as_if_large):
    labels = query(
        any_dir,
        """
        SELECT uid, EXISTS (
            FROM tb_logins JOIN tb_operations USING (login)
            WHERE user_uid = uid AND operation_type = 'deposit'
              AND operation_date BETWEEN registration_date AND registration_date + INTERVAL 14 DAY)
        FROM tb_users WHERE registration_date <= TIMESTAMP '2021-01-23 20:00:00'
        """,
    ).fetchall()
    expected = [(*row, md5(row[0].encode()).hexdigest()[0] in "0123") for row in labels]
    actual = jobs.deposit_conversion_model(spark, any_dir).collect()
    assert to_multiset([row[:3] for row in actual]) == to_multiset(expected)
    assert all(0 <= row.probability <= 1 for row in actual)


def test_conversion_model_beats_baseline_on_holdout_users(spark, sample_dir):
    cursor = query(
        sample_dir, "SELECT user_uid FROM tb_logins WHERE account_type = 'real'"
    )
    real_account_uids = {uid for (uid,) in cursor.fetchall()}
    scored = jobs.deposit_conversion_model(spark, sample_dir).collect()
    train_labels = defaultdict(list)
    for row in scored:
        if not row.holdout:
            train_labels[row.uid in real_account_uids].append(row.converted)
    holdout_rows = [row for row in scored if row.holdout]
    model_brier = fmean((row.probability - row.converted) ** 2 for row in holdout_rows)
    baseline_brier = fmean(
        (fmean(train_labels[row.uid in real_account_uids]) - row.converted) ** 2
        for row in holdout_rows
    )
    assert model_brier < baseline_brier


def test_probabilities_are_independent_of_holdout_operations_and_partitioning(
    spark, sample_dir
):
    scored = jobs.deposit_conversion_model(spark, sample_dir)
    users, logins, operations = (
        read_input(spark, sample_dir, spec) for spec in (USERS, LOGINS, OPERATIONS)
    )
    holdout_logins = logins.join(
        scored.filter("holdout"), F.col("uid") == F.col("user_uid")
    )
    rescored = conversion.score_conversions(
        users.repartition(5),
        logins.repartition(3),
        operations.join(holdout_logins, "login", "anti"),
        DEFAULTS.run_time - jobs.LATE_ARRIVAL_MARGIN,
    )
    assert rescored.filter("holdout AND converted").isEmpty()
    assert to_multiset(rescored.select("uid", "probability")) == to_multiset(
        scored.select("uid", "probability")
    )


def test_fit_recovers_known_conversion_rates_including_zero(spark):
    users = spark.range(300_000).selectExpr(
        "element_at(array('Avalon', 'Lyonesse', NULL), int(id % 3 + 1)) AS country",
        "id % 2 AS real_logins",
        "1 AS logins",
        "id % 2 * (id % 3 * 0.3 + 0.2) AS rate",
        "id div 6 % 10 < rate * 10 AS converted",
    )
    assert max_absolute_error(users) < 0.001


def test_fit_handles_high_cardinality_country_feature(spark):
    users = spark.range(600_000).selectExpr(
        "string(id % 1500) AS country",
        "1 AS real_logins",
        "1 AS logins",
        "id % 2 * 0.6 + 0.2 AS rate",
        "id div 1500 % 10 < rate * 10 AS converted",
    )
    assert max_absolute_error(users) < 0.01


def max_absolute_error(users):
    scored = conversion.with_conversion_probability(users, conversion.fit(users))
    return scored.agg(F.max(F.abs(F.col("probability") - F.col("rate")))).first()[0]


def test_segment_features_are_exact_and_identical_users_share_a_segment(spark, any_dir):
    expected_features = query(
        any_dir,
        """
        SELECT user_id, count(paid), count(taken), coalesce(sum(paid), 0), coalesce(sum(taken), 0)
        FROM (SELECT user_id, if(amount > 0 AND operation_type = 'deposit', amount, NULL) AS paid,
                     if(amount > 0 AND operation_type = 'withdrawal', amount, NULL) AS taken
              FROM ods_operations WHERE user_id IS NOT NULL)
        GROUP BY ALL
        """,
    ).fetchall()
    actual = jobs.user_segments(spark, any_dir).collect()
    assert to_multiset([row[:5] for row in actual]) == to_multiset(expected_features)
    assert {row.segment for row in actual} == set(range(5) if actual else ())
    assert len({row[1:] for row in actual}) == len({row[1:5] for row in actual})


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def assert_converged_near_optimum(rows):
    points = np.log1p([[float(row[name]) for name in FEATURE_COLUMNS] for row in rows])
    segments = np.array([row.segment for row in rows])
    distances = squared_distances(points, compute_centroids(points, segments))
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95

    rng, costs = np.random.default_rng(1), []
    for _ in range(30):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(50):
            centroids = compute_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    assert distances[np.arange(len(points)), segments].sum() <= 1.2 * min(costs)


def test_segmentation_is_near_optimal_with_dense_cluster(spark):
    dense_users = spark.range(50_000).selectExpr(
        "id",
        "(id % 250 - 125) * 0.00019 AS paid",
        "(id div 250 - 100) * 0.00024 AS taken",
    )
    sparse_users = spark.range(121).selectExpr(
        "-1 - id", "(id % 11 - 5) * 0.05", "(id div 11 - 5) * 0.05"
    )
    ledger = dense_users.union(sparse_users).selectExpr(
        "string(id) AS user_id",
        "stack(2, 'deposit', exp(7 + paid), 'withdrawal', exp(7 + taken))"
        " AS (operation_type, amount)",
    )
    assert_converged_near_optimum(segment_users(ledger, DEFAULTS.seed).collect())


def test_sample_segmentation_is_near_optimal_and_deterministic(spark, sample_dir):
    actual = jobs.user_segments(spark, sample_dir).collect()
    assert_converged_near_optimum(actual)
    repartitioned_df = read_input(spark, sample_dir, STORE).repartition(7)
    assert to_multiset(segment_users(repartitioned_df, DEFAULTS.seed)) == to_multiset(
        actual
    )


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, 90_000]])
def test_fewer_distinct_feature_vectors_than_segments(spark, input_dir, amounts):
    rows = [
        (str(n), "deposit", None, str(n), Decimal(a), None)
        for n, a in enumerate(amounts)
    ]
    actual = jobs.user_segments(
        spark, write_inputs(input_dir, ods_operations=rows)
    ).collect()
    assert Counter(row.segment for row in actual) == Counter(
        int(a > 5) for a in amounts
    )


def test_scores_only_operations_matching_in_both_ledgers(spark, any_dir, as_if_large):
    select_prefix = "SELECT * EXCLUDE (load_dttm) FROM tb_operations"
    matched_rows = query(
        any_dir, f"{select_prefix}_source INTERSECT {select_prefix}_target"
    ).fetchall()
    actual = jobs.ledger_anomaly_scores(spark, any_dir).collect()
    assert to_multiset([row[:5] for row in actual]) == to_multiset(matched_rows)
    assert all(0 <= row.score < 1000 for row in actual)


def test_detects_injected_anomalies_against_per_user_baseline(spark, input_dir):
    # Synthetic profiles: small morning and large evening deposits. Each is anomalous for the other.
    profiles = [(20, 9), (9000, 21)]
    rng = random.Random(6)

    def make_operation(label, user, amount, hour):
        timestamp = datetime(2021, 1, rng.randint(1, 31), hour) + timedelta(
            minutes=rng.randrange(99)
        )
        noisy_amount = Decimal(f"{amount * rng.lognormvariate(0, 0.2):.2f}")
        return (
            f"{label}-{rng.random()}",
            "deposit",
            timestamp,
            f"user{user}",
            noisy_amount,
            None,
        )

    history, ledger = [], []
    for user in range(20):
        (amount, hour), (anomalous_amount, anomalous_hour) = (
            profiles[user % 2],
            profiles[1 - user % 2],
        )
        history += [make_operation("past", user, amount, hour) for _ in range(200)]
        ledger += [make_operation("usual", user, amount, hour) for _ in range(10)]
        ledger += [make_operation("amount", user, anomalous_amount, hour)]
        ledger += [
            make_operation("hour", user, amount, anomalous_hour),
            make_operation("zero", user, 0, hour),
        ]
    write_inputs(
        input_dir,
        tb_operations_source=ledger,
        tb_operations_target=ledger,
        ods_operations=history + ledger,
    )
    rows_by_label = defaultdict(list)
    for row in jobs.ledger_anomaly_scores(spark, input_dir).collect():
        rows_by_label[row.id.partition("-")[0]].append(row)
        assert row.history_rows == 200
    expected_reasons = {
        "amount": "unusual_amount",
        "hour": "unusual_hour",
        "zero": "amount_not_positive",
    }
    assert all(
        row.unusual and row.reason == expected_reasons[label]
        for label in expected_reasons
        for row in rows_by_label[label]
    )
    assert not any(row.unusual for row in rows_by_label["usual"])
    assert min(row.score for row in rows_by_label["hour"]) > max(
        row.score for row in rows_by_label["usual"]
    )
