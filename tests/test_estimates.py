"""Check that estimates and samples stay within their error bounds of the exact results."""

from dataclasses import replace
from decimal import Decimal
from math import sqrt

from tallyhouse.plans.estimates import jobs, sketches
from tallyhouse.plans.reconcile.jobs import reconcile_summary
from tallyhouse.plans.store.jobs import ledger_audit_sample
from tallyhouse.plans.store.profile import sample_by_id
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.inputs import STORE, read_input
from tests.support import to_multiset, query


def assert_is_quantile(estimate, values, quantile, rank_error):
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def large_ledger(spark):
    """Build a ledger too large to sketch exactly, with unique amounts and 1/3 of rows for one user."""
    return spark.range(300_000).selectExpr(
        "string(id) AS id",
        "'deposit' AS operation_type",
        "TIMESTAMP_NTZ '2021-01-01' + make_dt_interval(id % 2) AS operation_date",
        "if(id % 3 = 0, 'corporate', string(id div 6)) AS user_id",
        "CAST(id * 7919 % 300000 AS decimal(18,6)) AS amount",
    )


def test_active_users(spark, any_dir):
    exact = query(
        any_dir,
        """
        SELECT type, period, count(*), count(DISTINCT user_id)
        FROM (SELECT user_id, unnest(['DAY', 'MONTH', 'ALL']) AS type,
                     unnest([operation_date, date_trunc('month', operation_date), NULL])::DATE
                         AS period
              FROM ods_operations WHERE user_id IS NOT NULL AND operation_date IS NOT NULL)
        GROUP BY ALL
        """,
    ).fetchall()
    estimates = {
        row[:3]: row[3] for row in jobs.approx_active_users(spark, any_dir).collect()
    }
    assert set(estimates) == {row[:3] for row in exact}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


def test_sketch_accuracy_on_large_ledger(spark):
    ledger = large_ledger(spark)
    for row in sketches.active_users(sketches.daily_user_sketches(ledger)).collect():
        assert abs(row.active_users - 50_001) < 2500
    (quantiles,) = sketches.estimate_amount_quantiles(ledger).collect()
    for percentile in (50, 90, 99):
        assert abs(quantiles[f"p{percentile}"] - percentile * 3000) < 1500
    heavy_hitters = sketches.find_heavy_hitters(ledger, Decimal("0.005"))
    assert to_multiset(heavy_hitters) == to_multiset([("corporate", 100_000, 300_000)])


def test_amount_quantiles(spark, any_dir):
    groups = query(
        any_dir,
        """
        SELECT date_trunc('month', operation_date)::DATE, operation_type, count(*), list(amount)
        FROM ods_operations
        WHERE operation_type IN ('deposit', 'withdrawal')
          AND operation_date IS NOT NULL AND amount IS NOT NULL
        GROUP BY ALL
        """,
    ).fetchall()
    amounts = {row[:3]: row[3] for row in groups}
    estimates = jobs.approx_amount_quantiles(spark, any_dir).collect()
    assert {row[:3] for row in estimates} == set(amounts)
    for row in estimates:
        for percentile in (50, 90, 99):
            assert row[f"p{percentile}"] in amounts[row[:3]]
            assert_is_quantile(
                row[f"p{percentile}"], amounts[row[:3]], percentile / 100, 0.005
            )


def test_funnel_percentiles(spark, any_dir):
    groups = query(
        any_dir,
        """
        SELECT country, count(*), list(micros)
        FROM (SELECT uid, country,
                     min(epoch_us(operation_date) - epoch_us(registration_date)) AS micros
              FROM tb_operations JOIN tb_logins USING (login) JOIN tb_users ON uid = user_uid
              WHERE operation_type = 'deposit' AND account_type = 'real'
              GROUP BY ALL)
        WHERE micros IS NOT NULL
        GROUP BY ALL
        """,
    ).fetchall()
    hours_to_deposit = {
        row[:2]: [micros / 3_600_000_000 for micros in row[2]] for row in groups
    }
    estimates = jobs.approx_funnel_percentiles(spark, any_dir).collect()
    assert {row[:2] for row in estimates} == set(hours_to_deposit)
    for row in estimates:
        for percentile in (50, 90):
            assert row[f"p{percentile}_hours"] in hours_to_deposit[row[:2]]
            assert_is_quantile(
                row[f"p{percentile}_hours"],
                hours_to_deposit[row[:2]],
                percentile / 100,
                0.01,
            )


def test_heavy_users(spark, any_dir):
    exact = query(
        any_dir,
        """
        SELECT user_id, count(*) AS held, sum(held) OVER () AS total
        FROM ods_operations WHERE user_id IS NOT NULL
        GROUP BY user_id QUALIFY held >= 0.005 * total
        """,
    ).fetchall()
    assert to_multiset(jobs.approx_heavy_users(spark, any_dir)) == to_multiset(exact)


def test_break_rate(spark, any_dir):
    exact = reconcile_summary(spark, any_dir).first()
    (estimate,) = jobs.approx_break_rate(spark, any_dir).collect()
    row_count = estimate.source_rows
    sample_size = estimate.sample_size
    assert row_count == exact.source_rows
    assert abs(sample_size - row_count / 10) <= 1.5 * sqrt(row_count) + 1
    if not sample_size:
        assert (estimate.broken, estimate.break_rate) == (0, None)
        return
    exact_rate = 1 - exact.clean / row_count
    assert estimate.break_rate == estimate.broken / sample_size
    assert (
        abs(estimate.break_rate - exact_rate)
        <= 5 * sqrt(exact_rate * (1 - exact_rate) / sample_size) + 5 / sample_size
    )


def test_audit_sample_is_subset_of_input_and_depends_on_seed(spark, sample_dir):
    sample = to_multiset(ledger_audit_sample(spark, sample_dir))
    assert sample and sample <= to_multiset(read_input(spark, sample_dir, STORE))
    assert sample != to_multiset(
        ledger_audit_sample(spark, sample_dir, replace(DEFAULTS, seed=7))
    )


def test_sample_is_unbiased_under_skew_and_stable_across_repartitioning_and_appends(
    spark,
):
    ledger = large_ledger(spark)
    sample = sample_by_id(ledger, 0.01, seed=1)
    assert abs(sample.count() - 3000) <= 5 * sqrt(2970)
    assert abs(sample.filter("user_id = 'corporate'").count() - 1000) <= 5 * sqrt(990)
    subset_df = ledger.filter("amount < 100000").repartition(3)
    assert to_multiset(sample_by_id(subset_df, 0.01, seed=1)) == to_multiset(
        sample.filter("amount < 100000")
    )
