"""Tests that synthetic tables satisfy their key and data quality rules, and that jobs run on them."""

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.plans.quality.jobs import dq_account_rules, dq_orphans
from tallyhouse.plans.reconcile.jobs import reconcile_summary
from tallyhouse.plans.reports.jobs import warehouse_run
from tallyhouse.plans.synthetic.dataset import generate_inputs
from tallyhouse.plans.synthetic.rows import (
    COUNTRIES,
    LEDGER_HISTORY,
    SyntheticDataGenerator,
)
from tallyhouse.plans.totals.jobs import ledger_reconcile_to_totals
from tallyhouse.settings import DEFAULTS
from tests.support import assert_matches_job_sql, to_multiset, query

USER_COUNT, LEDGER_ROWS = 5000, 20_000


@pytest.fixture(scope="module")
def generated_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("generated"))
    counts = generate_inputs(spark, data_dir, USER_COUNT, LEDGER_ROWS)
    assert (counts["tb_users"], counts["tb_operations_source"]) == (
        USER_COUNT,
        LEDGER_ROWS,
    )
    assert (
        min(counts["tb_logins"], counts["tb_operations"], counts["tb_orders"])
        > USER_COUNT
    )
    return data_dir


def test_accounts_have_no_rule_violations_or_orphans(spark, generated_dir):
    assert dq_account_rules(spark, generated_dir).isEmpty()
    assert (
        dq_orphans(spark, generated_dir).filter("null_rows + orphan_rows > 0").isEmpty()
    )


def test_values_follow_expected_distributions(generated_dir):
    country_shares_sql = (
        f"SELECT country, count(*) / {USER_COUNT} FROM tb_users GROUP BY ALL"
    )
    for country, share in query(generated_dir, country_shares_sql).fetchall():
        assert share == pytest.approx(COUNTRIES[country], abs=0.025)
    login_counts_sql = "SELECT DISTINCT count(login) FROM tb_users LEFT JOIN tb_logins ON uid = user_uid"
    logins_per_user = query(
        generated_dir, f"{login_counts_sql} GROUP BY uid"
    ).fetchall()
    assert {count for (count,) in logins_per_user} == set(range(6))
    [(deposit_share, min_amount, max_amount, min_date, max_date)] = query(
        generated_dir,
        """
        SELECT avg((operation_type = 'deposit')::INTEGER), min(amount), max(amount),
               min(operation_date), max(operation_date)
        FROM tb_operations_source
        """,
    ).fetchall()
    assert deposit_share == pytest.approx(0.6, abs=0.02)
    assert 0 <= min_amount and 2400 < max_amount <= 2500
    assert (
        DEFAULTS.run_time - LEDGER_HISTORY <= min_date < max_date <= DEFAULTS.run_time
    )


def test_target_has_one_percent_missing_and_one_percent_mismatched_rows(
    spark, generated_dir
):
    summary = reconcile_summary(spark, generated_dir).first()
    assert summary.only_target == 0
    assert summary.only_source == pytest.approx(LEDGER_ROWS / 100, rel=0.3)
    assert summary.rejected == pytest.approx(LEDGER_ROWS / 100, rel=0.3)


@pytest.mark.parametrize("job", [warehouse_run, ledger_reconcile_to_totals])
def test_pipelines_run_on_generated_tables(spark, generated_dir, job):
    assert_matches_job_sql(job(spark, generated_dir), job, generated_dir)


def test_rows_depend_on_seed_but_not_on_partitioning(spark):
    generator, other_generator = (
        SyntheticDataGenerator(spark, DEFAULTS.run_time, seed) for seed in (1, 2)
    )
    users_df = generator.users(200)
    assert to_multiset(generator.logins(users_df)) == to_multiset(
        generator.logins(users_df.repartition(3))
    )
    assert not to_multiset(users_df) & to_multiset(other_generator.users(200))


def test_existing_tables_are_not_overwritten(spark, generated_dir):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        generate_inputs(spark, generated_dir, 1, 1)
