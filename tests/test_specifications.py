"""Tests that every job with an exact result matches its equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import get_equivalent_sql, jobs
from tests.support import (
    LARGE_INPUT_CONF,
    MEDIUM_INPUT_CONF,
    assert_matches_job_sql,
    configured,
)

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if get_equivalent_sql(job)}

# The (input fixture, Spark conf) combinations that each job is tested with.
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "hot_keys": (
        "awkward_dir",
        LARGE_INPUT_CONF | {"spark.sql.session.timeZone": "America/New_York"},
    ),
    "narrowed": ("other_awkward_dir", MEDIUM_INPUT_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def checks(request, spark):
    """Yield a SQL check future per selected job. They run concurrently, as each leaves cores idle."""
    fixture_name, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_jobs = dict.fromkeys(item.callspec.params["name"] for item in test_items)

    def check_job(job):
        assert_matches_job_sql(job(spark, data_dir), job, data_dir)

    with configured(spark, conf), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(check_job, JOBS_WITH_SQL[name]) for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(checks, name):
    checks[name].result()
