"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart import plain_sql
from playmart.jobs import get_all_jobs
from tests.support import assert_rows_equal_sql, session_settings

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE_SQL = [
    name for name in plain_sql.list_statement_names() if name in JOBS
]


@pytest.fixture(scope="module", params=["sample", "awkward_data", "empty_data"])
def outcomes(request, spark, sample_data):
    """Yield a data directory and futures for the selected jobs' results, keyed by job name.

    Jobs run concurrently because a single job leaves most cores idle on such small inputs.
    Automatic broadcast joins are disabled for the edge-case dataset so that joins shuffle, as
    they would for tables that are too large to broadcast.
    """
    dataset = request.param
    data_dir = (
        sample_data("sf0.01")
        if dataset == "sample"
        else request.getfixturevalue(dataset)
    )
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and item.callspec.params["outcomes"] == dataset
    ]

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    settings = (
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        if dataset == "awkward_data"
        else {}
    )
    with session_settings(spark, settings):
        pool = ThreadPoolExecutor(4)
        yield data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    assert_rows_equal_sql(
        *futures[name].result(), data_dir, plain_sql.load_statement(name)
    )
