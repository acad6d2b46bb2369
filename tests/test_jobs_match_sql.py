"""Tests that every job with a reference SQL statement returns the same rows and uses a scalable query plan."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from linkloom import plain_sql
from linkloom.jobs import all_jobs
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import assert_scalable, inspecting_intermediates

STATEMENTS = plain_sql.load_statements()

FIXTURES_BY_SCENARIO = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward-cramped": ("cramped_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=FIXTURES_BY_SCENARIO)
def comparisons(request):
    """Run the selected comparisons for one scenario concurrently, since small jobs leave most cores idle."""
    session, data_dir = map(
        request.getfixturevalue, FIXTURES_BY_SCENARIO[request.param]
    )
    jobs = all_jobs()

    def assert_job_matches_sql(name: str) -> None:
        result_df = jobs[name](session, data_dir)
        assert_scalable(result_df)
        assert_same_rows(result_df, run_sql(STATEMENTS[name], data_dir))

    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    job_names = [
        spec.params["name"]
        for spec in callspecs
        if spec and spec.params.get("comparisons") == request.param
    ]
    with inspecting_intermediates(assert_scalable):
        pool = ThreadPoolExecutor(6)
        yield {name: pool.submit(assert_job_matches_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_every_sql_statement_has_a_job():
    assert set(STATEMENTS) <= set(all_jobs())
