"""Compare every job that has an exact expected result with an independent reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablon.jobs import JOBS
from tests.support.expected import EXACT_JOBS, SQL_FILES, expected_rows
from tests.support.rows import Rows, assert_same_rows, rows_of

JOBS_ON_ORDERED_GROUPS = [
    "advert_price_history",
    "crawl_listing_changes",
    "deliver_advert_batches",
    "failure_runs",
    "harvest_listings_csv",
    "paging_cut",
    "price_cut_response",
    "review_summary",
    "run_epochs",
    "stream_failure_runs",
    "used_supply_demand",
]
JOBS_WITH_SMALL_DATA_PATH = [
    "advertiser_identity_groups",
    "nearest_comparables",
    "property_comparables",
    "same_dwelling_groups",
    "trimmed_reference_prices",
]


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Return a function that looks up a job's output rows for a dataset.

    The selected jobs run concurrently because a single small job leaves most cores idle.
    """

    def run_job(job: str, data_dir: str) -> Rows:
        return rows_of(JOBS[job](spark, data_dir))

    cases = [
        test.callspec.params
        for test in request.session.items
        if "result_of" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            (case["job"], case["tables"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
    return lambda job, tables: futures[job, tables].result()


@pytest.mark.parametrize("job", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_job_returns_expected_rows(request, result_of, job, tables):
    expected = expected_rows(job, request.getfixturevalue(tables))
    assert expected
    assert_same_rows(result_of(job, tables), expected)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_returns_no_rows_for_empty_input(result_of, job, tables):
    assert result_of(job, tables) == []


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("job", JOBS_ON_ORDERED_GROUPS)
def test_splitting_skewed_groups_preserves_results(spark, awkward_dir, job):
    assert_same_rows(
        rows_of(JOBS[job](spark, awkward_dir)), expected_rows(job, awkward_dir)
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_distributed_code_paths_return_expected_rows(spark, awkward_dir):
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda job: rows_of(JOBS[job](spark, awkward_dir)),
            JOBS_WITH_SMALL_DATA_PATH,
        )
    for job, rows in zip(JOBS_WITH_SMALL_DATA_PATH, results):
        assert_same_rows(rows, expected_rows(job, awkward_dir))


def test_every_reference_query_has_a_matching_job():
    assert set(SQL_FILES) <= set(JOBS)
