"""Check jobs against hand-computed results to catch logic errors shared by a job and its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablon.jobs import JOBS
from tests.support.rows import Rows, assert_same_rows, append_input_rows, rows_of
from tests.support.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since each one leaves most cores idle."""

    def run_example(job: str, input_dir) -> Rows:
        for table_name, rows in EXAMPLES[job].tables.items():
            append_input_rows(input_dir, table_name, rows)
        return rows_of(
            JOBS[job](spark, str(input_dir)).select(EXAMPLES[job].columns.split())
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(run_example, job, tmp_path_factory.mktemp(job))
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_worked_example(results, job):
    _, columns, expected_rows = EXAMPLES[job]
    assert_same_rows(
        results[job].result(),
        [dict(zip(columns.split(), row)) for row in expected_rows],
    )
