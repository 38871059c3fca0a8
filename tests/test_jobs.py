"""Compare each job that has an exact result with its reference SQL query or brute-force model."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import JOBS, MODELS, SQL_JOBS, assert_same_rows, expected_rows

# Edge-case rows exercise the broadcast joins used for small inputs; the provided tables exercise
# the shuffle joins used for large inputs.
FIXTURES_BY_SCENARIO = {
    "odd": ("spark", "odd"),
    "shuffled": ("shuffling_spark", "medium"),
}


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected jobs' rows. Planning dominates small jobs, so several run concurrently."""

    def run_job(name, session, dataset):
        return JOBS[name](session, dataset.folder).collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, scenario): pool.submit(
            run_job, name, *map(request.getfixturevalue, FIXTURES_BY_SCENARIO[scenario])
        )
        for name, scenario in (
            (params["name"], params["setup"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted({*SQL_JOBS, *MODELS}))
@pytest.mark.parametrize("setup", FIXTURES_BY_SCENARIO)
def test_job_returns_expected_rows(request, results, name, setup):
    dataset = request.getfixturevalue(FIXTURES_BY_SCENARIO[setup][1])
    assert_same_rows(results[name, setup].result(), expected_rows(name, dataset))
