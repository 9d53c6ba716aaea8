"""Check every job that has reference SQL against that SQL on sample, edge-case and empty data."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest

import fieldtally
from fieldtally import edition
from tests.comparing import assert_matches_sql, run_sql


def _jobs_with_sql() -> dict[str, tuple[Callable, str]]:
    """Pair each job with its uppercase SQL constant. Date-dependent reports use the pinned edition."""
    jobs, statements = {}, {}
    for module in pkgutil.walk_packages(fieldtally.__path__, "fieldtally."):
        for name, value in vars(importlib.import_module(module.name)).items():
            if (
                module.name.endswith("_sql")
                and name.isupper()
                and not name.startswith("_")
            ):
                statements[name.lower()] = value
            elif (
                inspect.isfunction(value)
                and "spark" in inspect.signature(value).parameters
            ):
                jobs[name] = value
    return {
        name: (getattr(edition, name, jobs[name]), sql)
        for name, sql in statements.items()
        if name in jobs
    }


JOBS = _jobs_with_sql()
SETTINGS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward-shuffled": ("shuffling_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request):
    """Yield a comparison future per selected job. Query planning dominates the runtime, so they run concurrently."""
    session, folder = map(request.getfixturevalue, SETTINGS[request.param])
    tests = [
        test
        for test in request.session.items
        if test.function is test_job_matches_its_sql
    ]

    def compare(name: str) -> None:
        job, sql = JOBS[name]
        assert_matches_sql(job(session, str(folder)), sql, folder)

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare, name)
        for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_edge_case_data_produces_rows_for_every_job(awkward_dir, name):
    assert run_sql(JOBS[name][1], awkward_dir).num_rows > 0


def test_job_discovery_covers_all_job_packages():
    packages = {job.__module__.split(".")[1] for job, _ in JOBS.values()}
    assert packages == {"edition", "exports", "ingest", "plans", "streaming"}
    assert len(JOBS) >= 90
