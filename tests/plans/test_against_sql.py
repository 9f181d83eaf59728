"""Compare every job that has a SQL equivalent against DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from pipeworks.plans import all_jobs
from tests.comparing import assert_matches_sql


def get_job_sql(job) -> str | None:
    package = job.__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), job.__name__.upper(), None)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently in separate sessions, since a single job on tiny tables leaves cores idle."""

    def compare(job, data_dir: str) -> None:
        assert_matches_sql(
            job(spark.newSession(), data_dir), data_dir, get_job_sql(job)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (case["job"], case["tables"]): pool.submit(
                compare, case["job"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }


@pytest.mark.parametrize("tables", ["generated_dir", "awkward_dir", "scattered_dir"])
@pytest.mark.parametrize(
    "job", [job for job in all_jobs().values() if get_job_sql(job)]
)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
