"""Check every job that has a unique correct result against a brute-force DuckDB query.

By default, the tests use three register datasets: intentionally dirty, empty and single-row.
Use ``--tables`` to select others. The jobs are small and independent, so they run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from rulesift.jobs import streams
from rulesift.sources import files
from tests.compare import assert_matches_sql
from tests.odd_register import VARIANTS, write_variant
from tests.stated_jobs import SQL_BY_JOB


def pytest_generate_tests(metafunc):
    metafunc.parametrize(
        "tables", metafunc.config.getoption("tables").split(","), scope="module"
    )


@pytest.fixture(scope="module")
def data_dir(tables, data_root, tmp_path_factory):
    if tables not in VARIANTS:
        return f"{data_root}/{tables}"
    return write_variant(
        tables, f"{data_root}/sf0.001", tmp_path_factory.mktemp(tables)
    )


def move_and_stop(spark, source, target, move=files.move):
    """Move files, interrupting the stream after its second batch arrives but before it is read."""
    move(spark, source, target)
    if target.endswith("/inbox/1"):
        raise InterruptedError("a stop made up for this test")


def compare(spark, data_dir, job, output):
    """Assert that a job's result matches its reference SQL.

    Streaming jobs are interrupted midway, then checked after resuming and again after a rerun.
    """
    if job.__module__ != streams.__name__:
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
        return
    with suppress(InterruptedError):
        job(spark, data_dir, output)
    for _ in range(2):
        assert_matches_sql(job(spark, data_dir, output), SQL_BY_JOB[job], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, tables, data_dir, tmp_path_factory):
    """Submit a comparison for each job selected for this dataset and yield the futures by job."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    output_dir = tmp_path_factory.mktemp("streams")
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(files, "move", move_and_stop)
        yield {
            job: pool.submit(
                compare, spark, data_dir, job, f"{output_dir}/{job.__name__}"
            )
            for job in (case["job"] for case in cases if case["tables"] == tables)
        }


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
