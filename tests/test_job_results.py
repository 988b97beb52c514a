"""Compare deterministic job results with SQL or brute-force reference implementations."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.expected import BRUTE_FORCE_REFERENCES, SQL_REFERENCES, expected_rows
from tests.support import assert_rows
from transitloom.jobs import JOBS
from transitloom.plans import steps


@pytest.fixture(scope="module")
def finished():
    return {}


@pytest.fixture
def run(request, spark, finished):
    """Provide a job result getter. A test's selected jobs run concurrently because small jobs mostly wait."""

    def get_job_result(job, tables):
        cache_key = request.function, tables
        if cache_key not in finished:
            selected = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(5) as pool:
                finished[cache_key] = {
                    name: pool.submit(
                        lambda name=name: JOBS[name](spark, tables.folder).toArrow()
                    )
                    for name in dict.fromkeys(
                        item.callspec.params["job"] for item in selected
                    )
                }
        return finished[cache_key][job].result()

    return get_job_result


@pytest.mark.parametrize(
    "job", sorted(set(JOBS) - set(vars(steps)) - {"transit_refresh"})
)
def test_empty_input_returns_no_rows(run, empty, job):
    assert_rows(run(job, empty), [])


def test_origin_destination_handles_many_partitions_and_rides_spanning_arrow_batches(
    spark, built, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "300",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    assert_rows(
        JOBS["apc_origin_destination"](spark, built.folder),
        expected_rows("apc_origin_destination", built),
    )


def test_refresh_reports_zero_counts_for_empty_input(spark, empty):
    assert_rows(
        JOBS["transit_refresh"](spark, empty.folder),
        expected_rows("transit_refresh", empty),
    )


def test_every_reference_returns_rows_for_built_tables(built):
    assert [
        job
        for job in [*SQL_REFERENCES, *BRUTE_FORCE_REFERENCES]
        if not expected_rows(job, built)
    ] == []
