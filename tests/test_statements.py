"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

from contextlib import nullcontext

import pytest

from tests.ahead import parametrize_jobs, running_ahead
from tests.comparing import assert_same_rows, run_sql
from tests.settings import paths_for_large_tables
from turnout.catalog import jobs
from turnout.statements import load_statements

JOBS, STATEMENTS = jobs(), load_statements()


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield result futures by job name. The edge-case dataset has hot keys, so it uses the large-table code paths."""
    data_dir = request.getfixturevalue(tables)
    with (
        paths_for_large_tables(spark) if tables == "awkward_dir" else nullcontext(),
        running_ahead(
            request, lambda name: JOBS[name](spark, data_dir).toArrow()
        ) as futures,
    ):
        yield futures


@parametrize_jobs(STATEMENTS)
def test_job_matches_reference_sql(request, results, tables, name):
    assert_same_rows(
        results[name].result(),
        run_sql(STATEMENTS[name], request.getfixturevalue(tables)),
    )
