"""Run jobs concurrently, ahead of the tests that check them, since jobs on small tables are mostly idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark import inheritable_thread_target

MAX_PARALLEL_JOBS = 5


def parametrize_jobs(names: Iterable[str]) -> pytest.MarkDecorator:
    """Parametrize a test by job ``name``, adding a ``job`` marker to each case."""
    return pytest.mark.parametrize(
        "name", [pytest.param(name, marks=pytest.mark.job(name)) for name in names]
    )


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run(name)`` for each job marked on a selected test in the requesting fixture's scope."""
    tests = (test for test in request.session.items if request.node in test.listchain())
    names = dict.fromkeys(
        mark.args[0] for test in tests for mark in test.iter_markers("job")
    )
    with_spark_session = inheritable_thread_target(request.getfixturevalue("spark"))
    pool = ThreadPoolExecutor(MAX_PARALLEL_JOBS)
    try:
        yield {name: pool.submit(with_spark_session(run), name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
