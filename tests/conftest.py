import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests import made_up
from tests.settings import create_local_session, paths_for_large_tables, session_setting
from turnout.sources.folders import Location


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = dict.fromkeys(made_up.SCHEMAS, ()) | {"saved_weights": made_up.weights()}
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def root(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark session config value for the duration of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(session_setting(spark, key, value))


@pytest.fixture
def as_if_large(spark):
    with paths_for_large_tables(spark):
        yield
