"""Shared fixtures for the Spark session and test data."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pytest

from jobsift.operators import ordering
from jobsift.queries.catalog import QUERIES
from jobsift.session import build_session
from tests.comparison import connect
from tests.rough_data import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Fail on accidental Cartesian products caused by missing join keys.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path of a dataset with enough jobs to evaluate an estimate or a model."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_db(sample_dir):
    return connect(sample_dir)


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Copy the smallest dataset, add edge-case rows to each table, and return its path."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_dataset(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def run_ahead(spark, request):
    """Provide a function that runs the queries for a module's selected tests concurrently.

    On small tables a query spends most of its time planning, on a single core.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [
        item.callspec.params["name"]
        for item in selected_tests
        if "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)

    def submit_queries(data_dir: str | dict[str, str]) -> dict[str, Future]:
        def run_query(name: str) -> pa.Table:
            input_dir = data_dir if isinstance(data_dir, str) else data_dir[name]
            return QUERIES[name](spark, input_dir).toArrow()

        return {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }

    yield submit_queries
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def set_conf(spark):
    """Provide a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as cleanup_stack:

        def override_conf(name: str, value: object) -> None:
            cleanup_stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, str(value))

        yield override_conf


@pytest.fixture
def as_if_large(set_conf, monkeypatch):
    """Force small inputs through the large-input code paths: many partitions and shuffle joins."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(ordering, "UNSPLIT_BYTES", 0)
    monkeypatch.setattr("jobsift.operators.partitioning.BROADCAST_BYTES", 0)
