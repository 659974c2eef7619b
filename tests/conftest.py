"""Shared fixtures and hooks that run independent tests concurrently.

Spark jobs on tiny inputs spend most of their time in single-threaded query planning, so tests run in a thread
pool with a shared session. Tests that use a fixture that mutates global state run first, serially.
"""

from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from strainloom import build_session
from strainloom.operators.ordered import MIN_BLOCK_ROWS_SETTING
from tests.catalogs import WORKED_EXAMPLE, make_edge_case_tables, write_catalog

TESTS_AT_ONCE = 7
STATEFUL_FIXTURES = {"monkeypatch", "capsys"}


def is_independent(item: pytest.Item) -> bool:
    return item.path.is_relative_to(
        Path(__file__).parent
    ) and STATEFUL_FIXTURES.isdisjoint(item.fixturenames)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=lambda item: (is_independent(item), item.path.parent))
    for item in filter(is_independent, items):
        item.fixturenames.append("outcome")


@pytest.fixture(scope="session")
def started_tests() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(TESTS_AT_ONCE)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request: pytest.FixtureRequest, started_tests, tmp_path_factory) -> Future:
    """Return this test's future. The first call in a directory submits all its selected independent tests."""

    def resolve_argument(item: pytest.Item, name: str) -> object:
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if name in parameters:
            return parameters[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool, futures = started_tests
    for item in filter(is_independent, request.session.items):
        if item.path.parent == request.path.parent and item.nodeid not in futures:
            kwargs = {
                name: resolve_argument(item, name)
                for name in inspect.signature(item.function).parameters
            }
            futures[item.nodeid] = pool.submit(item.function, **kwargs)
    return futures[request.node.nodeid]


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for the result of an already submitted test instead of running it again."""
    if not is_independent(pyfuncitem):
        return None
    pyfuncitem.funcargs["outcome"].result()
    return True


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    # Compilation dominates tiny jobs, and the JVM's first JIT tier compiles fastest.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # Some tests read their own stage metrics, which must not be evicted by concurrent tests.
        "spark.ui.retainedJobs": "10000",
        "spark.ui.retainedStages": "10000",
        # Small enough that the largest groups in the test catalogs get split.
        MIN_BLOCK_ROWS_SETTING: "24",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_sample() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def example(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_catalog(tmp_path_factory.mktemp("example"), **WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_catalog(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_catalog(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(
    small_sample: str, medium_sample: str, awkward: str, empty: str
) -> dict[str, str]:
    """Map catalog names to directories, for tests that run against multiple catalogs."""
    return {
        "small_sample": small_sample,
        "medium_sample": medium_sample,
        "awkward": awkward,
        "empty": empty,
    }
