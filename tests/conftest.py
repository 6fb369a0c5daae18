import os
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from colophon import Catalog, build_session
from colophon.operators.ties import PAIR_BUDGET_SETTING
from tests.samples import edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-Xms3g -XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
            # Only the smallest tables fit this pair budget; the rest use the factored code path.
            PAIR_BUDGET_SETTING: "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(medium_dir) -> str:
    """Return the sample directory with nulls and duplicate rows, falling back to ``medium_dir``."""
    return get_data_dir("odd") if Path(get_data_dir("odd")).exists() else medium_dir


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request) -> str:
    """Resolve the directory fixture selected by indirect parametrization."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(spark, tmp_path) -> Catalog:
    return Catalog(spark, str(tmp_path / "output"))


def can_run_concurrently(test: pytest.Function) -> bool:
    """Return whether a test uses Spark without modifying session config or global state."""
    return (
        "spark" in test.fixturenames
        and not {"monkeypatch", "capsys"} & set(test.fixturenames)
        and not hasattr(test.function, "hypothesis")
        and "settings" not in test.function.__code__.co_names
    )


def resolve_test_arguments(
    test: pytest.Function, request: pytest.FixtureRequest
) -> dict:
    tmp_dir = request.getfixturevalue("tmp_path_factory").mktemp("test")
    output = Catalog(request.getfixturevalue("spark"), str(tmp_dir / "output"))
    overrides = {"tmp_path": tmp_dir, "output": output}
    overrides |= test.callspec.params if hasattr(test, "callspec") else {}
    if "data_dir" in overrides:
        overrides["data_dir"] = request.getfixturevalue(f"{overrides['data_dir']}_dir")
    params = signature(test.function).parameters
    return {
        name: overrides[name] if name in overrides else request.getfixturevalue(name)
        for name in params
    }


def run_concurrently(tests: Iterable[pytest.Function], request) -> dict[str, Future]:
    calls = [
        (test, resolve_test_arguments(test, request))
        for test in tests
        if can_run_concurrently(test)
    ]
    with ThreadPoolExecutor(max_workers=8) as pool:
        return {
            test.nodeid: pool.submit(test.function, **kwargs) for test, kwargs in calls
        }


@pytest.fixture(scope="module", autouse=True)
def outcomes(request) -> dict[str, Future]:
    """Run a module's tests concurrently, since a single small job leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    return run_concurrently(tests, request)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the outcome of a test that has already run in the thread pool."""
    future = pyfuncitem.funcargs.get("outcomes", {}).get(pyfuncitem.nodeid)
    if future is None:
        return None
    future.result()
    return True
