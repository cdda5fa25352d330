import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_rows
from tests.builders import write_tables
from voucherflow.session import build_session

# Tests that use only these fixtures run in their own directory and modify no shared state.
_SELF_CONTAINED_FIXTURES = {
    "spark",
    "source",
    "output",
    "tmp_path",
    "tmp_path_factory",
    "request",
}
_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all selected self-contained tests concurrently when the first one is called.

    Each result is still reported separately. On small inputs, single-threaded query planning
    dominates runtime, so running the tests sequentially is much slower.
    """
    if not _is_self_contained(pyfuncitem):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        shared_fixtures = pyfuncitem.funcargs
        with ThreadPoolExecutor(max_workers=6) as pool:
            for test in filter(_is_self_contained, pyfuncitem.session.items):
                test_dir = shared_fixtures["tmp_path_factory"].mktemp(
                    test.originalname[:30]
                )
                available_args = (
                    shared_fixtures
                    | _build_path_fixtures(test_dir)
                    | _get_test_params(test)
                )
                kwargs = {
                    name: available_args[name]
                    for name in inspect.signature(test.function).parameters
                }
                test.stash[_FUTURE_KEY] = pool.submit(test.function, **kwargs)
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


def _is_self_contained(test: pytest.Function) -> bool:
    fixtures = set(test.fixturenames) - _get_test_params(test).keys()
    return {"spark", "source"} <= fixtures <= _SELF_CONTAINED_FIXTURES


def _get_test_params(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _build_path_fixtures(test_dir: Path) -> dict:
    source = partial(write_tables, test_dir / "source")
    return {
        "tmp_path": test_dir,
        "source": source,
        "output": str(test_dir / "warehouse"),
    }


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.voucherflow.shards": "3",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "tables"),
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # Synthetic rows compress so well that shuffle sizes would not reveal a hot key.
            "spark.shuffle.compress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(
                f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
                for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                f"-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Dderby.system.home={scratch_dir}"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    """Return a function that maps a scale factor, such as "sf0.01", to its data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def source(tmp_path):
    """Return a function that appends a file to each given table and returns the source path."""
    return _build_path_fixtures(tmp_path)["source"]


@pytest.fixture
def output(tmp_path):
    return _build_path_fixtures(tmp_path)["output"]


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    previous_values = []

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            previous_values.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, value)

    yield set_options
    for key, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Stop AQE from coalescing a small shuffle into one task, which would hide partition bugs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
