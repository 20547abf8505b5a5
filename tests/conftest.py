from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quadrille.session import build_session
from quadrille.tuning import settings
from tests import odd_tables
from tests.query_runs import EMPTY, ODD, Outcome, Run
from tests.support import TIGHT_LIMITS, get_data_dir

CONCURRENT_RUNS = 3


def _get_run(item) -> Run | None:
    return item.callspec.params.get("outcome") if hasattr(item, "callspec") else None


def pytest_collection_modifyitems(items):
    # Run tests that only wait on a background query last, so other tests overlap with those queries.
    items.sort(key=lambda item: _get_run(item) is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone far from UTC and with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Retain extra history: some tests sum their stage metrics while other queries are running.
            "spark.ui.retainedStages": "20000",
            "spark.ui.retainedJobs": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tight(spark):
    """Lower the size thresholds so small tables exercise the code paths for large and skewed data."""
    with settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session", autouse=True)
def started_runs(request, spark, odd_folder, empty_folder, tmp_path_factory):
    """Start the query runs required by the selected tests in the background."""
    runs = dict.fromkeys(filter(None, map(_get_run, request.session.items)))
    generated_folders = {ODD: odd_folder, EMPTY: empty_folder}
    with ThreadPoolExecutor(CONCURRENT_RUNS) as pool:
        for run in runs:
            folder = generated_folders.get(run.tables) or get_data_dir(run.tables)
            runs[run] = pool.submit(
                run.execute, spark, folder, tmp_path_factory.mktemp("stored")
            )
        yield runs
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started_runs) -> Outcome:
    return started_runs[request.param].result()
