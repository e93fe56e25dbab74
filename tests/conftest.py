import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from farebox import Exports, build_session
from farebox.plans import scratch
from farebox.session import (
    MAX_TASK_EDGES,
    MAX_SEQUENTIAL_ROWS,
    MIN_PREFILTER_INPUT_BYTES,
    MIN_SLICE_ROWS,
)
from tests.steps import with_materialize_listener
from tests.support import write_exports
from tests.village import BASE_EXPORTS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Timestamps are wall-clock times, so a time zone with DST must not affect results.
            "spark.sql.session.timeZone": "Europe/Paris",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session", autouse=True)
def steps_can_be_watched():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            scratch,
            "_materialize_in",
            with_materialize_listener(scratch._materialize_in),
        )
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample exports for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def apply_settings(settings):
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, str(value))

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with thresholds so low that tiny inputs hit hot-key and large-table paths."""
    session = spark.newSession()
    limits = {
        MIN_SLICE_ROWS: 3,
        MAX_SEQUENTIAL_ROWS: 12,
        MAX_TASK_EDGES: 20,
        MIN_PREFILTER_INPUT_BYTES: 0,
    }
    for limit, value in limits.items():
        session.conf.set(limit.key, str(value))
    return session


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run `run_case(*case)` concurrently for a test's selected cases; return futures keyed by case.

    Query planning dominates on small inputs, so running sequentially would leave most cores idle.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test_func, run_case):
        selected = [
            item for item in request.session.items if item.function is test_func
        ]
        cases = [item.callspec.params["case"] for item in selected]
        return {case: pool.submit(run_case, *case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def village(spark, tmp_path_factory):
    """Return a factory that builds the base test exports with optional per-export overrides."""

    def build_exports(**overrides):
        return Exports(
            spark,
            write_exports(tmp_path_factory.mktemp("village"), BASE_EXPORTS | overrides),
        )

    return build_exports
