"""Shared fixtures for the Spark session and test input tables."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from keyloom import Workspace, build_session
from tests.awkward_tables import write_tables

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with DST to expose results that depend on the session time zone. Failed tasks are retried once.
    options = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


class _LazyDataDirs(dict):
    """Resolve sample data directories only when a test requests them."""

    def __missing__(self, name: str) -> str:
        return str(
            Path(os.environ["TEST_DATA_DIR"])
            / {"sample": "sf0.01", "small": "sf0.001"}[name]
        )


@pytest.fixture(scope="session")
def folders(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Map each input dataset name to its directory."""
    return _LazyDataDirs(
        awkward=write_tables(tmp_path_factory.mktemp("awkward")),
        empty=write_tables(tmp_path_factory.mktemp("empty"), empty=True),
    )


@pytest.fixture
def workspace(
    spark: SparkSession, folders: dict[str, str], tmp_path: Path
) -> Workspace:
    """Return a workspace over the edge-case tables, with no stored output."""
    return Workspace(spark, folders["awkward"], str(tmp_path / "output"))


@pytest.fixture(scope="module")
def result_of(
    spark: SparkSession, folders: dict[str, str], request: pytest.FixtureRequest
) -> Iterator[Callable[[Callable, str], pa.Table]]:
    """Yield a function that returns a report's result for a given dataset.

    Small Spark jobs leave most cores idle, so every ``report`` and ``tables`` combination that the module's tests
    are parametrized with is submitted up front to run concurrently.
    """
    with ThreadPoolExecutor(6) as pool:
        futures = {}

        def submit_report(report: Callable, tables: str):
            if (report, tables) not in futures:
                futures[report, tables] = pool.submit(
                    lambda: report(spark, folders[tables]).toArrow()
                )
            return futures[report, tables]

        for item in request.session.items:
            params = (
                item.callspec.params
                if item.module is request.module and hasattr(item, "callspec")
                else {}
            )
            if {"report", "tables"} <= params.keys():
                submit_report(params["report"], params["tables"])
        yield lambda report, tables: submit_report(report, tables).result()
        pool.shutdown(cancel_futures=True)
