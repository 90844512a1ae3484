"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from basinscope.session import TUNING_DEFAULTS, build_session
from basinscope.sources import versions
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs hundreds of tiny queries, all too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose accidental time zone conversions.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session with automatic broadcast joins disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    for name, value in {
        **TUNING_DEFAULTS,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def folders(sample_tables, awkward_dir, tmp_path_factory) -> dict[str, str]:
    """Return the sample, edge-case and empty input directories, keyed by dataset name."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": str(sample_tables / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate a killed job by failing the next commit whose path contains a given substring."""

    def inject_failure(path_part: str) -> None:
        original_commit = versions.create_empty_file

        def commit_or_fail(spark, path: str) -> None:
            if path_part in path:
                monkeypatch.setattr(versions, "create_empty_file", original_commit)
                raise InterruptedError("stopped before the commit")
            original_commit(spark, path)

        monkeypatch.setattr(versions, "create_empty_file", commit_or_fail)

    return inject_failure


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of one test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        spark.conf.set(name, value)
