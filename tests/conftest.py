from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

from ridelake import Lake
from ridelake.session import build_session
from tests.samples import write_archive

LINUX_OPTIONS = "-XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
PLATFORM_OPTIONS = LINUX_OPTIONS if sys.platform == "linux" else ""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tuned for many small jobs on local files: a larger code cache, fewer page faults and cheaper subprocesses.
        "spark.driver.extraJavaOptions": f"-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC {PLATFORM_OPTIONS}",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
    }
    session = build_session("ridelake tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the archives sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to an archive with three months of data for a small transit network."""
    return str(data_root / "sf0.01")


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def archive(tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new raw archive and returns its path."""
    return lambda **tables: write_archive(tmp_path_factory.mktemp("archive"), **tables)
