"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from feedtally import build_session
from feedtally.operators import joins
from feedtally.sources.scratch import SHARED_FOLDER_SETTING
from feedtally.sources.warehouse import Warehouse
from feedtally.streaming.runner import StreamRun
from tests.odd_archive import write_edge_case_archive
from tests.support import AppendableLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a large UTC offset to catch time-zone-dependent results.

    Failed tasks are retried, as they would be on a cluster.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir}/derby.log",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive_dir(samples, tmp_path_factory) -> str:
    """Return the path to a sample archive extended with hand-written edge-case rows."""
    return write_edge_case_archive(
        samples / "sf0.01", tmp_path_factory.mktemp("archive")
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def log(tmp_path) -> AppendableLog:
    return AppendableLog(tmp_path / "log")


@pytest.fixture
def run(tmp_path) -> StreamRun:
    """Return a run that processes available data and stops. Restarts resume from its checkpoint."""
    return StreamRun(str(tmp_path / "progress"), "earliest", None)


@pytest.fixture
def low_limits(monkeypatch) -> None:
    """Lower the join thresholds so small inputs exercise the hot-key and non-broadcast paths."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 8)


@pytest.fixture
def dying(tmp_path):
    """Yield a transform that fails each task's first attempt halfway through its first batch."""
    failure_marker = tmp_path / "deaths"

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                failure_marker.touch()
                raise OSError("executor lost")
            yield batch

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()
