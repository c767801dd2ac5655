"""Shared pytest fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import TopicFolder
from topicworks.settings import (
    BROADCAST_BYTES,
    SEGMENT_ROWS,
    SESSION_DEFAULTS,
    configured,
)
from topicworks.sources.folder import Folder

# Force small test inputs through the code paths for skewed keys and large tables.
LARGE_INPUT_CONF = {
    SEGMENT_ROWS.name: 8,
    BROADCAST_BYTES.name: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
# Checksum files, call-site capture and plan tracking add significant overhead on tiny tables.
LOW_OVERHEAD_CONF = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark():
    """Create a non-UTC session to expose results that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_DEFAULTS | LOW_OVERHEAD_CONF)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_INPUT_CONF], ids=["small", "large"])
def at_any_size(request, spark):
    """Run a test against both the small-input and large-input code paths."""
    with configured(spark, request.param):
        yield


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def topic(tmp_path):
    """Return a factory that creates a topic folder from a name and optional initial records."""
    return lambda name, *records: TopicFolder(tmp_path / name).send(*records)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def progress(tmp_path) -> str:
    return str(tmp_path / "progress")


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each `Folder.commit` call, keyed by output path."""
    plans, original_commit = {}, Folder.commit

    def capture_plan_and_commit(folder, name, df, *options):
        plans[f"{folder.location}/{name}"] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        return original_commit(folder, name, df, *options)

    monkeypatch.setattr(Folder, "commit", capture_plan_and_commit)
    return plans
