import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linesift.plans.workspace import Workspace
from linesift.sources.tables import Tables
from tests import odd_tables
from tests.helpers import NO_BROADCASTS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession whose workers cannot import the package, as on a cluster.

    The time zone has a half-hour offset to expose logic that does not use UTC. Call site capture
    is disabled because it costs several JVM calls per expression.
    """
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a dataset large enough for meaningful held-out accuracy."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.ROWS_BY_TABLE)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset that is empty except for one saved model and its word vectors."""
    rows_by_table = {name: [] for name in odd_tables.ROWS_BY_TABLE}
    for name in ("saved_models", "word_vectors"):
        rows_by_table[name] = [
            row
            for row in odd_tables.ROWS_BY_TABLE[name]
            if row[0] == odd_tables.LATEST_MODEL_ID
        ]
    return odd_tables.write(tmp_path_factory.mktemp("empty"), rows_by_table)


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture
def workspaces(monkeypatch) -> list[Workspace]:
    """Record the workspaces created during a test so their contents can be inspected."""
    created_workspaces = []
    original_init = Workspace.__init__

    def init_and_record(workspace: Workspace, tables: Tables) -> None:
        original_init(workspace, tables)
        created_workspaces.append(workspace)

    monkeypatch.setattr(Workspace, "__init__", init_and_record)
    return created_workspaces


@pytest.fixture
def no_broadcast(spark):
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_lookup(request):
    """Run a test with both the broadcast and shuffle lookup strategies."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
