"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from itertools import islice
from pathlib import Path

import pytest

from sparecast.session import build_session
from sparecast.sources.snapshots import SnapshotStore
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing to exercise code that combines results across partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def hot_rows(spark):
    """Yield skewed (`id`, `key`) rows, a third of which share a hot key, with size thresholds scaled down to match."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield spark.range(0, 60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id) AS key"
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def executed_plans(spark):
    """Return a function that gets the physical plans executed since its last call, including checkpoints and writes."""
    status_store, last_seen_id = spark._jsparkSession.sharedState().statusStore(), -1

    def iter_new_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while (
            executions.hasNext()
            and (execution := executions.next()).executionId() > last_seen_id
        ):
            yield execution

    def get_new_plans(limit=None) -> str:
        nonlocal last_seen_id
        executions = list(islice(iter_new_executions(), limit))
        last_seen_id = executions[0].executionId() if executions else last_seen_id
        return "\n".join(
            execution.physicalPlanDescription() for execution in executions
        )

    get_new_plans(1)
    return get_new_plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "output"))
