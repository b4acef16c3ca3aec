"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from termlens.operators import counts, joins
from termlens.plans import stored_counts
from termlens.session import create_session
from termlens.sources import sizes
from termlens.sources.store import Store
from tests import samples
from tests.support import configured, open_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "termlens tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-catalogue query plans on small inputs, with automatic broadcasts disabled."""
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(counts, "PROLIFIC_ROWS", 4)
    monkeypatch.setattr(counts, "HOT_ID_ROWS", 5)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def tiny_broadcasts(spark, monkeypatch):
    """Lower the size thresholds so small inputs are planned as too large to broadcast."""
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(counts, "PROLIFIC_ROWS", 4)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    monkeypatch.setattr(stored_counts, "MAX_PUSHED_KEYS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root, tmp_path_factory):
    """Path to the smallest dataset, with edge-case rows added to every table."""
    output_dir = tmp_path_factory.mktemp("small")
    samples.write_with_edge_case_rows(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def small_db(small_dir):
    return open_tables(small_dir)


@pytest.fixture(scope="session")
def medium_dir(data_root):
    """Path to a dataset large enough to evaluate estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_db(medium_dir):
    return open_tables(medium_dir)
