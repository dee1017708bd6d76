"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from tablewright.runtime.session import build_session, using_settings
from tablewright.warehouse.catalog import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import Dataset, write_dataset

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tablewright-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, so favour fast JIT compilation and process startup over throughput.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn512m -XX:TieredStopAtLevel=1 "
            "-XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    """Force every operator onto its large-data code path and disable shuffle partition coalescing."""
    with using_settings(
        spark,
        {
            **NO_BROADCAST_CONFIG,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_data(spark, sample_data, tmp_path_factory):
    tables = {**generate_edge_case_tables(), "job_files": sample_data.rows("job_files")}
    return write_dataset(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(params=["sample", "awkward"])
def data(request, spark):
    """Yield the sample dataset, then the edge-case dataset with auto-broadcast off and a time zone far from UTC."""
    config_overrides = (
        {**NO_BROADCAST_CONFIG, "spark.sql.session.timeZone": "Pacific/Auckland"}
        if request.param == "awkward"
        else {}
    )
    with using_settings(spark, config_overrides):
        yield request.getfixturevalue(f"{request.param}_data")
