import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.trips import edge_case_trips, write_data_dir
from tripmill import Lakehouse, Settings, TableNames

# Compilation and memory allocation dominate the runtime on small test tables.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with DST to expose unintended conversions of wall-clock timestamps."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), edge_case_trips())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(spark, tmp_path_factory) -> Lakehouse:
    """Create an empty lakehouse whose path contains a space, a quote and a percent sign."""
    base_dir = tmp_path_factory.mktemp("lake")
    tables = TableNames().with_schema_suffix(base_dir.name)
    return Lakehouse(spark, Settings.under(f"{base_dir}/fleet's 100%", tables=tables))


@pytest.fixture
def uploads(lake) -> Path:
    upload_dir = Path(lake.settings.upload_path)
    upload_dir.mkdir(parents=True)
    return upload_dir
