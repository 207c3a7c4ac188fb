import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_fuzz_tables
from tests.live_ingest import IngestHarness

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Intentionally far from UTC: results must not depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The remaining settings reduce compilation, tracing and checksum overhead for many small jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_SETTINGS | warehouse_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_fuzz_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def live(spark, tmp_path):
    harness = IngestHarness(spark, tmp_path / "live")
    yield harness
    harness.query.stop()
