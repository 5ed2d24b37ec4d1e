import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kinledger.settings import build_session
from tests.sample_data import EdgeCaseTableGenerator, write_sources

# Force large-table query plans on tiny test data, with a non-default session time zone and ANSI mode disabled.
LARGE_TABLE_SETTINGS = {
    "spark.kinledger.smallTableBytes": "0",
    "spark.kinledger.heavyKeyRows": "7",
    "spark.kinledger.broadcastIds": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_table_spark(spark) -> SparkSession:
    session = spark.newSession()
    for name, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(seed=1).all()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), **odd_tables)
