import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def cluster_spark(spark) -> SparkSession:
    """Return a session with broadcast joins disabled, a low hot-key threshold and small Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.kinledger.broadcastIds", "0")
    session.conf.set("spark.kinledger.heavyKeyRows", "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(params=["spark", "cluster_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)
