"""Spark session fixtures for the training-data operator tests."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def shuffling(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so joins shuffle as they would at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
