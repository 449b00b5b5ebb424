"""Shared fixtures for the Spark session, data directories and stores."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hirestream.operators import joins, running
from hirestream.session import build_session
from hirestream.sources.folders import Folder
from hirestream.sources.store import Store
from tests import awkward

# Query planning dominates these tests, so use the C1 compiler and a simple garbage collector.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-Xms4g",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a half-hour offset exposes date logic that does not use UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def small_groups_count_as_hot() -> Iterator[None]:
    """Lower the skew thresholds so that a few hundred rows trigger slicing and salting."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(running, "_LEAST_SLICE_ROWS", 5)
        patch.setattr(running, "_SAMPLES_PER_SLICE", 4)
        patch.setattr(joins, "_PROBE_FRACTION", 0.5)
        patch.setattr(joins, "_HOT_KEY_ROWS", 20)
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root: Path) -> str:
    """Return the path of the sample with nulls and duplicates, falling back to the smallest sample."""
    return str(
        next(
            path for path in (data_root / "odd", data_root / "sf0.001") if path.exists()
        )
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_data(
        tmp_path_factory.mktemp("awkward"), awkward.make_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_data(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(Folder(spark, str(tmp_path / "store")))
