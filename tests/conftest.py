from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward, planted
from weekahead.operators.samples import Samples
from weekahead.plans.samples import read_samples
from weekahead.session import create_session
from weekahead.sources.tables import InputReader


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # On small test inputs, the JVM's optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory containing all edge-case tables from :mod:`tests.awkward`."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder)
    return folder


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory containing the feature rows and outcomes from :mod:`tests.planted`."""
    return planted.write_tables(tmp_path_factory.mktemp("planted"), planted.rows())


@pytest.fixture(scope="session")
def planted_samples(spark: SparkSession, planted_dir: Path) -> Samples:
    return read_samples(InputReader(spark, planted_dir))
