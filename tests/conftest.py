import os
from pathlib import Path

import pytest

from tests.support import awkward, network
from wattshed.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving so that any local-time conversion shows up as a wrong result.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Melbourne",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample network of about a thousand meters."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small network dataset in which nearly every row has a data quality issue."""
    return network.write(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture
def source(tmp_path_factory):
    """Return a function that writes rows to a source directory, using defaults for omitted tables."""
    return lambda **tables: network.write(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture(params=["UTC", "Australia/Melbourne"])
def machine_zone(request, spark):
    """Set the JVM default time zone, which JDBC uses to convert timestamps."""
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone(request.param))
    yield
    time_zone_class.setDefault(original_zone)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session configuration for one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
