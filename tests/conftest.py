"""Shared fixtures: a Spark session, a warehouse, and landing data of sample and edge-case rows."""

import shutil

import pytest

from geoloom.plans.quakes.loads import ingest_earthquakes
from geoloom.plans.weather.loads import clean_daily, ingest_stations
from geoloom.session import build_session
from geoloom.storage.warehouse import Warehouse
from tests import odd_rows
from tests.building import get_sample_dir, write_landing
from tests.comparing import connect_duckdb


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "geoloom tests",
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The data is tiny, so favor fast JVM startup over peak throughput.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Use a non-UTC time zone to check that results are in UTC regardless of the session.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def landing(tmp_path_factory) -> str:
    """Create a landing directory with the smallest sample tables plus edge-case rows."""
    return write_landing(
        tmp_path_factory.mktemp("landing"), odd_rows.ROWS_BY_FEED, get_sample_dir()
    )


@pytest.fixture(scope="session")
def duck(landing):
    return connect_duckdb(landing)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse that scans for affected files even when there are only a few."""
    return Warehouse(spark, str(tmp_path / "ware house"), few_files=0)
