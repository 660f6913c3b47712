"""Shared fixtures for the Spark session and test datasets."""

import pytest

from tests.odd_archive import make_edge_case_tables
from tests.support import data_folder, write_archive
from tripline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with task retries, using a half-hour UTC offset to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def fleet():
    """Return the directory containing one week of logs for a small fleet."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Write a few hundred rows per table covering ties, window boundaries, duplicates, nulls and overflows."""
    return write_archive(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=7)
    )
