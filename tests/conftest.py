import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barmill.jobs.rebuild import Layers
from barmill.sources import warehouse
from tests.builders import SNAPSHOT, line, quote, stored_file
from tests.odd_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Intentionally far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def bare_dir(spark, tmp_path_factory):
    """Write empty tables, with one placeholder row wherever a job requires non-empty input."""
    return write_tables(
        tmp_path_factory.mktemp("bare"),
        watchlists=[{"watchlist_id": 1, "tickers": "AAA"}],
        quote_feed=[quote(1, "AAA", days_ago=1, close=None)],
        feed_outages=[],
        bronze_bars=[line(1, ticker=None)],
        blob_files=[stored_file("shop", SNAPSHOT, "")],
        stored_prices=[],
        insight_requests=[],
        model_replies=[],
    )


@pytest.fixture
def database(spark):
    return warehouse.create_scratch_database(spark)


@pytest.fixture
def layers(database):
    return Layers.in_database(database)
