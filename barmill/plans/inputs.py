"""Input readers and default parameter values shared across queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.operators.cleaning import clean
from barmill.operators.metrics import to_gold
from barmill.runtime import repartition_small_scan
from barmill.sources.archive import filter_snapshot_lines, get_latest_snapshot
from barmill.sources.datasets import read_input
from barmill.sources.quotes import FeedSource

RUN_TIME = datetime(2025, 6, 30, 21, 30, tzinfo=UTC)
AS_OF = date(2025, 5, 30)
TRAINING_CUTOFF = date(2025, 3, 1)
MARKET_INDEX = "^ZQALL"


def stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Silver table as of the last load."""
    return read_input(spark, data_dir, "stored_prices")


def compute_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold metrics from the stored prices."""
    return to_gold(repartition_small_scan(stored_prices(spark, data_dir), "ticker"))


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all archived snapshots."""
    return filter_snapshot_lines(read_input(spark, data_dir, "bronze_bars"))


def repartition_for_parsing(lines: DataFrame) -> DataFrame:
    """Repartition archived lines for parallel parsing.

    Each block of consecutive lines stays in one partition, preserving its order.
    """
    return repartition_small_scan(lines, F.shiftright("line_id", 12))


def read_latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the latest archived snapshot."""
    return get_latest_snapshot(read_input(spark, data_dir, "bronze_bars"))


def read_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest archived snapshot and clean it into Silver rows."""
    return clean(repartition_for_parsing(read_latest_lines(spark, data_dir)))


def build_feed_source(spark: SparkSession, data_dir: str) -> FeedSource:
    """Build a ``FeedSource`` from the quote feed and outage tables."""
    return FeedSource(
        read_input(spark, data_dir, "quote_feed"),
        read_input(spark, data_dir, "feed_outages"),
    )
