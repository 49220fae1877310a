"""Queries across all archived snapshots."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import estimates, history
from barmill.plans.inputs import read_archived_lines, repartition_for_parsing
from barmill.runtime import checkpoint, finer_splits
from barmill.sources import warehouse
from barmill.sources.archive import list_latest_snapshot_names
from barmill.sources.datasets import read_input


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars added, changed, expired or removed between the two latest snapshots."""
    lines = read_archived_lines(spark, data_dir)
    with finer_splits(spark):
        return checkpoint(
            history.snapshot_diff(
                repartition_for_parsing(lines), *list_latest_snapshot_names(lines, 2)
            )
        )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest valid version of each bar across all snapshots, and read it back."""
    return _materialize_table(
        history.get_latest_valid_bars(_read_lines_for_parsing(spark, data_dir)),
        "recovered_prices",
    )


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bar's SCD Type 2 history with snapshot validity ranges, and read it back."""
    return _materialize_table(
        history.bar_versions(_read_lines_for_parsing(spark, data_dir)), "bar_versions"
    )


def report_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest metrics and trend signal as of every run."""
    return history.replay_reports(_read_lines_for_parsing(spark, data_dir))


def ticker_coverage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, dropped and returning tickers per snapshot, flagging those in a feed outage."""
    outages = read_input(spark, data_dir, "feed_outages")
    return history.detect_coverage_changes(
        read_archived_lines(spark, data_dir), outages
    )


def late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving bars that were missing from earlier snapshots spanning their date."""
    return history.late_bars(_read_lines_for_parsing(spark, data_dir))


def approx_archive_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers and bars per snapshot, and cumulative distinct bars."""
    return estimates.estimate_archive_cardinality(
        _read_lines_for_parsing(spark, data_dir)
    )


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that account for at least 1% of archived lines."""
    return estimates.find_heavy_hitter_tickers(read_archived_lines(spark, data_dir))


def _read_lines_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_archived_lines(spark, data_dir))


def _materialize_table(df: DataFrame, table_name: str) -> DataFrame:
    table = f"{warehouse.create_scratch_database(df.sparkSession)}.{table_name}"
    warehouse.replace(df, table)
    return warehouse.read(df.sparkSession, table)
